"""Convert mail tables into input documents for the classifiers."""

from pyspark.sql import DataFrame

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.operators.labels import filter_labelled
from mailwinnow.operators.splits import split_by_id
from mailwinnow.operators.verdicts import once_per_mail
from mailwinnow.plans.parallelism import repartition_small_scan

# Name prefix of the column that holds the term counts of tokenised documents.
BAG_PREFIX = "_bag_"


def prepare_archive_documents(mails: DataFrame, *extra_columns: str) -> DataFrame:
    """Return an archive's labelled mails with their `split`, `draw` and cleaned `text`."""
    return repartition_small_scan(
        split_by_id(filter_labelled(mails)), "mail_id"
    ).select(
        "mail_id",
        "split",
        "draw",
        "label",
        *extra_columns,
        to_plain_text("message").alias("text")
    )


def prepare_inbox_documents(inbox: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate inbox mails and return them with their cleaned `text`."""
    return prepare_mail_documents(once_per_mail(inbox), *extra_columns)


def prepare_mail_documents(mails: DataFrame, *extra_columns: str) -> DataFrame:
    """Return mails with their cleaned `text`. The input must already be deduplicated."""
    return mails.select(
        "mail_id", *extra_columns, to_plain_text("message").alias("text")
    )


def passthrough_columns(documents: DataFrame) -> list[str]:
    """Return the columns that a model passes through to its output."""
    columns = (name for name in documents.columns if not name.startswith(BAG_PREFIX))
    return [name for name in columns if name not in ("text", "draw")]


def select_passthrough_columns(documents: DataFrame, *columns: str) -> DataFrame:
    """Drop all passthrough columns except the given ones."""
    return documents.drop(*set(passthrough_columns(documents)) - set(columns))
