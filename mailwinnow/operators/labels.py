"""Validate, count and filter spam/ham labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col, null_to_empty, require_columns

HAM, SPAM = LABELS = ("ham", "spam")


def is_valid_label(label_column: str) -> Column:
    """Check whether the label is exactly `spam` or `ham`."""
    return quoted_col(label_column).isin(*LABELS)


def label_counts(label_column: str) -> list[Column]:
    """Build the `n_spam` and `n_ham` aggregates for a label column."""
    return [
        F.count_if(F.col(label_column) == label).alias(f"n_{label}")
        for label in (SPAM, HAM)
    ]


def spam_if(condition: Column) -> Column:
    """Return `spam` where the condition is true, otherwise `ham`."""
    return F.when(condition, SPAM).otherwise(HAM)


def require_both_labels(counts: dict[str, float]) -> None:
    """Raise an error unless there are training mails of each label."""
    for label in LABELS:
        if not counts.get(label):
            raise ValueError(f"cannot train: no training mail is labelled {label}")


def label_status(
    table: DataFrame,
    id_column: str = "mail_id",
    text_column: str = "message",
    label_column: str = "spam_ham",
) -> DataFrame:
    """Validate training data. Null text becomes empty; `status` depends only on the label."""
    require_columns(table, id_column, text_column, label_column)
    text = quoted_col(text_column)
    label = quoted_col(label_column)
    status = (
        F.when(is_valid_label(label_column), "ok")
        .when(null_to_empty(label) == "", "missing_label")
        .otherwise("unknown_label")
    )
    return table.select(
        quoted_col(id_column),
        null_to_empty(text).alias("text"),
        text.isNull().alias("text_missing"),
        F.when(is_valid_label(label_column), label).alias("label"),
        status.alias("status"),
    )


def filter_labelled(mails: DataFrame) -> DataFrame:
    """Keep mails with a valid `spam_ham` value and copy it to `label`."""
    return mails.where(is_valid_label("spam_ham")).withColumn(
        "label", F.col("spam_ham")
    )
