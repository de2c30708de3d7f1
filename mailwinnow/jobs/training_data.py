"""Validate and update the stored training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.operators.labels import label_status
from mailwinnow.operators.verdicts import (
    current_labels,
    newly_judged,
    rejected_verdicts,
    unjudged,
)
from mailwinnow.sources.versions import KeyedTable, StoredTable


def validate_for_training(
    mails: DataFrame, training_folder: str, quarantine_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Save mails with a valid label, quarantine the rest, and return both saved tables."""
    spark = mails.sparkSession
    status_df = label_status(mails)
    is_valid = F.col("status") == "ok"
    return (
        StoredTable(spark, training_folder).replace(status_df.where(is_valid)),
        StoredTable(spark, quarantine_folder).replace(status_df.where(~is_valid)),
    )


def apply_verdicts(
    archive: DataFrame,
    inbox: DataFrame,
    verdicts: DataFrame,
    table_folder: str,
    quarantine_folder: str | None = None,
) -> DataFrame:
    """Upsert verdicts into the training table and return its mails with their current labels.

    The first run initialises the table from the archive. The table tracks the effective verdict
    for each mail, so merges are idempotent and order-independent.
    """
    spark = archive.sparkSession
    training_table = KeyedTable(spark, table_folder, "mail_id")
    if not training_table.current():
        training_table.replace(unjudged(archive))
    training_table.upsert(newly_judged(training_table.read(), inbox, verdicts))
    merged_df = training_table.read()
    if quarantine_folder:
        quarantine_table = KeyedTable(spark, quarantine_folder, "verdict_id")
        quarantine_table.upsert(rejected_verdicts(merged_df, verdicts))
    return current_labels(merged_df)
