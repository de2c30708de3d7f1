"""Ingest and clean raw CSV exports as they arrive, processing each file once.

Files must be added to the landing folder atomically, e.g. by a rename.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.jobs.clean import clean_records
from mailwinnow.plans.scratch import materialize
from mailwinnow.sources.csv_files import FILE, POSITION, read_raw_csv, whole_number
from mailwinnow.sources.exports import as_mail_records, export_time
from mailwinnow.sources.versions import KeyedTable, StoredTable
from mailwinnow.streaming.feeds import file_feed
from mailwinnow.streaming.job import StreamJob

_CONTENT_SCHEMA = (
    "sender string, subject string, message string, spam_ham string, sent_date string, "
    "url_count bigint, special_symbol_ratio double"
)


@dataclass
class _ExportJob(StreamJob):
    landing_folder: str

    def stream(self) -> DataFrame:
        return file_feed(self.spark, self.landing_folder)

    def hold(self, batch: DataFrame) -> DataFrame:
        """Skip materialisation: raw lines are read only once and must stay in their scan tasks."""
        return batch


@dataclass
class AppendExports(_ExportJob):
    """Append every cleaned record, with its `file_id`, to a stored table."""

    def __post_init__(self) -> None:
        self.records = StoredTable(self.spark, f"{self.folder}/records")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_records(read_raw_csv(batch, with_origin=True))
        self.records.append(as_mail_records(cleaned), batch_id)

    def result(self) -> DataFrame:
        return self.records.read_or_empty(
            f"file_id bigint, message_id string, {_CONTENT_SCHEMA}"
        )


@dataclass
class MergeExports(_ExportJob):
    """Upsert the latest cleaned record for each `message_id` into a stored table.

    Records are ranked by export time, then file id, then position in the file, all descending, so
    the result is independent of arrival order. Records without a numeric id, and files with no
    export time in their name, are quarantined.
    """

    def __post_init__(self) -> None:
        self.mails = KeyedTable(self.spark, f"{self.folder}/mails", "message_id")
        self.quarantine = StoredTable(self.spark, f"{self.folder}/quarantine")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lineage_columns = {
            "file": F.col(FILE),
            "exported_at": export_time(FILE),
            "place": F.col(POSITION),
        }
        cleaned = clean_records(read_raw_csv(batch, with_origin=True)).withColumns(
            lineage_columns
        )
        records = materialize(as_mail_records(cleaned))
        message_id = whole_number(F.col("message_id"))
        is_valid = message_id.isNotNull() & F.col("exported_at").isNotNull()
        self.quarantine.append(records.where(~is_valid).drop("place"), batch_id)

        valid_records = records.where(is_valid).withColumn("message_id", message_id)
        record = F.struct(*valid_records.drop("file", "place").columns)
        latest_records = (
            valid_records.groupBy("message_id")
            .agg(
                F.max_by(record, F.struct("exported_at", "file_id", "place")).alias(
                    "record"
                )
            )
            .select("record.*")
        )
        self.mails.upsert(self._without_outdated(latest_records), batch_id)

    def result(self) -> DataFrame:
        mails = self.mails.read_or_empty(
            f"message_id bigint, file_id bigint, {_CONTENT_SCHEMA}"
        )
        return mails.select(
            "message_id", *mails.drop("message_id", "exported_at").columns
        )

    def _without_outdated(self, records: DataFrame) -> DataFrame:
        if not self.mails.current():
            return records
        # An inner join matches a small batch against the stored table without shuffling the table.
        records = materialize(records)
        ordering_key = F.struct("exported_at", "file_id")
        stale_records = (
            self.mails.read()
            .select("message_id", ordering_key.alias("stored"))
            .join(records, "message_id")
            .where(ordering_key <= F.col("stored"))
        )
        return records.join(
            stale_records.select("message_id"), "message_id", "left_anti"
        )
