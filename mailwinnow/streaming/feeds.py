"""Streaming file sources for the mail, verdict and export landing folders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailwinnow.sources.raw_files import raw_lines
from mailwinnow.sources.tables import SCHEMAS
from mailwinnow.streaming.job import StreamJob

# Approximate input size of each micro-batch, in bytes, when processing a backlog.
BATCH_BYTES_SETTING = "spark.mailwinnow.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 2**30


def inbox_feed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Stream `mail_id` and the given columns from Parquet files, deduplicated by `mail_id`."""
    mails = _stream_reader(spark, SCHEMAS["inbox"]).parquet(folder)
    return mails.select("mail_id", *columns).dropDuplicates(["mail_id"])


def verdict_feed(
    spark: SparkSession, folder: str, keep_replays: bool = False
) -> DataFrame:
    """Stream verdicts from Parquet files, deduplicated by `verdict_id`.

    Set `keep_replays` to skip deduplication and its state when duplicates are harmless.
    """
    verdicts = _stream_reader(spark, SCHEMAS["verdicts"]).parquet(folder)
    return verdicts if keep_replays else verdicts.dropDuplicates(["verdict_id"])


def file_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `raw_lines` of each incoming file."""
    return raw_lines(_stream_reader(spark, "value string"), folder)


def append_to_feed(rows: DataFrame, folder: str) -> None:
    """Append rows to a feed's landing folder as Parquet."""
    rows.write.mode("append").parquet(folder)


def backfill(
    job: StreamJob,
    tables: dict[str, DataFrame],
    write_batch: Callable[[DataFrame, str], None] = append_to_feed,
    n_batches: int = 2,
) -> DataFrame:
    """Backfill a streaming job from static tables and return its result.

    `tables` maps each of the job's landing folders to its rows. Rows are randomly split into
    batches, regardless of event time, and the job is restarted from its checkpoint for each batch.
    """
    table_splits = [
        rows.randomSplit([1.0] * n_batches, seed=0) for rows in tables.values()
    ]
    for batch in zip(*table_splits):
        for folder, rows in zip(tables, batch):
            write_batch(rows, folder)
        job.catch_up()
    return job.result()


def _stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        # By default Spark ignores files more than a week older than the newest one.
        maxFileAge="100000d",
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
    )
