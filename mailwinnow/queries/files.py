"""Queries that read, validate and write CSV files."""

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.jobs.clean import audit_csv, clean_csv
from mailwinnow.plans.scratch import scratch_path
from mailwinnow.queries import inputs
from mailwinnow.sources import csv_files
from mailwinnow.sources.exports import as_mail_records, export_id
from mailwinnow.sources.raw_files import read_raw, scrub_files
from mailwinnow.sources.tables import create_small_table


def sanitize_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy each raw export without NUL bytes or invalid UTF-8, and report what was removed."""
    report = scrub_files(
        spark, inputs.export_folder(spark, sf_dir), scratch_path(spark, "copies")
    )
    return report.select(export_id("file").alias("file_id"), "*").drop("file")


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every raw export record as six string columns plus its `file_id`."""
    lines = read_raw(spark, inputs.export_folder(spark, sf_dir))
    return as_mail_records(csv_files.read_raw_csv(lines, with_origin=True))


def typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `csv_scan`, casting the ID to a number and empty fields and N/A markers to null."""
    types = dict.fromkeys(csv_files.MAIL_COLUMNS.values(), "string") | {
        "message_id": "id"
    }
    return csv_files.apply_types(csv_scan(spark, sf_dir), types)


def csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of the cleaned exports, ignoring N/A markers."""
    cleaned = clean_csv(
        spark, inputs.export_folder(spark, sf_dir), scratch_path(spark, "cleaned")
    )
    types = csv_files.infer_types(csv_files.read_csv(spark, cleaned))
    return create_small_table(
        spark, types.items(), "column_name string, data_type string"
    )


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive as standard CSV to the `exported_mails` table and read it back."""
    mails = csv_files.portable_text(inputs.mails(spark, sf_dir))
    csv_files.replace_csv(mails, scratch_path(spark, "csv"), "exported_mails")
    return spark.table("exported_mails").fillna("")


def csv_record_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report record, ragged record and empty line counts and maximum field length per export."""
    export_dir = inputs.export_folder(spark, sf_dir)
    return audit_csv(spark, export_dir, scratch_path(spark, "quarantine")).drop("file")
