"""Validate the structure of CSV files before loading them.

Spark's CSV reader hides the problems an audit must report: it pads or truncates ragged records and
skips empty lines. The audit therefore parses the sanitized chunks with two regexes. A chunk exceeds
its target size by at most its last record, and chunks too large to parse are rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum cell length allowed in an export, in code points.
MAX_CELL_LENGTH = 10 * 2**20

# Half of Spark's size limit for a single value.
MAX_AUDITED_BYTES = 2**30

_CELL_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def record_shapes(chunks: DataFrame) -> DataFrame:
    """Return one row per record or empty line in the chunks from `csv_pieces`.

    `n_cells` is 0 for an empty line, and `n_expected` is the header's cell count. `record` holds
    the raw text for ragged records and is null otherwise.
    """
    if (
        oversized_file := chunks.where(F.length("content") > MAX_AUDITED_BYTES)
        .agg(F.min("file"))
        .first()[0]
    ):
        raise ValueError(
            f"a record in {oversized_file} is too long to audit; is a quote left open?"
        )
    text = F.col("content").cast("string")
    lines = (
        chunks.withColumn(
            "n_expected",
            F.size(_split_cells(F.regexp_extract(text, rf"\A{_RECORD_PATTERN}", 0))),
        )
        .select(
            "file",
            "n_expected",
            F.posexplode(
                F.regexp_extract_all(text, F.lit(rf"({_RECORD_PATTERN})\n"))
            ).alias("at", "line"),
        )
        .where(F.col("at") > 0)
        .withColumn("cells", _split_cells(F.col("line")))
    )
    n_cells = F.when(F.col("line") == "", 0).otherwise(F.size("cells"))
    return lines.select(
        "file",
        "n_expected",
        n_cells.alias("n_cells"),
        F.array_max(F.transform("cells", _unquoted_length))
        .cast("long")
        .alias("longest_cell"),
        F.when((n_cells > 0) & (n_cells != F.col("n_expected")), F.col("line")).alias(
            "record"
        ),
    )


def audit_report(files: DataFrame, totals: DataFrame, shapes: DataFrame) -> DataFrame:
    """Aggregate `record_shapes` for each listed file, including files with no records.

    `totals` is produced alongside the chunks. If sanitizing removes all bytes after a file's last
    newline, its last chunk ends with a spurious empty line, which is excluded from the count.
    """
    has_spurious_line = F.col("was_open") & (F.col("ending") == F.lit(b"\n"))
    n_empty_lines = F.greatest(F.col("n_empty_lines") - F.col("n_added"), F.lit(0))
    is_record = F.col("n_cells") > 0
    counts = shapes.groupBy("file").agg(
        F.count_if(is_record).alias("n_records"),
        F.count_if(is_record & (F.col("n_cells") < F.col("n_expected"))).alias(
            "n_short"
        ),
        F.count_if(F.col("n_cells") > F.col("n_expected")).alias("n_long"),
        F.count_if(~is_record).alias("n_empty_lines"),
        F.max("longest_cell").alias("longest_cell"),
    )
    cell_counts_match = F.col("n_short") + F.col("n_long") == 0
    return (
        files.join(counts, "file", "left")
        .join(
            totals.select("file", has_spurious_line.cast("int").alias("n_added")),
            "file",
            "left",
        )
        .fillna(0)
        .withColumn("n_empty_lines", n_empty_lines)
        .drop("n_added")
        .withColumn(
            "ok", cell_counts_match & (F.col("longest_cell") <= MAX_CELL_LENGTH)
        )
    )


def _split_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )


def _unquoted_length(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.length(F.when(cell.startswith('"'), unquoted).otherwise(cell))
