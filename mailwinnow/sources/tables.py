"""Schemas and readers for a mail dataset's tables, each stored as `<folder>/<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailwinnow.functions.columns import require_columns

# Timestamps are timezone-naive and represent UTC, regardless of the session time zone.
SCHEMAS = {
    "mails": (
        "mail_id bigint, sender string, subject string, message string, "
        "spam_ham string, sent_date string"
    ),
    "mail_files": "file_id bigint, exported_at timestamp_ntz, content binary",
    "inbox": (
        "mail_id bigint, sender string, subject string, message string, "
        "sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "verdicts": "verdict_id bigint, mail_id bigint, spam_ham string, reported_at timestamp_ntz",
    "word_lookups": "lookup_id bigint, word string",
    "stored_vectors": "word string, vector array<float>",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string, source string",
}

# Stop words are inlined in the query plan as a set literal, so their number is capped.
MAX_STOP_WORDS_SETTING = "spark.mailwinnow.maxStopWords"
DEFAULT_MAX_STOP_WORDS = 10_000

# Fragments produced by tokenising English contractions.
_CONTRACTION_FRAGMENTS = """
    ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mustn needn o re shan shouldn
    ve wasn weren won wouldn y
""".split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, failing if any column is missing."""
    path = f"{folder}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(spark.read.parquet(path), *schema.names)
    return spark.read.schema(schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def collect_stop_words(df: DataFrame) -> list[str]:
    """Collect the `word` column of a stop word table into a sorted list."""
    max_words = int(
        df.sparkSession.conf.get(MAX_STOP_WORDS_SETTING, str(DEFAULT_MAX_STOP_WORDS))
    )
    rows = df.select("word").dropna().take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(
            f"over {max_words} stop words need a larger {MAX_STOP_WORDS_SETTING}"
        )
    return sorted(row.word for row in rows)


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Read a dataset's stop words."""
    return collect_stop_words(read_table(spark, folder, "stop_words"))


def english_stop_words() -> list[str]:
    """Return the default stop words: Spark's English function words plus contraction fragments."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({*words[: words.index("now") + 1], *_CONTRACTION_FRAGMENTS})
