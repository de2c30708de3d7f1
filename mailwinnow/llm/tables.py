"""Read the Parquet tables of a corpus, each stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from mailwinnow.functions.columns import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with all its columns, raising an error if a required column is missing."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    require_columns(df, *REQUIRED_COLUMNS[name])
    return df
