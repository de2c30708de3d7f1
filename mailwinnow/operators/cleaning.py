"""Clean text columns and compute the two row-level spam features."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions import markup
from mailwinnow.functions.columns import quoted_col, unpivot_columns
from mailwinnow.sources.tables import create_small_table

MAIL_TEXT_COLUMNS = ("sender", "subject", "message", "spam_ham", "sent_date")
INBOX_TEXT_COLUMNS = ("sender", "subject", "message")
FEATURE_TYPES = {"url_count": "bigint", "special_symbol_ratio": "double"}


def clean_columns(
    df: DataFrame, columns: Sequence[str], prefer_links: bool = False
) -> DataFrame:
    """Apply `clean_cell` to each of the given columns."""
    return df.withColumns(
        {name: markup.clean_cell(quoted_col(name), prefer_links) for name in columns}
    )


def add_features(cleaned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `url_count` and `special_symbol_ratio`, each summed over the given columns.

    The ratio is a sum of per-cell ratios, so it can exceed 1.
    """
    text_cols = [quoted_col(name) for name in columns]
    return cleaned_df.withColumns(
        {
            "url_count": reduce(operator.add, map(markup.url_count, text_cols)),
            "special_symbol_ratio": reduce(
                operator.add, map(markup.symbol_ratio, text_cols)
            ),
        }
    )


def with_row_features(
    df: DataFrame, columns: Sequence[str] = MAIL_TEXT_COLUMNS
) -> DataFrame:
    """Add features computed from the cleaned text, leaving the source columns unchanged."""
    cleaned_cols = {
        f"_cleaned_{name}": markup.clean_cell(quoted_col(name)) for name in columns
    }
    return add_features(df.withColumns(cleaned_cols), list(cleaned_cols)).drop(
        *cleaned_cols
    )


def cleaning_impact(
    df: DataFrame, columns: Sequence[str] = MAIL_TEXT_COLUMNS
) -> DataFrame:
    """Count the cells affected by each cleaning rule and characters before and after, by column."""
    text = markup.strip_nul("cell")
    cell_stats = df.select(unpivot_columns(columns)).select(
        "column_name",
        F.col("cell").isNull().alias("is_null"),
        F.col("cell").contains("\0").alias("has_nul"),
        (markup.tag_count(text) > 0).alias("has_tags"),
        (F.size(markup.image_links(text)) > 0).alias("has_links"),
        F.length("cell").alias("before"),
        F.length(markup.clean_cell("cell")).alias("after"),
    )
    impact = cell_stats.groupBy("column_name").agg(
        F.count_if("is_null").alias("n_null"),
        F.count_if("has_nul").alias("n_with_nul"),
        F.count_if("has_tags").alias("n_with_tags"),
        F.count_if(F.col("has_links") & F.col("has_tags")).alias("n_links_dropped"),
        F.count_if(F.col("has_links") & ~F.col("has_tags")).alias("n_links_kept"),
        F.count_if((F.col("before") > 0) & (F.col("after") == 0)).alias("n_emptied"),
        F.sum("before").alias("chars_before"),
        F.sum("after").alias("chars_after"),
    )
    columns_df = create_small_table(df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(impact, "column_name", "left").fillna(0)
