"""Estimate corpus statistics in one pass and fixed memory, without shuffling the vocabulary.

Each task builds a partial sketch. Sketches are merged in two stages so that no single task has to
read all of them.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.functions.terms import phrases, terms
from mailwinnow.operators.corpus import message_words
from mailwinnow.sources.tables import create_small_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCHES_PER_MERGE = 256


def vocabulary_sizes(mails: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute exact totals and approximate distinct counts of terms, bigrams and words."""
    tokens_by_kind = {
        "term": F.col("terms"),
        "bigram": phrases(F.col("terms"), 2),
        "word": message_words(stop_words),
    }
    token_map = F.map_from_arrays(
        F.lit(list(tokens_by_kind)), F.array(*tokens_by_kind.values())
    )
    counts = (
        mails.select("message", terms(to_plain_text("message")).alias("terms"))
        .select(F.explode(token_map).alias("kind", "items"))
        .select("kind", _merge_group(), F.explode("items").alias("item"))
        .groupBy("kind", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("item", _REGISTER_BITS).alias("sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    all_kinds = create_small_table(
        mails.sparkSession, zip(tokens_by_kind), "kind string"
    )
    return all_kinds.join(counts, "kind", "left").fillna(0)


def frequent_words(
    mails: DataFrame, stop_words: Collection[str], support: float = 0.001
) -> DataFrame:
    """Return all words with relative frequency at least `support`, and none below `support / 2`.

    A frequent-items sketch that tracks k words overcounts by less than 3.5 / k of the total. It is
    sized to keep this error below `support / 4`.
    """
    max_tracked = int(14 / support)
    top_k = int(2 / support)
    merged = (
        mails.select(_merge_group(), F.explode(message_words(stop_words)).alias("word"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
        # A global aggregation would also run on empty partitions, where Spark's sketch fails.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    return (
        merged.select(
            "n_total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= 0.75 * support * F.col("n_total"))
        .select(
            F.col("item").alias("word"),
            F.col("count").alias("count_estimate"),
            "n_total",
        )
    )


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group")
