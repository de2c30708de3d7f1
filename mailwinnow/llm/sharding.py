"""Split a corpus into shards stratified by source.

Within each source, rows are shuffled by a seeded hash and given evenly spaced fractional ranks
between 0 and 1. Sorting all rows by this rank interleaves the sources proportionally, so every
contiguous range, including any shard or part of one, matches the overall source distribution.
Both rankings use range partitioning on narrow rows, so a skewed source is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.support.rows import (
    apply_decisions,
    repeat_rows,
    row_digest,
    deterministic_uniform,
)
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import (
    materialize,
    materialize_job,
    materialize_with_totals,
)


def assign_shards(
    df: DataFrame, n_shards: int, *, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both zero-based and contiguous.

    Shard row counts differ by at most one. Existing columns with these names are replaced. A null
    source forms its own stratum; other nulls and text lengths do not affect balancing. Duplicate
    rows are kept and shuffled independently. The result depends on the rows and the seed, not on
    input order or partitioning. Empty input produces empty output. Ties in fractional rank are
    broken by source order.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def compute_assignments() -> DataFrame:
        stratum = F.struct(quoted_col(source).alias("source")).alias("stratum")
        digest_counts, totals = materialize_with_totals(
            df.groupBy(row_digest(df), stratum).count(),
            n_rows=F.coalesce(F.sum("count"), F.lit(1)),
        )
        positions = _interleave(repeat_rows(digest_counts, "count"), seed)
        n_rows = F.lit(totals["n_rows"]).cast("long")
        shard = _integer_divide(F.col("position") * n_shards, n_rows)
        first_position = _integer_divide(shard * n_rows + n_shards - 1, F.lit(n_shards))
        slot = (F.col("position") - first_position).alias("slot")
        return positions.select(
            "digest", "repeat", shard.cast("int").alias("shard"), slot
        )

    return apply_decisions(df, materialize_job(df.sparkSession, compute_assignments))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows with `shard` and `slot` to a new directory as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows
    in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _interleave(df: DataFrame, seed: int) -> DataFrame:
    """Return each row's `digest`, `repeat` and `position` in the interleaved order."""
    shuffle_key = F.xxhash64(F.lit(seed), "digest", "repeat").alias("draw")
    keyed_df = df.select("stratum", shuffle_key, "digest", "repeat")
    ranked_df = number_rows(keyed_df, keyed_df.columns, "n")
    strata = materialize(
        ranked_df.groupBy("stratum").agg(
            F.min("n").alias("first"), F.count("*").alias("size")
        )
    )
    # Use a per-source random offset so that single-row sources don't all land in the same shard.
    offset = deterministic_uniform(F.lit(seed), "stratum")
    fractional_rank = ((F.col("n") - F.col("first") + offset) / F.col("size")).alias(
        "fraction"
    )
    fractions_df = ranked_df.join(strata, "stratum").select(
        "digest", "repeat", fractional_rank, "n"
    )
    return number_rows(fractions_df, ["fraction", "n"], "position")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
