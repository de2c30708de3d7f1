"""Compute per-row decisions on a narrow DataFrame and join them back without a primary key.

Each row is identified by a 128-bit digest of all its columns. Exact duplicates are
indistinguishable, so they collapse into one digest with a count. The input is read twice and must
not change between reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from mailwinnow.functions.columns import quoted_col

_DIGEST_FIELDS = ["high", "low"]

# Approximate maximum number of copies of one row to generate and join in a single chunk.
REPEATS_PER_PART = 2**16


def row_digest(df: DataFrame) -> Column:
    """Return a `digest` column that hashes all columns of each row."""
    values = []
    for field in df.schema:
        value = quoted_col(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        # Spark's hash functions skip nulls, so (null, x) and (x, null) would collide without a flag.
        values += [value.isNull(), F.to_json(value) if is_nested else value]
    return compute_digest(*values)


def compute_digest(*values: Column) -> Column:
    """Compute a 128-bit `digest` of the given columns."""
    hashes = [
        F.xxhash64(F.lit(field), *values).alias(field) for field in _DIGEST_FIELDS
    ]
    return F.struct(*hashes).alias("digest")


def apply_decisions(df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join each decision to its source row on `digest`, adding the decision's other columns.

    Decision columns replace source columns with the same names. `decisions_df` must be
    materialized. If a digest can have multiple decisions, they must retain the `repeat` column from
    `repeat_rows`. Source rows are shuffled once by digest, and a second time only if a digest has
    enough decisions to require salting.
    """
    # The join only reuses the deduplication's partitioning if the keys are top-level columns.
    hashed_df = df.select(row_digest(df), F.struct("*").alias("row"))
    distinct_df = hashed_df.select("digest.*", "row").dropDuplicates(_DIGEST_FIELDS)
    decision_cols = [
        name for name in decisions_df.columns if name not in ("digest", "repeat")
    ]
    source_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in decision_cols
    ]
    keyed_decisions_df = decisions_df.select("digest.*", "*").drop("digest")
    return _salted_join(distinct_df, keyed_decisions_df).select(
        *source_cols, *decision_cols
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row of a materialized DataFrame `count_col` times, indexed from 0 by `repeat`.

    Only rows exceeding `REPEATS_PER_PART` are shuffled, to spread their expansion across tasks.
    """
    zero = F.lit(0).cast("long")
    last_index = F.col(count_col) - 1
    single_chunk_df = df.where(
        F.col(count_col).between(1, REPEATS_PER_PART)
    ).withColumn("repeat", zero)
    multi_chunk_df = (
        df.where(F.col(count_col) > REPEATS_PER_PART)
        .withColumn(
            "repeat", F.explode(F.sequence(zero, last_index, F.lit(REPEATS_PER_PART)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    repeat_indices = F.sequence(
        "repeat", F.least(last_index, F.col("repeat") + REPEATS_PER_PART - 1)
    )
    return single_chunk_df.union(multi_chunk_df).withColumn(
        "repeat", F.explode(repeat_indices)
    )


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def _salted_join(distinct_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join on digest, salting skewed keys by replicating their source row once per repeat chunk."""
    repeat = F.col("repeat")
    if (
        "repeat" not in decisions_df.columns
        or not decisions_df.where(repeat == REPEATS_PER_PART).count()
    ):
        return distinct_df.join(decisions_df, _DIGEST_FIELDS)
    salted_df = decisions_df.withColumn("part", repeat - repeat % REPEATS_PER_PART)
    salts_df = salted_df.where(repeat == F.col("part")).select(*_DIGEST_FIELDS, "part")
    return distinct_df.join(salts_df, _DIGEST_FIELDS).join(
        salted_df, [*_DIGEST_FIELDS, "part"]
    )
