"""Exact ranks and medians without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.plans.scratch import materialize

# `monotonically_increasing_id` uses this many low bits for the row number and the remaining high
# bits for the partition id.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based global row number following `order_by`, which must have no ties.

    Rows are range-partitioned on the full sort key, so rows with equal leading columns are still
    distributed across tasks. Only one count per partition is collected.
    """
    ordered = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition = F.shiftright(name, _ROW_BITS).cast("int")
    index = F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    sizes = dict(ordered.groupBy(partition).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return ordered.withColumn(
        name, F.get(F.lit(np.fromiter(offsets, np.int64)), partition) + index
    )


def aggregate_with_median(
    rows: DataFrame, key: str, value_column: str, id_column: str, *aggs: Column
) -> DataFrame:
    """Compute the given aggregates and the exact `median` of a non-null column per key.

    Spark's built-in exact median collects a group's values in one task. Instead, this ranks all
    rows by key and value, then joins each group to its one or two middle ranks. `id_column` must
    uniquely identify each row.
    """
    ranked = number_rows(rows, [key, value_column, id_column], "_rank")
    groups = ranked.groupBy(key).agg(
        *aggs, (F.min("_rank") + F.max("_rank")).alias("_ends")
    )
    output_columns = [name for name in groups.columns if name != "_ends"]
    median_ranks = F.array(
        F.shiftright("_ends", 1), F.shiftright(F.col("_ends") + 1, 1)
    )
    return (
        groups.select(*output_columns, F.explode(median_ranks).alias("_rank"))
        .join(ranked.select("_rank", F.col(value_column).alias("_middle")), "_rank")
        .groupBy(*output_columns)
        .agg(F.avg("_middle").alias("median"))
    )
