"""Replicate wide rows to the shards that need them, including hot keys needed by every shard."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.plans.scratch import materialize


@dataclass(frozen=True)
class FanOut:
    """A replication tree over shards, in which each node copies a row at most `width` times.

    A plain join would create all copies of a row in one task. `levels` maps each key to the shard
    groups that need it, from the root down. It is empty if there are at most `width` shards.
    """

    key: str
    width: int
    n_tasks: int
    levels: list[DataFrame]

    @classmethod
    def plan(
        cls, routes: DataFrame, key: str, n_shards: int, width: int, n_tasks: int
    ) -> "FanOut":
        """Materialize the tree from a routing table with one row per key and target `shard`."""
        if width < 2:
            raise ValueError(f"a tree needs a width of at least 2: {width}")
        levels = []
        while n_shards > width:
            routes = materialize(
                routes.select(key, _parent_shard(width).alias("shard")).distinct()
            )
            levels = [routes, *levels]
            n_shards = math.ceil(n_shards / width)
        return cls(key, width, n_tasks, levels)

    def hand_out(self, rows: DataFrame, routes: DataFrame) -> DataFrame:
        """Inner join `rows` to the routing table used in `plan`, which may have extra columns."""
        top_level, *lower_levels = *self.levels, routes
        routed = top_level.join(rows, self.key)
        keys = [self.key, "_parent"]
        for level in lower_levels:
            parents = routed.withColumnRenamed("shard", "_parent").repartition(
                self.n_tasks, *keys
            )
            children = level.withColumn("_parent", _parent_shard(self.width))
            joined = children.repartition(self.n_tasks, *keys).join(
                parents.hint("merge"), keys
            )
            routed = joined.drop("_parent")
        return routed


def _parent_shard(width: int) -> Column:
    return (F.col("shard") / width).cast("int")
