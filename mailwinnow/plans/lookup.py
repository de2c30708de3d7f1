"""Skew-aware joins to uniquely keyed lookup tables of any size, such as a vocabulary."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from mailwinnow.plans.scratch import materialize_with_totals

BROADCAST_LIMIT_SETTING = "spark.mailwinnow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
MAX_HOT_KEYS = 20_000
HOT_KEY_SAMPLE = 0.01

# Number of model tables that share the broadcast limit.
MAX_CONCURRENT_MODEL_TABLES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that this library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class LookupTable:
    """A DataFrame with a unique join key, plus its row count and estimated in-memory size."""

    rows: DataFrame
    key: str
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> "LookupTable":
        """Create a lookup table by computing size statistics for already materialized rows."""
        return cls(rows, key, *rows.agg(*_size_aggregates(rows).values()).first())

    @classmethod
    def store(cls, rows: DataFrame, key: str) -> "LookupTable":
        """Materialize the rows and compute their size statistics in the same pass."""
        return cls.store_with_totals(rows, key)[0]

    @classmethod
    def store_with_totals(
        cls, rows: DataFrame, key: str, **aggs: Column
    ) -> tuple["LookupTable", dict[str, Any]]:
        """Like `store`, but also evaluate additional aggregates in the same pass."""
        materialized, metrics = materialize_with_totals(
            rows, **_size_aggregates(rows), **aggs
        )
        return (
            cls(materialized, key, metrics.pop("n_rows"), metrics.pop("n_bytes")),
            metrics,
        )

    def select(self, *columns: Column | str) -> "LookupTable":
        """Select the key and `columns`. The size estimate is reused, so rows must not get wider."""
        return replace(self, rows=self.rows.select(self.key, *columns))

    def fits_broadcast(self) -> bool:
        """Check if `attach` broadcasts the whole table. If not, it scans the facts three times."""
        return self.n_bytes <= self._limit()

    def for_join(self) -> DataFrame:
        """Return the rows, with a sort-merge join hint if they are too large to broadcast.

        Spark estimates size from compressed files, which can be far smaller than the hash table.
        """
        return self.rows if self.fits_broadcast() else self.rows.hint("merge")

    def attach(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Enrich `facts` with this table's columns using an inner or left join on the key.

        A table within the broadcast limit is broadcast in full. Otherwise, only the rows for hot
        keys are broadcast, and the remaining facts, no longer skewed, use a shuffle join.
        """
        if self.fits_broadcast():
            return facts.join(F.broadcast(self.rows), self.key, how)
        max_bytes = self._limit()
        hot_table = self._hot_part(facts, max_bytes)
        hot_rows = (
            F.broadcast(hot_table.rows)
            if hot_table.n_bytes <= max_bytes
            else hot_table.rows
        )
        is_cold = F.col("_known").isNull() & F.col(self.key).isNotNull()
        joined = facts.join(hot_rows, self.key, "left")
        resolved = joined.where(~is_cold if how == "left" else F.col("_known")).drop(
            "_known"
        )
        cold_facts = joined.where(is_cold).select(*facts.columns)
        return resolved.unionByName(cold_facts.join(self.for_join(), self.key, how))

    def _limit(self) -> int:
        return broadcast_limit(self.rows.sparkSession)

    def _hot_part(self, facts: DataFrame, max_bytes: int) -> "LookupTable":
        """Build a lookup table of the most frequent fact keys, including unmatched ones.

        Sampling affects only the join strategy used for a row, not the result.
        """
        max_rows = max_bytes * self.n_rows // (2 * self.n_bytes)
        hot_keys = (
            facts.select(self.key)
            .sample(HOT_KEY_SAMPLE, seed=0)
            .groupBy(self.key)
            .count()
            .orderBy(F.desc("count"))
            .limit(min(MAX_HOT_KEYS, max_rows))
            .select(self.key)
        )
        joined = hot_keys.join(
            self.for_join().withColumn("_known", F.lit(True)), self.key, "left"
        )
        return LookupTable.store(joined.fillna({"_known": False}), self.key)


class ModelTable(LookupTable):
    """A model's vocabulary or weights, restricted to a fraction of the broadcast limit.

    The driver builds a new hash table for each join and retains it until garbage collection.
    A hyperparameter search fits folds concurrently and joins each fold's tables several times.
    """

    def _limit(self) -> int:
        return super()._limit() // MAX_CONCURRENT_MODEL_TABLES


def _size_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Build row count and estimated byte size aggregates for scalar and scalar-array columns."""
    row_bytes = F.lit(16 + 8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
        elif isinstance(field.dataType, ArrayType):
            row_bytes += F.coalesce(F.array_size(field.name), F.lit(0)) * 8 + 24
            if isinstance(field.dataType.elementType, StringType):
                row_bytes += F.octet_length(F.concat_ws(" " * 8, field.name))
    return {"n_rows": F.count("*"), "n_bytes": F.coalesce(F.sum(row_bytes), F.lit(0))}
