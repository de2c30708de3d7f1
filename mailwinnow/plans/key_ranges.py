"""Prune large table scans to the key ranges that a batch needs.

Parquet stores min/max statistics for every row group and page. A small set of range predicates is
pushed down and checked against them, so scans of a table sorted by key skip non-matching data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64

# Split a batch's key span into about 2**_BUCKET_BITS buckets to bound the size of the collect.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class KeyRanges:
    """Ascending, disjoint, inclusive ranges of an integer `key`."""

    key: str
    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(
        cls, batch: DataFrame, key: str, max_ranges: int = MAX_RANGES
    ) -> "KeyRanges":
        """Build at most `max_ranges` ranges covering every non-null key in the batch.

        The ranges exclude the widest gaps between non-empty buckets.
        """
        min_max_aggs = F.min(key), F.max(key)
        min_key, max_key = batch.agg(*min_max_aggs).first()
        if min_key is None:
            return cls(key, ())
        shift = max(0, (max_key - min_key).bit_length() - _BUCKET_BITS)
        buckets = (
            batch.dropna(subset=key)
            .groupBy(F.shiftright(key, shift))
            .agg(*min_max_aggs)
        )
        _, lows, highs = zip(*sorted(buckets.collect()))
        gaps = sorted(
            ((lows[i] - highs[i - 1], i) for i in range(1, len(lows))), reverse=True
        )
        split_points = sorted(i for gap, i in gaps[: max_ranges - 1] if gap > 1)
        bucket_ranges = zip([0, *split_points], [*split_points, len(lows)])
        return cls(
            key, tuple((lows[start], highs[stop - 1]) for start, stop in bucket_ranges)
        )

    def of(self, table: DataFrame) -> DataFrame:
        """Filter a table to rows whose key falls within one of the ranges."""
        filters = [
            f"`{self.key}` >= {low} AND `{self.key}` <= {high}"
            for low, high in self.ranges
        ]
        return table.where(" OR ".join(filters) or "false")
