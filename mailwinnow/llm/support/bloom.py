"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 32 * 2**20

# Each key sets three bits in one 64-bit cell. These shifts extract the bit indices from the key.
_SHIFTS = (40, 46, 52)
_KEYS_PER_CELL = 4


class BloomFilter(NamedTuple):
    """A blocked Bloom filter. It has no false negatives; false positives increase as it fills."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build a filter of at most `MAX_BYTES` from a materialized `key` column of 64-bit hashes."""
        n_cells = min(
            1 << (keys.count() // _KEYS_PER_CELL).bit_length(), MAX_BYTES // 8
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        cells_df = keys.groupBy(F.col("key").bitwiseAND(n_cells - 1)).agg(
            F.bit_or(F.expr(bitmask_sql))
        )
        cell_indices, bitmasks = (
            column.to_numpy() for column in cells_df.toArrow().columns
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_indices] = bitmasks
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        keys = keys.view(np.int64)
        cells = self.cells.take(keys & (len(self.cells) - 1))
        all_bits_set = 1
        for shift in _SHIFTS:
            all_bits_set = all_bits_set & (cells >> (keys >> shift & 63))
        return all_bits_set.astype(bool)
