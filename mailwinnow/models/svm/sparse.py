"""A batch of sparse rows, with the matrix products that tasks need."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint() -> Column:
    """The index of a vector's private feature: a negative hash that ignores the last digits."""
    return F.xxhash64("indices", F.col("values").cast("array<float>")).bitwiseOR(
        -(2**63)
    )


class SparseRows(NamedTuple):
    """The entries of successive rows. `sizes` tells how many belong to each."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Read the columns `indices` and `values`."""
        indices = batch["indices"]
        values = batch["values"]
        parts = (
            indices.value_lengths(),
            indices.flatten(),
            values.flatten().cast(pa.float64()),
        )
        return cls(*(part.to_numpy() for part in parts))

    def compact(self) -> tuple[np.ndarray, "SparseRows"]:
        """The columns in use, in order, and these rows renumbered to match."""
        used, columns = np.unique(self.columns, return_inverse=True)
        return used, self._replace(columns=columns.astype(np.int32))

    def between(self, start: int, stop: int) -> "SparseRows":
        """Some consecutive rows."""
        entries = slice(self.sizes[:start].sum(), self.sizes[:stop].sum())
        return SparseRows(
            self.sizes[start:stop], self.columns[entries], self.values[entries]
        )

    def squared(self) -> "SparseRows":
        """These rows with each entry squared."""
        return self._replace(values=self.values**2)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The product of each row with a dense vector."""
        return self._row_sums(weights.take(self.columns) * self.values)

    def weighted_sum(self, factors: np.ndarray) -> np.ndarray:
        """The sum of the rows, each times its factor."""
        return np.bincount(self.columns, np.repeat(factors, self.sizes) * self.values)

    def squared_lengths(self) -> np.ndarray:
        """The squared length of each row."""
        return self._row_sums(self.values**2)

    def products(self, few: "SparseRows") -> np.ndarray:
        """The matrix of products of these rows with a few others."""
        used, rows = self.compact()
        places = np.where(
            np.isin(few.columns, used), np.searchsorted(used, few.columns), -1
        )
        result = np.empty((len(self.sizes), len(few.sizes)))
        for other, (size, end) in enumerate(zip(few.sizes, np.cumsum(few.sizes))):
            dense = np.zeros(len(used) + 1)
            dense[places[end - size : end]] = few.values[end - size : end]
            result[:, other] = rows.dot(dense)
        return result

    def _row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.sizes))
        filled = self.sizes > 0
        sums[filled] = np.add.reduceat(
            entries, (np.cumsum(self.sizes) - self.sizes)[filled]
        )
        return sums
