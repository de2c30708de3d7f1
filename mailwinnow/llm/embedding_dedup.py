"""Detect near-duplicate embeddings by counting collisions in sorted random projections.

Unit vectors are projected onto many random directions. A vector collides with those in a window
centred on its own projected value (Huang et al., 2015). Similar vectors collide in nearly all
projections and others in few, so cosine similarity is computed only for pairs with a minimum
collision count. This is the highest count that still meets the target recall for a pair exactly at
the threshold. Candidate pairs come from the windows of the first few sorted projections and are
pruned as soon as they can no longer reach the minimum.

A window contains a fixed fraction of all vectors, so counting over a whole group takes quadratic
time, distributed over tiles of bounded size. A large group can instead be partitioned into cells
(LSH buckets) by the signs of additional projections, repeated for as many rounds (cuts) as the
recall requires. Rounds run sequentially, so shuffle disk usage does not grow with their number.

A recall of 1 gives exact results: groups are not partitioned, and the windows are wide enough that
every matching pair collides in every projection.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.support.arrays import ranges, slices_by_weight
from mailwinnow.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_component_ids,
    summarise_links,
)
from mailwinnow.llm.support.rows import compute_digest
from mailwinnow.llm.support.tiles import compare_in_tiles
from mailwinnow.plans.scratch import (
    materialize,
    materialize_job,
    materialize_with_totals,
)

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_COLLISION_WINDOW = 3.5
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class CollisionCounter:
    """Links vectors whose cosine similarity is at least `threshold`, with no false positives.

    Each such pair is found with a probability of at least `recall`.
    """

    threshold: float = 0.98
    recall: float = 0.999
    n_projections: int = 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall <= 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(f"invalid settings: {self}")

    def min_collisions(self) -> int:
        """Return the minimum collision count for a candidate pair.

        A pair at the threshold falls short with at most half the allowed false negative rate.
        """
        if self.recall == 1:
            return self.n_projections
        p = math.erf(_COLLISION_WINDOW / math.sqrt(2))
        n = self.n_projections
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def n_cuts(self, n_signs: int) -> int:
        """Return the number of partitioning rounds needed with `n_signs` sign bits per round.

        A pair at the threshold is separated in every round with at most the remaining half of the
        allowed false negative rate.
        """
        if not n_signs:
            return 1
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** n_signs
        return math.ceil(math.log((1 - self.recall) / 2) / math.log(1 - p_same_cell))

    def cell_codes(self, vectors: pa.Array, n_signs: pa.Array) -> pa.Array:
        """Return each vector's cell code per round: its sign bits packed into an integer."""
        shapes = np.stack(
            [pc.list_value_length(vectors).to_numpy(), n_signs.to_numpy()], axis=1
        )
        result = [None] * len(vectors)
        for dimension, n_bits in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == (dimension, n_bits)).all(axis=1))
            matrix, rounds = _matrix(vectors.take(indices)), range(
                1, 1 + self.n_cuts(n_bits)
            )
            signs = (
                matrix @ self._lines(round_id, dimension, n_bits) > 0
                for round_id in rounds
            )
            codes = np.array([bits @ (1 << np.arange(n_bits)) for bits in signs])
            for row, row_codes in zip(indices, codes.T):
                result[row] = row_codes
        return pa.array(result, pa.list_(pa.int64()))

    def links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right row indices of the matching pairs assigned to this tile."""
        queries, points = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("is_guest", "is_host")
        )
        nodes = tile["node"].to_numpy()
        vectors = _matrix(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        directions = self._lines(0, vectors.shape[1], self.n_projections)
        half_width = _COLLISION_WINDOW * math.sqrt(2 - 2 * self.threshold)
        if self.recall == 1:
            # Projecting onto a unit direction never increases the distance between two vectors.
            directions = directions / np.linalg.norm(directions, axis=0)
            half_width = half_width / _COLLISION_WINDOW + 1e-7
        projections = np.ascontiguousarray((vectors @ directions / norms[:, None]).T)
        min_collisions = self.min_collisions()
        candidates = find_candidate_pairs(
            projections, queries, points, nodes, half_width, min_collisions
        )
        left, right = np.hstack([np.zeros((2, 0), np.int64), *candidates])
        # Deduplicate across rounds: count a pair only in the first round where it shares a cell.
        for codes in (
            pc.list_flatten(tile["earlier_codes"]).to_numpy().reshape(len(tile), -1).T
        ):
            left, right = np.compress(
                codes[left] != codes[right], [left, right], axis=1
            )
        dot_products = np.empty(len(left))
        for batch in slices_by_weight(np.full(len(left), vectors.shape[1]), 2**17):
            dot_products[batch] = np.einsum(
                "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
            )
        is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
        return left[is_match], right[is_match]

    def _lines(self, stream_id: int, dimension: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimension, count)
        )


def near_duplicate_groups(
    rows: DataFrame,
    counter: CollisionCounter = CollisionCounter(),
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    cell_rows: int | None = 1024,
    tile_rows: int = 1024,
    cuts_at_once: int = 1,
) -> DataFrame:
    """Group near-duplicate vectors and return each row's id, `n_links`, `component_id` and `kept`.

    `n_links` is the number of other rows linked directly to the row. `component_id` is the smallest
    id in its connected component, including its own, and `kept` is true if that is the row's id.
    Identical vectors are always linked. The similarity threshold is inclusive.

    Groups are partitioned into cells of about `cell_rows` vectors, unless `cell_rows` is None or
    the counter's recall is 1. Each task compares about `tile_rows` vectors against as many others.
    `cuts_at_once` sets the rounds per pass, trading disk usage for fewer passes. Neither it nor
    `tile_rows` affects the result.

    Vectors are compared in double precision, and only if they have the same dimension and `within`
    value. A row has no links if its `within` value is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Rows with null or duplicate ids are processed
    normally; `component_id` is null only if every id in the component is null. Other columns are
    ignored. Empty input produces empty output.
    """
    if min(tile_rows, cuts_at_once, 1 if cell_rows is None else cell_rows) < 1:
        raise ValueError("cell_rows, tile_rows and cuts_at_once must be at least 1")
    if cell_rows is None or counter.recall == 1:
        cell_rows = sys.maxsize
    values = quoted_col(vector).cast("array<double>")
    group_key = quoted_col(within) if within else F.lit(0)
    is_valid = group_key.isNotNull() & _is_finite_nonzero(values)
    vectors = rows.select(
        quoted_col(id).alias("id"),
        F.monotonically_increasing_id().alias("node"),
        F.when(is_valid, compute_digest(group_key, values)).alias("digest"),
        compute_digest(group_key, F.size(values)).alias("group"),
        quoted_col(vector).alias("vector"),
    )

    def summarise_tile(tile: pa.Table) -> pa.Table:
        return summarise_links(tile, *counter.links(tile))

    def compute_components() -> DataFrame:
        members = materialize(vectors)
        duplicate_groups = group_exact_duplicates(members)
        nodes = members.join(duplicate_groups.select("node", "n_copies"), "node")
        assignments, n_rounds = _assign_cells(nodes, counter, cell_rows)

        def run_pass(first_round: int) -> DataFrame:
            batch = assignments.where(
                F.col("cut").between(first_round, first_round + cuts_at_once - 1)
            )
            payloads = members.select("node", "vector")
            return materialize(
                compare_in_tiles(
                    batch, payloads, tile_rows, summarise_tile, LINK_SUMMARY_SCHEMA
                )
            )

        summaries = reduce(
            DataFrame.union, map(run_pass, range(0, n_rounds, cuts_at_once))
        )
        return assign_component_ids(
            members.select("id", "digest"), duplicate_groups, summaries
        )

    is_representative = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    components = materialize_job(rows.sparkSession, compute_components)
    return components.select(
        F.col("id").alias(id), "n_links", "component_id", is_representative
    )


def find_candidate_pairs(
    projections: np.ndarray,
    queries: np.ndarray,
    points: np.ndarray,
    node_ids: np.ndarray,
    half_width: float,
    min_collisions: int,
) -> Iterator[np.ndarray]:
    """Yield batches of (query, point) pairs that collide at least `min_collisions` times.

    `projections` has one row per random direction. Only pairs where the point has the greater node
    id are included. Each pair is emitted once, from the first projection in which it collides.
    """
    max_misses = len(projections) - max(min_collisions, 1)
    for i, values in enumerate(projections[: max_misses + 1]):
        sorted_points = points[np.argsort(values[points])]
        starts = values[sorted_points].searchsorted(
            values[queries] - half_width, "left"
        )
        sizes = (
            values[sorted_points].searchsorted(values[queries] + half_width, "right")
            - starts
        )
        for batch in slices_by_weight(sizes, _PAIRS_PER_BATCH):
            neighbours = sorted_points[ranges(starts[batch], sizes[batch])]
            pairs = np.array([np.repeat(queries[batch], sizes[batch]), neighbours])
            pairs = pairs.compress(np.less(*node_ids.take(pairs)), axis=1)
            misses = np.full(pairs.shape[1], i, np.uint8)
            for j in [*range(i), *range(i + 1, len(projections))]:
                centre, value = projections[j].take(pairs)
                is_miss = (value < centre - half_width) | (value > centre + half_width)
                misses += is_miss & (j > i)
                is_candidate = is_miss if j < i else misses <= max_misses
                pairs = pairs.compress(is_candidate, axis=1)
                misses = misses.compress(is_candidate)
            yield pairs


def _assign_cells(
    nodes: DataFrame, counter: CollisionCounter, cell_rows: int
) -> tuple[DataFrame, int]:
    """Return each node's cell per round (`cut`) and the maximum round count across groups."""

    @F.arrow_udf("array<long>")
    def cell_codes(vectors: pa.Array, n_signs: pa.Array) -> pa.Array:
        return counter.cell_codes(vectors, n_signs)

    n_signs = F.greatest(F.ceil(F.log2(F.count("*") / cell_rows)), F.lit(0))
    groups, totals = materialize_with_totals(
        nodes.groupBy("group").agg(n_signs.alias("n_signs")), n_signs=F.max("n_signs")
    )
    assignments = materialize(
        nodes.join(groups, "group")
        .withColumn("codes", cell_codes.asNondeterministic()("vector", "n_signs"))
        .select("*", F.posexplode("codes").alias("cut", "code"))
        .select(
            F.concat_ws(":", "group.high", "group.low", "cut", "code").alias("cell"),
            "cut",
            "node",
            "n_copies",
            F.slice("codes", 1, F.col("cut")).alias("earlier_codes"),
            F.lit(1).alias("weight"),
            F.lit(True).alias("resident"),
        )
    )
    return assignments, counter.n_cuts(totals["n_signs"] or 0)


def _is_finite_nonzero(values: Column) -> Column:
    all_finite = F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(values, lambda value: value != 0)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
