"""Run pairwise comparisons within each cell (bucket) in tasks of bounded size.

Every node assigned to a cell is a query (`is_guest`). Nodes indexed in that cell (`resident`) are
also candidates (`is_host`). Both sides are hash-partitioned into chunks sized by weight, and a tile
pairs one query chunk with one candidate chunk. Each query-candidate pair falls in exactly one tile,
so a skewed cell, such as one holding a third of all rows, is split across many tasks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.plans.scratch import materialize


def compare_in_tiles(
    assignments_df: DataFrame,
    payloads_df: DataFrame,
    chunk_weight: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare` to the rows of each tile.

    `assignments_df` must be materialized and have `cell`, `node`, `weight` and `resident` columns.
    Tile rows also have `is_host`, `is_guest` and the columns of `payloads_df`, joined on `node`.
    """

    def count_chunks(weight: Column) -> Column:
        return F.ceil(F.sum(F.least(weight, F.lit(chunk_weight))) / chunk_weight)

    def build_tile_keys(
        count_col: str, get_chunk_pair: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        def to_tile_key(chunk: Column) -> Column:
            candidate_index, query_index = get_chunk_pair(chunk)
            return F.struct(candidate_index.alias("hosts"), query_index.alias("guests"))

        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1), to_tile_key
        )

    cell_stats_df = materialize(
        assignments_df.groupBy("cell")
        .agg(
            F.count("*").alias("n_visits"),
            count_chunks(F.col("weight") * F.col("resident").cast("int")).alias(
                "n_host_chunks"
            ),
            count_chunks(F.col("weight")).alias("n_guest_chunks"),
        )
        .where(F.col("n_visits") > 1)
    )
    candidate_chunk = F.pmod(F.xxhash64("node"), "n_host_chunks")
    query_chunk = F.pmod(F.xxhash64("node"), "n_guest_chunks")
    query_tiles = build_tile_keys("n_host_chunks", lambda chunk: (chunk, query_chunk))
    candidate_tiles = build_tile_keys(
        "n_guest_chunks", lambda chunk: (candidate_chunk, chunk)
    )
    node_tiles = F.when(
        F.col("resident"), F.array_union(query_tiles, candidate_tiles)
    ).otherwise(query_tiles)
    tile_members_df = (
        assignments_df.join(cell_stats_df, "cell")
        .select("*", F.inline(node_tiles))
        .select(
            *assignments_df.columns,
            "hosts",
            "guests",
            (F.col("resident") & (F.col("hosts") == candidate_chunk)).alias("is_host"),
            (F.col("guests") == query_chunk).alias("is_guest"),
        )
    )
    tile_groups = tile_members_df.join(payloads_df, "node").groupBy(
        "cell", "hosts", "guests"
    )
    return tile_groups.applyInArrow(compare, schema)


def select_tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's query and candidate row indices, and a mask of the pairs to compare.

    A pair of `resident` nodes occurs in both orders, so only one order is selected.
    """
    query_rows, candidate_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_guest", "is_host")
    )
    nodes = tile["node"].to_numpy()
    is_indexed = tile["resident"].to_numpy()
    return (
        query_rows,
        candidate_rows,
        ~is_indexed[query_rows, None]
        | (nodes[query_rows, None] < nodes[candidate_rows]),
    )
