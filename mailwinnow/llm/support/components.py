"""Cluster rows into connected components using links between exact-duplicate groups.

Rows with identical content form a group, represented by a single `node`. Tasks never emit the
individual links they find, only a link count and one spanning forest edge per node.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.plans.scratch import materialize, materialize_with_totals

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def group_exact_duplicates(members_df: DataFrame) -> DataFrame:
    """Return the minimum `node`, minimum `id` and row count (`n_copies`) per non-null `digest`."""
    return materialize(
        members_df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("id").alias("id"),
            F.count("*").alias("n_copies"),
        )
    )


def summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarise links between rows as `LINK_SUMMARY_SCHEMA`. `tile` needs `node` and `n_copies`."""
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(tile))
    n_links = (n_links + np.bincount(right, n_copies[left], len(tile))).astype(np.int64)
    parents = np.arange(len(tile))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parents, nodes)
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": min_nodes[parents[has_links]],
            "n_links": n_links[has_links],
        }
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` must be materialized, with each edge pointing from a `node` to a smaller `root`.
    Small-star and large-star steps alternate until every component is a star (Kiveris et al.,
    2014), which takes a logarithmic number of steps even on a path graph. Adjacency lists are
    never built.
    """
    for step in cycle([_small_star, _large_star]):
        undirected_df = edges_df.select("node", F.col("root").alias("other")).union(
            edges_df.select("root", "node")
        )
        is_leaf = F.col("least") == F.col("greatest")
        neighbours_df, totals = materialize_with_totals(
            undirected_df.groupBy("node")
            .agg(F.min("other").alias("least"), F.max("other").alias("greatest"))
            .where(F.col("least") < F.col("node")),
            n_unsettled=F.count_if(~is_leaf),
        )
        if not totals["n_unsettled"]:
            return neighbours_df.select("node", F.col("least").alias("root"))
        edges_df = materialize(
            step(edges_df, neighbours_df.drop("greatest")).distinct()
        )


def _small_star(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_df.join(neighbours_df, "node").select(
        node.alias("node"), F.col("least").alias("root")
    )


def _large_star(edges_df: DataFrame, neighbours_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        neighbours_df.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def assign_component_ids(
    members_df: DataFrame, groups_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Replace each member's `digest` with its `n_links` and `component_id`.

    Members of an exact-duplicate group are linked to each other and to all members of linked
    groups. A member with a null digest has no links. A component's ID is its minimum non-null `id`.
    """
    summaries_df = materialize(summaries_df)
    roots_df = connected_components(
        summaries_df.where("root < node").select("node", "root")
    )
    degrees_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_groups_df = materialize(
        groups_df.join(roots_df, "node", "left")
        .join(degrees_df, "node", "left")
        .select(
            "digest",
            "id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    component_ids_df = materialize(
        linked_groups_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    labels_df = linked_groups_df.join(component_ids_df, "root").select(
        "digest", "n_links", "component_id"
    )
    null_digest_df = members_df.where(F.col("digest").isNull()).withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}
    )
    return (
        members_df.join(labels_df, "digest").unionByName(null_digest_df).drop("digest")
    )
