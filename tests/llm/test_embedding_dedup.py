import math

import numpy as np
import pytest

from mailwinnow.llm.embedding_dedup import (
    CollisionCounter,
    find_candidate_pairs,
    near_duplicate_groups,
)
from mailwinnow.llm.queries import similar_embeddings
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_with_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(("n_points", "needed"), [(0, 1), (100, 1), (200, 3), (300, 5)])
def test_pairs_meeting_collision_threshold_are_emitted_once(n_points, needed):
    projections = np.random.default_rng(0).normal(size=(8, 300))
    queries = np.arange(0, 300, 7)
    points = np.arange(n_points)
    ids = -np.arange(300)
    collisions = (np.abs(projections[:, :, None] - projections[:, None]) <= 0.4).sum(
        axis=0
    )
    expected = [
        [q, p] for q in queries for p in points if p < q and collisions[q, p] >= needed
    ]
    actual = find_candidate_pairs(projections, queries, points, ids, 0.4, needed)
    assert sorted(pair for pairs in actual for pair in pairs.T.tolist()) == expected


def test_large_label_group_with_exact_search_and_default_recall(spark, table, tmp_path):
    rng = np.random.default_rng(3)
    originals = rng.normal(size=(6_000, 24))
    vectors = np.array(
        [
            *originals,
            *(
                make_vector_with_similarity(vector, 0.98001, rng)
                for vector in originals
            ),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.98).sum(1) - 1
            for chunk in np.split(unit_vectors, 60)
        ]
    )
    df = table([(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA)
    exact = sorted(near_duplicate_groups(df, CollisionCounter(recall=1)).collect())
    assert [row.n_links for row in exact] == expected.tolist()

    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    approximate = sorted(similar_embeddings(spark, str(tmp_path)).collect())
    assert all(row.n_links <= n for row, n in zip(approximate, expected, strict=True))
    assert sum(map(tuple.__eq__, approximate, exact)) >= 0.999 * len(exact)


def test_higher_recall_requires_fewer_collisions_and_more_partitionings():
    low_recall = CollisionCounter(recall=0.9)
    high_recall = CollisionCounter(recall=0.9999)
    assert 16 < high_recall.min_collisions() < low_recall.min_collisions() < 32
    assert (
        1 == high_recall.n_cuts(0) < low_recall.n_cuts(20) < high_recall.n_cuts(20) < 40
    )


@pytest.mark.parametrize(("recall", "cell_rows"), [(0.999, 4096), (0.95, 128)])
def test_finds_pairs_just_above_threshold_without_false_positives(
    table, recall, cell_rows
):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(1_000):
        vector = rng.normal(size=48)
        neighbour = make_vector_with_similarity(
            vector, 0.98001 if pair_id < 800 else 0.97999, rng
        )
        rows += [(2 * pair_id, vector, 0), (2 * pair_id + 1, neighbour, 0)]
    counter = CollisionCounter(recall=recall)
    actual = near_duplicate_groups(
        table(rows, SCHEMA), counter, cell_rows=cell_rows
    ).collect()
    assert {row.n_links for row in actual if row.vec_id >= 1_600} == {0}
    assert max(row.n_links for row in actual) == 1
    assert sum(row.n_links for row in actual) / 1_600 >= recall - 0.01


@pytest.mark.parametrize("cuts_at_once", [1, 3])
def test_dense_cluster_of_near_and_exact_duplicates_matches_brute_force(
    table, cuts_at_once
):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    vectors = [
        make_vector_with_similarity(centre, 0.998, rng) * rng.uniform(0.1, 9)
        for _ in range(150)
    ]
    vectors += [centre] * 50 + list(rng.normal(size=(100, 32)))
    vectors += [
        np.pad([math.cos(step / 8), math.sin(step / 8)], (0, 30)) for step in range(12)
    ]
    labels = [int(i % 5 == 0 and i < 300) for i in range(len(vectors))]
    unit_vectors = np.array([vector / np.linalg.norm(vector) for vector in vectors])
    ids = rng.permutation(len(vectors)).tolist()
    cosines = unit_vectors @ unit_vectors.T
    groups = plain.reference_connected_components(
        ids, lambda a, b: labels[a] == labels[b] and cosines[a, b] >= 0.98
    )
    expected = [
        (vec_id, n_links, group_id, vec_id == group_id)
        for vec_id, (n_links, group_id) in zip(ids, groups)
    ]
    df = table(zip(ids, vectors, labels), SCHEMA)
    partition_options = {"cell_rows": 40, "tile_rows": 40, "cuts_at_once": cuts_at_once}
    actual = near_duplicate_groups(df, within="label", **partition_options)
    assert plain.bag(actual) == plain.bag(expected)


def test_handles_edge_case_vectors_labels_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(2, [1e-300, 0.0], 1), *[(3, [1e300, 1e298], 1)] * 2, (None, [1, 0], 1)]
    expected += [
        (2, 3, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    rows += [(5, [49.0, 9.0, 3.0, 3.0], 1), (4, [1.0, 0.0, 0.0, 0.0], 1)]
    expected += [(5, 1, 4, False), (4, 1, 4, True)]
    df = table(
        [(*row, "x", "y") for row in rows], f"{SCHEMA}, node string, kept string"
    )
    assert plain.bag(near_duplicate_groups(df, within="label")) == plain.bag(expected)


def test_empty_table_returns_no_groups(table):
    assert near_duplicate_groups(table([], SCHEMA), within="label").collect() == []
