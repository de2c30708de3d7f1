"""Test that key ranges cover every key in a batch and enable data skipping on sorted tables."""

import random

import pytest
from pyspark.sql import functions as F

from mailwinnow.plans.key_ranges import KeyRanges
from mailwinnow.sources.tables import create_small_table
from mailwinnow.sources.versions import KeyedTable, StoredTable

ROWS_PER_WRITE = 250_000


def ids(spark, values):
    return create_small_table(spark, [(value,) for value in values], "id long")


def collect_ids_and_rows_read(df):
    matched_ids = sorted(row.id for row in df.collect())
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    counts = (
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
    return matched_ids, sum(counts)


@pytest.mark.parametrize(
    "keys, most, expected",
    [
        ([], 4, []),
        ([None], 4, []),
        ([7, None, 7], 4, [(7, 7)]),
        ([1, 2, 3, 9, 10, 500], 4, [(1, 3), (9, 10), (500, 500)]),
        ([1, 2, 3, 9, 10, 500], 2, [(1, 10), (500, 500)]),
        ([1, 2, 3, 9, 10, 500], 1, [(1, 500)]),
        ([-(2**63), -1, 0, 2**63 - 1], 4, [(-(2**63),) * 2, (-1, 0), (2**63 - 1,) * 2]),
    ],
)
def test_ranges_exclude_largest_gaps(spark, keys, most, expected):
    batch = ids(spark, keys)
    key_ranges = KeyRanges.covering(batch, "id", most)
    assert list(key_ranges.ranges) == expected
    assert key_ranges.of(batch).count() == len(keys) - keys.count(None)


def test_sparse_keys_are_covered_within_range_limit(spark):
    batch = ids(spark, random.Random(0).sample(range(-(10**12), 10**12), 20_000))
    key_ranges = KeyRanges.covering(batch, "id")
    assert len(key_ranges.ranges) == 64
    assert key_ranges.of(batch).count() == 20_000


@pytest.mark.parametrize("keyed", [False, True])
def test_distant_key_lookup_skips_most_of_compacted_table(
    spark, tmp_path, set_conf, keyed
):
    if keyed:
        table = KeyedTable(spark, str(tmp_path), "id", max_versions=3, sorted_by="id")
    else:
        table = StoredTable(spark, str(tmp_path), sorted_by="id")
    for start in range(0, 4 * ROWS_PER_WRITE, ROWS_PER_WRITE):
        batch = spark.range(start, start + ROWS_PER_WRITE).repartition(4)
        (table.upsert if keyed else table.append)(
            batch.sortWithinPartitions(F.hash("id"))
        )
    assert len(table.current()) == 1
    lookup_ids = [5, 4 * ROWS_PER_WRITE - 5]
    set_conf("spark.sql.adaptive.enabled", "false")
    matched_ids, n_read = collect_ids_and_rows_read(
        KeyRanges.covering(ids(spark, lookup_ids), "id").of(table.read())
    )
    assert matched_ids == lookup_ids
    assert n_read < ROWS_PER_WRITE / 5
