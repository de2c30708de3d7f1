from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailwinnow.llm.sharding import assign_shards, write_shards
from mailwinnow.llm.support.rows import row_digest, deterministic_uniform
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, digest string, shard string"
SOURCES = ["hot"] * 500 + ["warm"] * 200 + [None] * 90 + ["rare"] * 9
ROWS = [(n, f"text {n}", source, "mine", "old") for n, source in enumerate(SOURCES)]
ROWS += [(None, None, "hot", None, None)] * 40
ROWS += [(0, "", "hot", "", ""), (1, "x" * 10**6, "", "", "")]


@pytest.fixture(scope="module")
def assigned(table):
    return assign_shards(table(ROWS, SCHEMA), 8)


def test_rows_get_unique_contiguous_slots_in_balanced_shards(assigned):
    rows = assigned.collect()
    assert plain.bag(row[:4] for row in rows) == plain.bag(row[:4] for row in ROWS)
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_assignment_matches_reference_interleaving(assigned, table):
    df = table(ROWS, SCHEMA)
    repeats = F.sequence(F.lit(0).cast("long"), F.col("count") - 1)
    draws = F.transform(
        repeats, lambda repeat: F.xxhash64(F.lit(0), row_digest(df), repeat)
    )
    phase = deterministic_uniform(F.lit(0), F.struct("source"))
    draws_df = df.groupBy(df.columns).count().select("source", phase, "doc_id", draws)
    sources = defaultdict(list)
    for source, phase, doc_id, draws in draws_df.collect():
        sources[source, phase] += [(draw, doc_id) for draw in draws]
    order = sorted(
        ((rank + phase) / len(members), source, doc_id)
        for (source, phase), members in sources.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    )
    expected = [
        (n * 8 // len(order), source, doc) for n, (_, source, doc) in enumerate(order)
    ]
    actual = assigned.orderBy("shard", "slot").select("shard", "source", "doc_id")
    assert actual.collect() == expected


def test_shards_are_stratified_by_source_and_duplicates_are_spread_out(assigned):
    rows = assigned.collect()
    counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(row[2] for row in ROWS).items():
        assert all(abs(counts[shard, source] - total / 8) <= 2 for shard in range(8))
    assert len({row.shard for row in rows if row.doc_id is None}) >= 6


def test_assignment_depends_on_seed_but_not_partitioning(assigned, table):
    df = table(ROWS[::-1], SCHEMA).repartition(7)
    assert plain.bag(assign_shards(df, 8)) == plain.bag(assigned)
    assert plain.bag(assign_shards(df, 8, seed=1)) != plain.bag(assigned)


def test_single_row_sources_are_spread_across_shards(table):
    rows = [(f"own {n}",) for n in range(80)] + [("hot",)] * 720
    actual = (
        assign_shards(table(rows, "source string"), 8)
        .where("source != 'hot'")
        .collect()
    )
    assert max(Counter(row.shard for row in actual).values()) <= 20


def test_shard_files_are_written_in_slot_order(assigned, tmp_path):
    write_shards(assigned, str(tmp_path / "shards"))
    for shard in range(8):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) >= len(ROWS) // 8 and slots == list(range(len(slots)))


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(table, n_rows):
    actual = assign_shards(table(ROWS[:n_rows], SCHEMA), 8).collect()
    assert len({row.shard for row in actual}) == n_rows and all(
        row.slot == 0 for row in actual
    )
