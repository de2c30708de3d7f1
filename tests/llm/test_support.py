import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailwinnow.llm.mixing import Mixture, cycled_weights
from mailwinnow.llm.sharding import assign_shards
from mailwinnow.llm.support.arrays import segment_sums, slices_by_weight, stable_argsort
from mailwinnow.llm.support.components import connected_components
from mailwinnow.llm.support.rows import REPEATS_PER_PART, repeat_rows, row_digest
from mailwinnow.llm.support.tiles import compare_in_tiles, select_tile_pairs
from mailwinnow.llm.support.words import hash_strings, split_words
from tests.llm import plain


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_stable_argsort_matches_numpy(values):
    keys = np.array(values, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab é\n\t\x00\xa0😀"), min_size=1))
def test_words_and_code_point_offsets_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    text_indices = words.texts_of(np.arange(len(words.ids)))
    starts, ends = words.code_points(text_indices, words.starts, words.ends)
    expected = [word for text in texts for word in plain.words(text)]
    assert [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ] == expected
    assert [
        texts[row][start:end] for row, start, end in zip(text_indices, starts, ends)
    ] == expected


def test_string_hashes_are_distinct_and_independent_of_batching():
    strings = ["a", "a\0", "\0a", "abcdefgh", "abcdefgh" * 2]
    strings += ["12345678abcdefgh", "abcdefgh12345678"]
    batch_hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(batch_hashes)) == len(strings)
    assert batch_hashes == [hash_strings(pa.array([string]))[0] for string in strings]


def test_empty_segments_sum_to_zero_and_oversized_items_get_their_own_slice():
    sums = segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 3, 0]
    slices = slices_by_weight(np.array([2, 2, 9, 1]), 4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4)]


def test_long_shuffled_path_is_one_connected_component(table):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (101, 100),
        (101, 100),
    ]
    actual = connected_components(table(edges, "node long, root long"))
    assert plain.bag(actual) == plain.bag(
        [(node, 0) for node in range(1, 40)] + [(101, 100)]
    )


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(table):
    def count_rows_and_pairs(tile: pa.Table) -> pa.Table:
        return pa.table(
            {"n_rows": [len(tile)], "n_pairs": [select_tile_pairs(tile)[2].sum()]}
        )

    rows = [(1, node, 1, node < 300) for node in range(400)]
    assignments = table(rows, "cell long, node long, weight long, resident boolean")
    tiles = compare_in_tiles(
        assignments,
        assignments.select("node"),
        50,
        count_rows_and_pairs,
        "n_rows long, n_pairs long",
    )
    n_rows, n_pairs = zip(*tiles.collect())
    assert max(n_rows) < 150
    assert sum(n_pairs) == 300 * 299 // 2 + 100 * 300


def test_row_digest_distinguishes_null_positions(table):
    rows = [
        (None, "a", [1]),
        ("a", None, [1]),
        ("a", None, [None, 1]),
        ("a", None, [1, None]),
    ]
    df = table(rows, "x string, `y.z` string, list array<int>")
    assert df.select(row_digest(df)).distinct().count() == 4


def test_repeat_rows_handles_counts_spanning_multiple_arrays(table):
    repeated = repeat_rows(table([(0,), (70_000,)], "n long"), "n")
    summary = repeated.agg(
        F.count("*"), F.count_distinct("repeat"), F.max("repeat")
    ).first()
    assert tuple(summary) == (70_000, 70_000, 69_999)


def test_sharding_and_mixing_spread_hot_row_duplicates_across_partitions(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    n_rows = 5 * REPEATS_PER_PART
    text = F.when(F.col("id") < 10, F.col("id").cast("string")).otherwise("hot")
    df = spark.range(n_rows).select(text.alias("part"), F.lit("web").alias("source"))
    expected = {str(number): 1 for number in range(10)} | {"hot": n_rows - 10}
    sharded = assign_shards(df, 2)
    for result in (sharded, Mixture(cycled_weights(df, [1])).apply(df, F.lit(1))):
        partition_counts = (
            result.groupBy("part", F.spark_partition_id()).count().collect()
        )
        totals = {
            text: sum(n for key, _, n in partition_counts if key == text)
            for text, _, _ in partition_counts
        }
        assert totals == expected
        assert max(n for _, _, n in partition_counts) < 0.7 * n_rows
    slot_summary = sharded.agg(F.count_distinct("shard", "slot"), F.max("slot")).first()
    assert tuple(slot_summary) == (n_rows, n_rows // 2 - 1)
