"""Tests for each pipeline stage on nulls, empty and very long texts, duplicates and column conflicts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "repeat",
    "part",
    "score",
    "contaminated",
    "copies",
    "size",
    "`a.b`",
)
SCHEMA = ", ".join(
    ["doc_id long, text string, lang string, source string, n_chars long"]
    + [f"{name} string" for name in CONFLICTING_COLUMNS]
)
ALL_NULL_ROW = (None,) * (5 + len(CONFLICTING_COLUMNS))


def make_document(doc_id, text, source="web"):
    return (
        doc_id,
        text,
        None,
        source,
        len(text) if text else None,
        *CONFLICTING_COLUMNS,
    )


@pytest.fixture
def run(spark, small_tables, table):
    return lambda stage, rows: stage(spark, table(rows, SCHEMA), small_tables)


def test_quality_filter_treats_null_as_empty_and_duplicates_consistently(
    run, small_tables
):
    labelled = pq.read_table(f"{small_tables}/documents.parquet").join(
        pq.read_table(f"{small_tables}/labels.parquet"), "doc_id", join_type="inner"
    )
    good_text = max(
        (row["text"] for row in labelled.to_pylist() if row["quality"]), key=len
    )
    clean = [
        make_document(1, good_text),
        make_document(1, good_text),
        make_document(None, good_text, None),
    ]
    # High-quality text followed by synthetic noise.
    corrupted = make_document(2, good_text + " $$$ ###" * 200_000)
    empty = [make_document(3, None), make_document(4, ""), ALL_NULL_ROW]
    actual = plain.bag(
        run(corpus_pipeline.filter_by_quality, [*clean, corrupted, *empty])
    )
    assert actual in (plain.bag(clean), plain.bag(clean + empty))


def test_deduplication_keeps_smallest_id_per_group_and_blank_texts(run):
    long_text = plain.generate_text(0, 200_000)
    other_text = plain.generate_text(1, 200_000)
    expected = [
        make_document(5, long_text),
        make_document(6, f"{long_text} {other_text}"),
        make_document(7, "x y"),
    ]
    expected += [
        make_document(8, None),
        make_document(9, ""),
        make_document(10, " \n"),
        ALL_NULL_ROW,
    ]
    duplicates = [
        make_document(None, long_text),
        make_document(11, plain.apply_random_edits(long_text, 0, 50)),
        make_document(7, "x y"),
    ]
    assert plain.bag(
        run(corpus_pipeline.drop_near_duplicates, duplicates + expected)
    ) == plain.bag(expected)


def test_decontamination_scans_full_text_and_drops_only_contaminated_rows(
    run, small_tables
):
    benchmark_text = max(
        pq.read_table(f"{small_tables}/benchmark.parquet")["text"].to_pylist(), key=len
    )
    long_text = plain.generate_text(0, 200_000)
    expected = [
        make_document(1, f"{long_text} {benchmark_text}"),
        make_document(2, None),
        make_document(3, ""),
        ALL_NULL_ROW,
        ALL_NULL_ROW,
    ]
    contaminated = [
        make_document(4, long_text + f" {benchmark_text}" * 2_000),
        make_document(None, benchmark_text),
        make_document(None, benchmark_text),
    ]
    assert plain.bag(
        run(corpus_pipeline.drop_contaminated, contaminated + expected)
    ) == plain.bag(expected)


def test_mixing_counts_duplicates_orders_null_source_last_and_drops_blank_texts(run):
    # The 700,000-word budget is split 5:2, but "web" is capped at three times its 100,000 words.
    web_doc = make_document(1, "x " * 50_000)
    null_source_doc = make_document(None, "y " * 200_000, None)
    rows = (
        [web_doc] * 2
        + [null_source_doc] * 3
        + [make_document(2, None), make_document(3, ""), ALL_NULL_ROW]
    )
    assert plain.bag(run(corpus_pipeline.mix_sources, rows)) == {
        web_doc: 6,
        null_source_doc: 2,
    }


def test_sharding_assigns_unique_slots_to_edge_case_rows(run):
    rows = [
        make_document(1, "x" * 10**6),
        make_document(2, None),
        make_document(3, "", None),
    ] + [ALL_NULL_ROW] * 13
    sharded = run(corpus_pipeline.shard_documents, rows).collect()
    assert plain.bag(row[:-2] for row in sharded) == plain.bag(rows)
    assert Counter(row[-2:] for row in sharded) == {
        divmod(position, 2): 1 for position in range(16)
    }
