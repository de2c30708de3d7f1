"""Tests for the report queries and the pipeline on the sample corpus."""

import math
import re
import zlib
from collections import Counter
from html import unescape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailwinnow.llm import queries, queries_sql
from mailwinnow.llm.tables import REQUIRED_COLUMNS, read_corpus_table
from mailwinnow.plans.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm import plain


def read_rows_by_id(folder, table_name):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return {row[REQUIRED_COLUMNS[table_name][0]]: row for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.language_collocations, queries_sql.LANGUAGE_COLLOCATIONS),
        (queries.infilling_examples, queries_sql.INFILLING_EXAMPLES),
    ],
    ids=[
        "similar_documents",
        "benchmark_overlap",
        "language_collocations",
        "infilling_examples",
    ],
)
def test_exact_reports_match_reference_sql(spark, medium_tables, query, sql):
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, medium_tables)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_language_id_is_accurate_on_held_out_documents(spark, medium_tables):
    documents = read_rows_by_id(medium_tables, "documents")
    rows = queries.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(documents) and sum(correct) / len(correct) > 0.95


def test_quality_classifier_has_high_held_out_recall_for_both_classes(
    spark, medium_tables
):
    labels = read_rows_by_id(medium_tables, "labels")
    rows = queries.document_quality(spark, medium_tables).where("held_out").collect()
    confusion = Counter(
        (labels[r.doc_id]["quality"], r.predicted) for r in rows if r.doc_id in labels
    )
    assert (
        confusion[1, 1] > 30 * confusion[1, 0] and confusion[0, 0] > 9 * confusion[0, 1]
    )


@pytest.fixture
def odd_corpus(tmp_path):
    texts = [
        None,
        "",
        " ",
        "É é\tA a\0",
        *["Same"] * 9,
        *map(plain.generate_text, range(40), range(40)),
    ]
    rows = [
        dict(zip(REQUIRED_COLUMNS["documents"], (n, text, "en", [None, "a"][n % 2], 0)))
        for n, text in enumerate(texts, start=-3)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_likelihood_report_matches_reference_unigram_model(spark, odd_corpus):
    documents = read_rows_by_id(odd_corpus, "documents")
    tokens_by_id = {
        doc_id: [*plain.words(row["text"]), " "] for doc_id, row in documents.items()
    }
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in documents}
    counts = Counter(
        token
        for n, tokens in tokens_by_id.items()
        if not held_out[n]
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for doc_id, tokens in tokens_by_id.items()
    ]
    assert_same_rows(
        queries.document_likelihoods(spark, odd_corpus).drop("score"), expected
    )


def test_shard_manifest_describes_each_document_and_fills_all_slots(spark, odd_corpus):
    texts = {
        n: (row["text"] or "").encode()
        for n, row in read_rows_by_id(odd_corpus, "documents").items()
    }
    rows = queries.document_shards(spark, odd_corpus).collect()
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shards = [8 * position // len(texts) for position in range(len(texts))]
    expected_slots = [
        (shard, position - shards.index(shard)) for position, shard in enumerate(shards)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_page_texts_extracts_article_content(spark, medium_tables):
    pages = read_rows_by_id(medium_tables, "pages")
    for row in queries.page_texts(spark, medium_tables).collect():
        article = (
            pages[row.page_id]["html"]
            .partition("<article>")[2]
            .partition("</article>")[0]
        )
        assert row.text == " ".join(unescape(re.sub("<[^>]*>?", " ", article)).split())
        assert row.n_chars == len(row.text)


def test_every_pipeline_stage_takes_effect(spark, small_tables, table):
    documents = read_rows_by_id(small_tables, "documents")
    labels = read_rows_by_id(small_tables, "labels")
    good_texts = [documents[i]["text"] for i, row in labels.items() if row["quality"]]
    clean_text = " ".join(max(good_texts, key=len).split()[::-1])
    leaked_text = max(
        (row["text"] for row in read_rows_by_id(small_tables, "benchmark").values()),
        key=len,
    )
    injected = {
        9001: clean_text,
        9002: clean_text,
        9003: plain.apply_random_edits(clean_text, 0, 3),
        9004: leaked_text,
    }
    docs = read_corpus_table(spark, small_tables, "documents")
    rows = [
        (doc_id, text, "en", "src0", len(text)) for doc_id, text in injected.items()
    ]
    docs, ids_by_stage = docs.union(table(rows, docs.schema.toDDL())), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(REQUIRED_COLUMNS["documents"])
        docs = materialize(stage(spark, docs, small_tables))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    assert (
        sum(
            (i in ids_by_stage["quality"]) != row["quality"]
            for i, row in labels.items()
        )
        <= 1
    )
    assert injected.keys() <= ids_by_stage["quality"].keys()
    assert injected.keys() & ids_by_stage["near_duplicates"].keys() == {9001, 9004}
    assert injected.keys() & ids_by_stage["decontamination"].keys() == {9001}
    assert ids_by_stage["mixing"].keys() < ids_by_stage["decontamination"].keys()
    assert 1 < max(ids_by_stage["mixing"].values()) <= 3
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs.columns == [*REQUIRED_COLUMNS["documents"], "shard", "slot"]


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in REQUIRED_COLUMNS:
        empty = pq.read_table(f"{small_tables}/{name}.parquet")[:0]
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
