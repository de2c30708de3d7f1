from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailwinnow.operators import sketches
from mailwinnow.queries import cleaning, cleaning_sql, words, words_sql
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples, run_sql


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact_word_counts(data_dir):
    return Counter(
        {word: n for word, n, _ in to_tuples(run_sql(words_sql.WORD_COUNTS, data_dir))}
    )


def assert_frequent_words(result, counts):
    rows, total = result.collect(), counts.total()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row.word for row in rows
    }
    for word, estimate, n_total in rows:
        assert n_total == total and counts[word] >= total / 2000
        assert abs(estimate - counts[word]) <= total / 4000


def test_vocabulary_sizes(spark, tables):
    texts = [
        brute_force.plain(mail["message"])
        for mail in brute_force.table(tables, "mails")
    ]
    terms = [term for text in texts for term in brute_force.terms(text, max_words=2)]
    exact_counts = {
        "term": Counter(term for term in terms if " " not in term),
        "bigram": Counter(term for term in terms if " " in term),
        "word": exact_word_counts(tables),
    }
    assert sorted(to_tuples(words.approx_vocabulary_size(spark, tables))) == [
        (kind, counts.total(), pytest.approx(len(counts), rel=0.03))
        for kind, counts in sorted(exact_counts.items())
    ]


def test_frequent_words(spark, tables):
    assert_frequent_words(
        words.approx_frequent_words(spark, tables), exact_word_counts(tables)
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    word_expr = (
        "CASE WHEN id % 4 = 0 THEN id % 1000 WHEN id % 4 = 1 THEN id % 2004 ELSE id END"
    )
    mails = spark.range(600_000, numPartitions=5).select(
        F.expr(f"'w' || {word_expr}").alias("message")
    )
    counts = Counter(dict(to_tuples(mails.groupBy("message").count())))
    assert_frequent_words(sketches.frequent_words(mails, []), counts)


def test_sketches_handle_corpus_without_words(spark):
    mails = spark.createDataFrame([(None,), ("!",)], "message string")
    assert sketches.frequent_words(mails, []).count() == 0
    expected = [(kind, 0, 0) for kind in ("term", "bigram", "word")]
    assert_same_rows(sketches.vocabulary_sizes(mails, []), expected)


def test_feature_quantiles(spark, tables):
    features_pdf = run_sql(
        f"FROM {cleaning_sql.with_features('mails')}", tables
    ).to_pandas()
    rows = cleaning.approx_feature_quantiles(spark, tables).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 20
    for label, feature, percentile, n_mails, estimate in rows:
        values = features_pdf[features_pdf.spam_ham == label][feature].to_numpy()
        assert n_mails == len(values) and np.abs(values - estimate).min() < 1e-9
        assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5
        assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5
