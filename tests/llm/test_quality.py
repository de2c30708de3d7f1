import math
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from mailwinnow.llm import quality
from mailwinnow.llm.quality import (
    QualityClassifier,
    SparseRows,
    fit_machine,
    factorisation_machine_logits,
)
from mailwinnow.llm.support.words import hash_strings
from tests.llm import plain

DOCUMENTS = "doc_id long, text string, n_chars long"
LABELS = "doc_id long, quality int"


def generate_document(number):
    """Generate a synthetic document. Every fourth one is corrupted in one of three ways."""
    words = plain.generate_text(number, 20 + number % 70).split()
    if number % 4 == 0:
        corrupted_variants = [
            [f"{w}$$$" for w in words],
            ["SALE"] * len(words),
            [f"{w} |" for w in words],
        ]
        words = corrupted_variants[number % 3]
    return number, " ".join(words), len(" ".join(words))


@pytest.fixture(scope="module")
def corpus(table):
    labels = [(number, int(number % 4 > 0)) for number in range(200)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (9999, 0)]
    return table(map(generate_document, range(300)), DOCUMENTS), table(
        labels + edge_case_labels, LABELS
    )


@pytest.fixture(scope="module")
def model(corpus):
    return QualityClassifier.fit(*corpus, metadata=["n_chars"], max_examples=150)


def test_linear_time_logits_match_pairwise_sum():
    parameters = np.random.default_rng(0).normal(size=(4, 6))
    features = np.array([0, 2, 3, 5])
    values = np.array([1.0, -2.0, 0.5, 3.0])
    pairwise_sum = sum(
        parameters[1:, features[a]]
        @ parameters[1:, features[b]]
        * values[a]
        * values[b]
        for a, b in combinations(range(4), 2)
    )
    logits, _ = factorisation_machine_logits(
        parameters, SparseRows(np.array([0, 0, 4]), features, values)
    )
    assert logits == pytest.approx([0, parameters[0, features] @ values + pairwise_sum])


def reference_features(text):
    words = text.encode().split()
    hashes = [hash_strings(pa.array([word.decode()])).item() for word in words]
    buckets = Counter(value % quality.N_BUCKETS for value in hashes)
    smoothed_length = len(words) + 4
    symbol = rb"[^A-Za-z0-9\x80-\xFF]"
    patterns = [rb"(?=.*[A-Z].*[A-Z])[^a-z]+", rb".*[A-Z].*", rb".*[0-9].*"]
    patterns += [b"(.*%s){2}.*" % symbol, symbol + b"+", rb".*[.?].*", rb".{25,}"]
    statistics = [
        math.log1p(len(words)),
        math.log1p(sum(map(len, words)) / smoothed_length),
        math.log1p((text.count("\n") + 1) / smoothed_length),
        *(
            sum(bool(re.fullmatch(pattern, word)) for word in words) / smoothed_length
            for pattern in patterns
        ),
        sum(a == b for a, b in pairwise(words)) / smoothed_length,
        math.sqrt(sum(n * (n - 1) for n in buckets.values())) / smoothed_length,
    ]
    return statistics, {
        bucket: math.sqrt(n / len(words)) for bucket, n in sorted(buckets.items())
    }


def test_features_match_reference():
    texts = ["", " \n", "a a\nA", "A", "É é 12 ?! OK. " + "x" * 25]
    texts += [generate_document(number)[1] for number in range(12)]
    actual = quality._features(pa.array(texts), pa.array([[7]] * len(texts)))
    for text, row in zip(texts, pa.table(actual).to_pylist(), strict=True):
        statistics, bucket_values = reference_features(text)
        assert row["statistics"] == pytest.approx(statistics, rel=1e-5)
        assert row["buckets"] == [*bucket_values, 7]
        assert row["amounts"] == pytest.approx([*bucket_values.values(), 1], rel=1e-5)


def test_training_steps_scale_with_example_count(corpus, monkeypatch):
    steps = []

    def fit_machine_spy(rows, targets, rank, n_steps, seed):
        steps.append(n_steps)
        return fit_machine(rows, targets, rank, n_steps, seed)

    monkeypatch.setattr(quality, "fit_machine", fit_machine_spy)
    for n_examples in (8, 64, 128):
        QualityClassifier.fit(
            *corpus, max_examples=n_examples, n_epochs=20, min_steps=5
        )
    assert steps == [5, 10, 20]


def test_factorisation_machine_learns_nonlinear_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    bias, parameters = fit_machine(
        rows, np.array([1.0, 0, 0, 1]), rank=4, n_steps=200, seed=0
    )
    assert np.sign(
        bias + factorisation_machine_logits(parameters, rows)[0]
    ).tolist() == [1, -1, -1, 1]


def test_classifies_unlabelled_documents(model, corpus):
    predictions = model.predict(corpus[0].where("doc_id >= 200")).collect()
    assert [row.predicted for row in predictions] == [
        int(row.doc_id % 4 > 0) for row in predictions
    ]


def test_fit_is_independent_of_partitioning(model, corpus):
    repartitioned = [df.repartition(5) for df in corpus]
    refitted = QualityClassifier.fit(
        *repartitioned, metadata=["n_chars"], max_examples=150
    )
    assert np.array_equal(refitted.parameters, model.parameters)


def test_predict_scores_edge_case_rows_and_does_not_truncate_long_text(model, table):
    long_text = plain.generate_text(0, 5_000) + " SALE" * 400_000
    rows = [
        (None, None, None),
        (1, "", None),
        (1, "", None),
        (2, "\0", -5),
        (3, long_text, len(long_text)),
    ]
    scores = [row.score for row in model.predict(table(rows, DOCUMENTS)).collect()]
    assert len(scores) == 5 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[4] < 0.5


def test_filtering_preserves_conflicting_columns(model, table):
    rows = [(*generate_document(number), "mine", 0, "r") for number in (200, 201)]
    df = table(rows, f"{DOCUMENTS}, score string, predicted int, row string")
    assert plain.bag(model.keep_accepted(df)) == plain.bag(rows[1:])
    assert model.predict(df).columns == df.columns


def test_model_fitted_on_empty_input_accepts_all_documents(corpus, table):
    empty_model = QualityClassifier.fit(table([], DOCUMENTS), corpus[1])
    assert {row.score for row in empty_model.predict(corpus[0]).collect()} == {1}
    assert empty_model.predict(table([], DOCUMENTS)).collect() == []


def test_score_threshold_is_inclusive(model, table):
    documents = table([generate_document(1)], DOCUMENTS)
    score = model.predict(documents).first().score
    assert model.keep_accepted(documents, threshold=score).count() == 1
    assert model.keep_accepted(documents, threshold=score + 1e-6).count() == 0
