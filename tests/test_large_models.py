"""Test Naive Bayes shuffle volume when the vocabulary exceeds the broadcast limit."""

import random

import pytest
from pyspark.sql import functions as F

from mailwinnow.models.multiclass import MulticlassNaiveBayes
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.naive_bayes_search import VECTORISER_GRID, held_out_predictions
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.plans.scratch import materialize
from tests.comparing import assert_same_rows, to_tuples
from tests.traffic import measure_traffic

N_MAILS, N_WORDS = 300, 150
BIGRAM_TFIDF = Tfidf(min_df=2, max_words=2)


@pytest.fixture(scope="module")
def documents(spark):
    """Build synthetic mails that share a few hundred bigrams."""
    rng, rows = random.Random(0), []
    for n in range(N_MAILS):
        text = " ".join(f"w{rng.randrange(14) + n % 2}" for _ in range(N_WORDS))
        rows.append(
            (n, "train" if n % 5 else "val", str(n), ("ham", "spam")[n % 2], text)
        )
    rows += [(-1, "train", "a", "ham", ""), (-2, "val", "b", "spam", "novel")]
    return materialize(
        spark.createDataFrame(rows, ["mail_id", "split", "draw", "label", "text"])
    )


@pytest.mark.parametrize("vectoriser", [BIGRAM_TFIDF, Tfidf(max_words=2, n_slots=512)])
def test_large_binary_model_does_not_shuffle_exploded_terms(
    spark, documents, request, vectoriser
):
    expected = to_tuples(NaiveBayes(vectoriser).fit(documents).predict(documents))
    request.getfixturevalue("tiny_broadcasts")
    with measure_traffic(spark) as metrics:
        assert_same_rows(
            NaiveBayes(vectoriser).fit(documents).predict(documents), expected
        )
    assert metrics.shuffled_rows < N_MAILS * N_WORDS / 3


@pytest.mark.parametrize("vectoriser", [BIGRAM_TFIDF, Tfidf(max_words=2, n_slots=512)])
def test_large_multiclass_model_does_not_shuffle_exploded_terms(
    spark, documents, request, vectoriser
):
    multiclass_df = documents.withColumn("label", F.col("mail_id") % 5)
    estimator = MulticlassNaiveBayes(vectoriser)
    expected = to_tuples(estimator.fit(multiclass_df).predict(multiclass_df))
    request.getfixturevalue("tiny_broadcasts")
    with measure_traffic(spark) as metrics:
        assert_same_rows(estimator.fit(multiclass_df).predict(multiclass_df), expected)
    assert metrics.shuffled_rows < N_MAILS * N_WORDS


def test_grid_search_with_large_vocabulary_does_not_shuffle_exploded_terms(
    spark, documents, request
):
    expected = to_tuples(held_out_predictions(documents, VECTORISER_GRID, 3, 1.0))
    request.getfixturevalue("tiny_broadcasts")
    with measure_traffic(spark) as metrics:
        assert_same_rows(
            held_out_predictions(documents, VECTORISER_GRID, 3, 1.0), expected
        )
    assert metrics.shuffled_rows < N_MAILS * N_WORDS / 2
