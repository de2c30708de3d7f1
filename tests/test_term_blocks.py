"""Test that blockwise Naive Bayes preserves results while limiting the number of shuffled rows."""

import operator
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailwinnow.models import term_blocks
from mailwinnow.models.multiclass import MulticlassNaiveBayes
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.naive_bayes_trials import Trial, run_trials
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.plans.scratch import materialize
from tests.comparing import assert_same_rows, to_tuples
from tests.traffic import measure_traffic

N_MAILS, N_WORDS = 300, 100
BIGRAM_TFIDF = Tfidf(min_df=2, max_words=2)


@pytest.fixture(scope="module")
def documents(spark):
    """Return synthetic mails in which most bigrams have a document frequency of 1."""
    rng = random.Random(0)
    texts = [
        " ".join(f"wé{rng.randrange(700)}" for _ in range(N_WORDS))
        for _ in range(N_MAILS)
    ]
    texts += ["", None, "novel", "wé1 " * 5_000]
    rows = [(n, ("ham", "spam")[n % 2], text) for n, text in enumerate(texts)]
    return materialize(
        spark.createDataFrame(rows, ["mail_id", "label", "text"]).coalesce(2)
    )


@pytest.fixture
def shuffled_in_blocks(spark, request, monkeypatch):
    """Return a helper that counts the rows a job shuffles when run with small blocks.

    The helper also asserts that the result matches a run with the default settings.
    """

    def count_shuffled_rows(job):
        expected = to_tuples(job())
        request.getfixturevalue("tiny_broadcasts")
        monkeypatch.setattr(term_blocks, "BLOCK_ENTRIES", 12_000)
        with measure_traffic(spark) as metrics:
            assert_same_rows(job(), expected)
        return metrics.shuffled_rows

    return count_shuffled_rows


def test_blocks_are_bounded_and_do_not_split_documents():
    sizes = [4, 4, 25, 0, 0, 0, 0, 0, 0, 0, 1]
    batch = pa.record_batch({"_counts": [[1] * size for size in sizes]})
    chunks = term_blocks._split_into_blocks(
        [batch[:5], batch[:0], batch[5:]], max_entries=10, max_documents=5
    )
    assert [(block_id, len(chunk)) for block_id, chunk in chunks] == [
        (0, 3),
        (3, 2),
        (3, 2),
        (4, 4),
    ]


def test_binary_model_avoids_shuffling_one_row_per_rare_term(
    documents, shuffled_in_blocks
):
    n_rows = shuffled_in_blocks(
        lambda: NaiveBayes(BIGRAM_TFIDF).fit(documents).predict(documents)
    )
    assert n_rows < N_MAILS * N_WORDS / 5


def test_multiclass_avoids_shuffling_one_row_per_document_label_pair(
    documents, shuffled_in_blocks
):
    df = documents.withColumns(
        {"label": F.col("mail_id"), "text": F.substring("text", 1, 60)}
    )
    n_rows = shuffled_in_blocks(lambda: MulticlassNaiveBayes().fit(df).predict(df))
    assert n_rows < N_MAILS * N_MAILS / 3


@pytest.mark.parametrize("trains_on", [operator.ne, operator.lt])
def test_trials_avoid_shuffling_one_row_per_rare_term(
    documents, shuffled_in_blocks, trains_on
):
    fold_col = (F.col("mail_id") % 3).cast("int").alias("fold")
    bag_col = BIGRAM_TFIDF.bag(documents).alias("bag")
    bags_df = materialize(documents.select("mail_id", "label", fold_col, bag_col))
    mails = bags_df.select("fold", "label").collect()
    trials = [
        Trial(
            n,
            vectoriser,
            fold,
            Counter(label for mail_fold, label in mails if trains_on(mail_fold, fold)),
        )
        for n, vectoriser in enumerate([Tfidf(), BIGRAM_TFIDF])
        for fold in range(3)
    ]

    def run_job():
        predictions, n_terms = run_trials(bags_df, trials, trains_on, alpha=0.5)
        return predictions.withColumn("n_terms", F.lit(n_terms))

    assert shuffled_in_blocks(run_job) < N_MAILS * N_WORDS / 5
