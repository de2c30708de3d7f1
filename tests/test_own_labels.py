"""Tests for multiclass classification, custom label values and the `pyspark.ml` stages."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from mailwinnow.cli import main
from mailwinnow.jobs.label_audit import audit_labels
from mailwinnow.jobs.label_texts import apply_labels, label_texts
from mailwinnow.ml import (
    AccuracyEvaluator,
    MarkupStripper,
    NaiveBayesClassifier,
    SvmClassifier,
)
from mailwinnow.models import label_matrix, multiclass
from mailwinnow.models.multiclass import MulticlassNaiveBayes
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.store import save_model
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.evaluation import label_report
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING
from mailwinnow.queries import inputs
from mailwinnow.sources.tables import create_small_table
from mailwinnow.sources.versions import StoredTable
from tests.comparing import assert_same_rows

DOCUMENT_SCHEMA = "mail_id long, text string, label string"
TICKETS = [
    (1, "my invoice", "billing"),
    (2, "refund my invoice", "billing"),
    (3, "reset my password", "login"),
    (4, "my parcel lost", "shipping"),
]


def reference_predictions(train, texts, alpha):
    """Yield (prediction, probability) for each text using pure-Python TF-IDF and Naive Bayes."""

    def count_terms(text):
        return Counter(re.findall(r"\w\w+", text.lower()))

    doc_freq = Counter(term for text, _ in train for term in count_terms(text))
    idf = {
        term: math.log((1 + len(train)) / (1 + n)) + 1 for term, n in doc_freq.items()
    }

    def vectorise(text):
        raw = {
            term: n * idf[term] for term, n in count_terms(text).items() if term in idf
        }
        return {term: value / math.hypot(*raw.values()) for term, value in raw.items()}

    label_counts = Counter(label for _, label in train)
    weights_by_label = {label: Counter() for label in label_counts}
    for text, label in train:
        weights_by_label[label].update(vectorise(text))
    for text in texts:
        scores = {label: math.log(n / len(train)) for label, n in label_counts.items()}
        for label, weights in weights_by_label.items():
            for term, x in vectorise(text).items():
                scores[label] += x * math.log(
                    (weights[term] + alpha) / (weights.total() + alpha * len(doc_freq))
                )
        best = min(
            label for label in scores if scores[label] >= max(scores.values()) - 1e-9
        )
        yield best, math.exp(scores[best]) / sum(map(math.exp, scores.values()))


@pytest.mark.parametrize("joined", [True, False])
def test_multiclass_matches_reference_with_small_label_blocks(
    spark, monkeypatch, request, joined
):
    if joined:
        request.getfixturevalue("tiny_broadcasts")
    monkeypatch.setattr(multiclass, "LABELS_PER_BLOCK", 16)
    monkeypatch.setattr(label_matrix, "CELLS_AT_ONCE", 90)
    rng = random.Random(0)
    labels = rng.choices(range(40), [20] + [1] * 39, k=300)
    texts = [
        " ".join(f"w{rng.randint(n, n + 9)}" for _ in range(rng.randrange(9)))
        for n in labels
    ]
    rows = [(n, text, label) for n, (text, label) in enumerate(zip(texts, labels))]
    rows += [(300, "", 77), (301, "unknown words", None), (302, "w5 " * 50_000, None)]
    documents = create_small_table(spark, rows, "mail_id long, text string, label int")
    predicted = MulticlassNaiveBayes(alpha=0.05).fit(documents).predict(documents)
    train = [row[1:] for row in rows if row[2] is not None]
    expected = list(reference_predictions(train, [row[1] for row in rows], 0.05))
    assert len(dict(expected)) > 20
    assert_same_rows(
        predicted, [(n, label, *best) for (n, _, label), best in zip(rows, expected)]
    )


@pytest.mark.parametrize("limit", [300, 2**20])
def test_breaks_ties_by_label_code_point_order(spark, set_conf, limit):
    set_conf(BROADCAST_LIMIT_SETTING, limit)
    rows = [(n, "same text", label) for n, label in enumerate(["\U0001f600", "￮", "￯"])]
    documents = create_small_table(spark, rows, DOCUMENT_SCHEMA)
    predicted = MulticlassNaiveBayes().fit(documents).predict(documents)
    assert_same_rows(predicted.select("prediction", "probability"), [("￮", 1 / 3)] * 3)


def test_multiclass_matches_binary_model_on_two_labels(spark, odd_tables):
    documents = inputs.documents(spark, odd_tables)
    train = documents.where("split = 'train'")
    confidence = F.greatest("spam_probability", 1 - F.col("spam_probability"))
    expected = (
        NaiveBayes()
        .fit(train)
        .predict(documents)
        .select("mail_id", "prediction", confidence)
    )
    predicted = MulticlassNaiveBayes().fit(train).predict(documents)
    assert_same_rows(predicted.select("mail_id", "prediction", "probability"), expected)


@pytest.mark.parametrize("vectoriser", [Tfidf(max_words=2), Tfidf(n_slots=2**20)])
def test_broadcast_model_predicts_without_shuffling_documents(spark, vectoriser):
    train = create_small_table(spark, TICKETS, DOCUMENT_SCHEMA)
    model = MulticlassNaiveBayes(vectoriser, alpha=0.01).fit(train)
    predicted = model.predict(train)
    assert (
        "hashpartitioning"
        not in predicted._jdf.queryExecution().executedPlan().toString()
    )
    assert all(row.prediction == row.label for row in predicted.collect())
    unseen_df = create_small_table(
        spark, [(1, None, None), (2, "?", None), (3, "novel", None)], DOCUMENT_SCHEMA
    )
    assert_same_rows(
        model.predict(unseen_df).drop("mail_id", "label"), [("billing", 0.5)] * 3
    )
    assert model.predict(train.limit(0)).collect() == []


def test_applies_saved_model_to_unlabelled_table(spark, tmp_path):
    model = MulticlassNaiveBayes(alpha=0.01).fit(
        create_small_table(spark, TICKETS, DOCUMENT_SCHEMA)
    )
    save_model(spark, model, f"{tmp_path}/model")
    rows = [("a", "<b>lost</b> par\0cel"), ("b", "password"), ("c", None)]
    create_small_table(spark, rows, "key string, body string").write.parquet(
        f"{tmp_path}/new"
    )
    paths = [f"{tmp_path}/{name}" for name in ("new", "model", "routed")]
    main(["apply-labels", *paths, "--columns", "key", "body"])
    predicted = StoredTable(spark, paths[-1]).read().select("key", "prediction")
    assert_same_rows(predicted, [("a", "shipping"), ("b", "login"), ("c", "billing")])

    binary_df = create_small_table(
        spark, [(1, "cheap pills", "spam"), (2, "notes", "ham")], DOCUMENT_SCHEMA
    )
    save_model(spark, NaiveBayes().fit(binary_df), f"{tmp_path}/filter")
    with pytest.raises(ValueError, match="labelling job"):
        apply_labels(binary_df, "mail_id", "text", f"{tmp_path}/filter")


def test_top_terms_are_specific_to_each_label(spark):
    top_terms = (
        MulticlassNaiveBayes()
        .fit(create_small_table(spark, TICKETS, DOCUMENT_SCHEMA))
        .top_terms(2)
    )
    expected = {
        "billing": "invoice refund",
        "login": "password reset",
        "shipping": "lost parcel",
    }
    ranked = [
        (label, *entry)
        for label, terms in expected.items()
        for entry in enumerate(terms.split(), 1)
    ]
    assert_same_rows(top_terms.where("log_ratio > 0").drop("log_ratio"), ranked)


def test_label_report_includes_labels_with_no_support_or_no_predictions(spark):
    pairs = [(1, 1), (1, 1), (1, 3), (1, 2), (2, 2), (4, 3), (4, 3), (4, 1), (None, 1)]
    predictions = create_small_table(spark, pairs, "label int, prediction int")
    expected = [
        (1, 4, 3, 2, 2, 2 / 3, 0.5, 4 / 7),
        (2, 1, 2, 1, None, 0.5, 1.0, 2 / 3),
        (3, 0, 3, 0, None, 0.0, None, 0.0),
        (4, 3, 0, 0, 3, None, 0.0, 0.0),
    ]
    assert_same_rows(label_report(predictions), expected)
    assert label_report(predictions.limit(0)).collect() == []


def test_label_texts_rejects_missing_column_and_empty_vocabulary(spark, tmp_path):
    df = create_small_table(spark, [(n, "? !", "a") for n in range(5)], DOCUMENT_SCHEMA)
    with pytest.raises(ValueError, match="'topic'"):
        label_texts(df, "mail_id", "text", "topic", str(tmp_path))
    with pytest.raises(ValueError, match="no term"):
        label_texts(df, "mail_id", "text", "label", str(tmp_path))


@pytest.mark.parametrize("classifier", [NaiveBayesClassifier, SvmClassifier])
def test_reloaded_pipeline_predicts_original_numeric_labels(
    spark, tmp_path, classifier
):
    rows = [("<b>cheap</b> pills", 1, "a"), ("meet\0ing notes", 0, "b")] * 2 + [
        (None, 0, "c")
    ]
    df = create_small_table(
        spark, rows, "message string, `is.spam` int, mail_id string"
    )
    pipeline = Pipeline(stages=[MarkupStripper(), classifier(labelCol="is.spam")])
    pipeline.fit(df).save(f"{tmp_path}/pipeline")
    predicted = PipelineModel.load(f"{tmp_path}/pipeline").transform(df)
    assert predicted.columns == [*df.columns, "text", "prediction", "score"]
    assert_same_rows(predicted.drop("text", "score"), [(*row, row[1]) for row in rows])


def test_grid_search_selects_bigrams_when_labels_depend_on_word_order(spark):
    rows = [("dog bites man", "usual"), ("man bites dog", "news")] * 20
    df = create_small_table(spark, rows, "text string, label string")
    classifier = NaiveBayesClassifier()
    grid = ParamGridBuilder().addGrid(classifier.maxWords, [1, 2]).build()
    tuned = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=grid,
        evaluator=AccuracyEvaluator(),
        seed=1,
    ).fit(df.coalesce(1))
    assert tuned.validationMetrics[0] < tuned.validationMetrics[1] == 1
    assert tuned.bestModel.fitted.n_terms == 7


def test_audit_writes_mislabelled_rows_and_requires_both_classes(spark, tmp_path):
    texts = {"spam": "cheap pills now", "ham": "notes of the meeting"}
    rows = [(n, texts[label], label) for n, label in enumerate(["spam", "ham"] * 9)]
    rows += [
        (50, texts["spam"], "ham"),
        (51, texts["ham"], "spam"),
        (52, texts["ham"], "SPAM"),
    ]
    mails = create_small_table(
        spark, rows, "mail_id long, message string, spam_ham string"
    )
    mails.write.parquet(f"{tmp_path}/mails")
    main(["audit-labels", f"{tmp_path}/mails", f"{tmp_path}/review"])
    review = StoredTable(spark, f"{tmp_path}/review").read()
    assert_same_rows(
        review.where("label_probability < 0.5").select("mail_id"), [(50,), (51,)]
    )
    assert review.count() == 2
    with pytest.raises(ValueError, match="labelled ham"):
        audit_labels(mails.where("spam_ham = 'spam'"), f"{tmp_path}/review")
    with pytest.raises(ValueError, match="no term"):
        audit_labels(mails.withColumn("message", F.lit("?")), f"{tmp_path}/review")
