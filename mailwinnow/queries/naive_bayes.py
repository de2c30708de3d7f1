"""Queries that fit, tune and evaluate Naive Bayes on the archive."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.columns import null_to_empty
from mailwinnow.models import selection
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.evaluation import error_report, threshold_sweep
from mailwinnow.operators.splits import TEST, TRAIN, VAL, filter_splits
from mailwinnow.queries import inputs
from mailwinnow.sources.tables import create_small_table

HASH_SLOTS = 2**20
GATE_PERCENTS = (89, 99)


def nb_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Naive Bayes and return its parameters for each label and term."""
    return inputs.naive_bayes(spark, sf_dir).parameters().drop("n_mails")


def nb_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 50 terms for each label, ranked by log-likelihood ratio."""
    return inputs.naive_bayes(spark, sf_dir).top_terms(50)


def nb_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ham score, spam score and prediction for every labelled mail."""
    return _fit_and_predict(inputs.documents(spark, sf_dir)).drop("spam_probability")


def nb_bigram_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict as in `nb_predict`, with bigrams added and a minimum document frequency of 2."""
    documents = inputs.documents(spark, sf_dir)
    return _fit_and_predict(documents, **selection.RETRAIN_SETTINGS).drop(
        "spam_probability"
    )


def nb_hashed_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with a fixed-size model that uses feature hashing instead of a vocabulary."""
    predictions = _fit_and_predict(inputs.documents(spark, sf_dir), n_slots=HASH_SLOTS)
    return predictions.select("mail_id", "split", "label", "prediction")


def nb_accuracy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report accuracy, false positives and false negatives for each split."""
    return error_report(_fit_and_predict(inputs.documents(spark, sf_dir)), "split")


def nb_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report true and false positives at each spam threshold on the validation split."""
    return threshold_sweep(
        filter_splits(_fit_and_predict(inputs.documents(spark, sf_dir)), VAL)
    )


def nb_accuracy_by_sender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report held-out errors per sender, to identify whose mail is misclassified."""
    held_out = filter_splits(
        _fit_and_predict(inputs.documents(spark, sf_dir, "sender")), VAL, TEST
    )
    return error_report(held_out, null_to_empty("sender").alias("sender")).select(
        "sender",
        F.col("n_rows").alias("n_mails"),
        "spam_missed",
        "ham_flagged",
        "accuracy",
    )


def nb_gated_retrain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the retraining decision and outcome for the default and a strict accuracy target."""
    documents = inputs.documents(spark, sf_dir)
    results = selection.gate_naive_bayes(
        documents, [percent / 100 for percent in GATE_PERCENTS]
    )
    n_val = filter_splits(documents, VAL).count()
    rows = [
        (
            percent,
            n_val,
            r.first.accuracy,
            r.retrained,
            r.final.accuracy,
            r.final.model.n_terms,
        )
        for percent, r in zip(GATE_PERCENTS, results)
    ]
    schema = (
        "gate_percent int, n_val bigint, first_accuracy double, retrained boolean, "
        "final_accuracy double, vocabulary_size bigint"
    )
    return create_small_table(spark, rows, schema)


def nb_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report 3-fold cross-validation accuracy for four vectoriser settings and flag the best."""
    search = selection.search_naive_bayes(inputs.documents(spark, sf_dir))
    rows = [
        (
            cfg.min_df,
            cfg.max_words,
            search.n_correct[i],
            search.accuracies[i],
            i == search.best,
        )
        for i, cfg in enumerate(search.candidates)
    ]
    schema = "min_df int, max_words int, n_correct bigint, cv_accuracy double, is_best boolean"
    return create_small_table(spark, rows, schema)


def best_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the best `nb_grid_search` candidate on all training mails and score on validation."""
    documents = inputs.documents(spark, sf_dir)
    search = selection.search_naive_bayes(documents)
    best = search.best_settings
    refitted = selection.validate(NaiveBayes(best), documents)
    row = best.min_df, best.max_words, search.accuracies[search.best], refitted.accuracy
    schema = "min_df int, max_words int, cv_accuracy double, val_accuracy double"
    return create_small_table(spark, [row], schema)


def _fit_and_predict(documents: DataFrame, **overrides: Any) -> DataFrame:
    documents = Tfidf(**overrides).tokenised(documents)
    return (
        NaiveBayes()
        .fit(filter_splits(documents, TRAIN), **overrides)
        .predict(documents)
    )
