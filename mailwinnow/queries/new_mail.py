"""Queries that classify new mail and retrain on user verdicts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.jobs.classify import score_mails
from mailwinnow.jobs.training_data import apply_verdicts
from mailwinnow.models.documents import prepare_inbox_documents
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators import monitoring
from mailwinnow.operators.evaluation import accuracy_by
from mailwinnow.operators.labels import filter_labelled
from mailwinnow.operators.splits import TEST, TRAIN, VAL, filter_splits
from mailwinnow.plans.parallelism import run_concurrently, repartition_small_scan
from mailwinnow.plans.scratch import materialize, scratch_path
from mailwinnow.queries import inputs


def score_inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each new mail's spam probability and prediction from a saved Naive Bayes model."""
    model_dir = inputs.naive_bayes_folder(spark, sf_dir)
    scored = score_mails(
        inputs.inbox(spark, sf_dir), model_dir, scratch_path(spark, "scores")
    )
    return scored.select("mail_id", "spam_probability", "prediction")


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five terms that contribute most to each new mail's predicted label."""
    return inputs.naive_bayes(spark, sf_dir).explain(
        prepare_inbox_documents(inputs.inbox(spark, sf_dir))
    )


def daily_live_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily accuracy on new mail, using user verdicts as ground truth."""
    documents = prepare_inbox_documents(inputs.inbox(spark, sf_dir), "received_at")
    predictions = inputs.naive_bayes(spark, sf_dir).predict(documents)
    return monitoring.daily_accuracy(predictions, inputs.verdicts(spark, sf_dir))


def daily_unknown_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary rate for new mail."""
    model = Tfidf().fit(inputs.train_documents(spark, sf_dir))
    return monitoring.daily_unknown_terms(inputs.inbox(spark, sf_dir), model.vocabulary)


def merge_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert label corrections and new mail from verdicts and return the stored training table."""
    return _merge_labels(spark, sf_dir, scratch_path(spark, "quarantine"))


def nb_retrain_with_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the model trained on the archive with one trained on the merged labels.

    Both are evaluated on the archive's held-out mails, using their corrected labels.
    """
    archived = inputs.documents(spark, sf_dir)
    merged = (
        filter_labelled(_merge_labels(spark, sf_dir))
        .join(
            filter_splits(archived, VAL, TEST).select("mail_id", "split"),
            "mail_id",
            "left",
        )
        .fillna({"split": TRAIN})
        .select("mail_id", "split", "label", to_plain_text("message").alias("text"))
    )
    corrected = repartition_small_scan(materialize(merged), "mail_id")

    def fit_and_score(model_name: str, documents: DataFrame) -> DataFrame:
        model = NaiveBayes().fit(filter_splits(documents, TRAIN))
        return accuracy_by(
            model.predict(filter_splits(corrected, VAL, TEST)), "split"
        ).select(
            F.lit(model_name).alias("model"),
            "split",
            F.lit(model.tfidf.n_documents).cast("long").alias("n_train"),
            F.lit(model.n_terms).cast("long").alias("vocabulary_size"),
            "n_rows",
            "n_correct",
            "accuracy",
        )

    tasks = [
        partial(fit_and_score, "old", archived),
        partial(fit_and_score, "new", corrected),
    ]
    old_metrics, new_metrics = run_concurrently(spark, tasks)
    return old_metrics.unionByName(new_metrics)


def _merge_labels(
    spark: SparkSession, sf_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    return apply_verdicts(
        inputs.mails(spark, sf_dir),
        inputs.inbox(spark, sf_dir),
        inputs.verdicts(spark, sf_dir),
        scratch_path(spark, "training"),
        quarantine_dir,
    )
