"""Detect likely errors in the manual labels of archived mail.

A model tends to reproduce its training labels even when they are wrong, so each mail is scored
with an out-of-fold Naive Bayes prediction. All folds share the same passes over the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.markup import to_plain_text
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.naive_bayes_search import held_out_predictions
from mailwinnow.operators.evaluation import SCORE_MARGIN
from mailwinnow.operators.labels import SPAM, filter_labelled
from mailwinnow.operators.splits import N_FOLDS, with_draw_hash
from mailwinnow.plans.scratch import materialize
from mailwinnow.sources.versions import StoredTable


def audit_labels(
    mails: DataFrame,
    review_folder: str,
    estimator: NaiveBayes = NaiveBayes(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return `fold`, `label_probability` and a `suspect` flag for each mail with a valid label.

    A mail is suspect if the opposite label scores higher. Suspect rows overwrite the table in
    `review_folder`; review those with the lowest probability first.
    """
    documents = with_draw_hash(filter_labelled(mails)).select(
        "mail_id", "draw", "label", to_plain_text("message").alias("text")
    )
    predictions_df = held_out_predictions(
        documents, [estimator.vectoriser], n_folds, estimator.alpha
    )
    label_log_odds = F.when(F.col("label") == SPAM, F.col("lead")).otherwise(
        -F.col("lead")
    )
    audit_df = materialize(
        predictions_df.select(
            "mail_id",
            "label",
            "fold",
            (1 / (1 + F.exp(-label_log_odds))).alias("label_probability"),
            (label_log_odds < -SCORE_MARGIN).alias("suspect"),
        )
    )
    StoredTable(mails.sparkSession, review_folder).replace(
        audit_df.where("suspect").drop("suspect")
    )
    return audit_df
