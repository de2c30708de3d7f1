"""Compute an SVM's regularisation path over the cost C, from underfitting to overfitting.

All costs are fitted in one run, each warm-started from the next lower one, and are scored in one
pass. A fine-grained path is therefore much cheaper than fitting each cost separately.
"""

import math
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.models.documents import select_passthrough_columns
from mailwinnow.models.svm import Svm
from mailwinnow.models.text_svm import TextSvm
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.splits import TRAIN, VAL, filter_splits
from mailwinnow.plans.scratch import scratch_scope
from mailwinnow.sources.tables import create_small_table

PATH_COSTS = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)

_REPORT_SCHEMA = (
    "c double, n_passes long, objective double, lower_bound double, train_accuracy double, "
    "val_accuracy double, val_hinge_loss double, best boolean, simplest boolean"
)


def cost_path(
    documents: DataFrame,
    costs: Iterable[float] = PATH_COSTS,
    svm: Svm = Svm(),
    vectoriser: Tfidf = Tfidf(),
) -> DataFrame:
    """Fit `svm` on the train split and return metrics per distinct cost. Test rows are not used.

    The true minimum lies between `lower_bound` and `objective`. `best` marks the lowest cost with
    the highest validation accuracy, and `simplest` the lowest within one standard error of that.
    If `best` is at either end of the path, widen the range of costs.
    """
    spark, costs = documents.sparkSession, sorted(set(map(float, costs)))
    if not costs:
        raise ValueError("a path needs at least one cost")
    estimator = TextSvm([replace(svm, c=cost) for cost in costs], vectoriser)
    with scratch_scope(spark):
        train_val_df = documents.where(F.col("split").isin(TRAIN, VAL))
        train_val_df = vectoriser.tokenised(
            select_passthrough_columns(train_val_df, "mail_id", "split", "label")
        )
        model = estimator.fit(filter_splits(train_val_df, TRAIN))
        scores = sorted(_scores(model.predict(train_val_df)).collect())
    if not scores[0].n_val:
        raise ValueError("cannot measure accuracy: there are no held-out mails")
    accuracies = [score.val for score in scores]
    best_accuracy = max(accuracies)
    threshold = best_accuracy - math.sqrt(
        best_accuracy * (1 - best_accuracy) / scores[0].n_val
    )
    best_cost = costs[accuracies.index(best_accuracy)]
    simplest_cost = next(
        cost for cost, accuracy in zip(costs, accuracies) if accuracy >= threshold
    )
    rows = [
        (cost, fit.n_passes, fit.objective, fit.lower_bound)
        + (
            score.train,
            score.val,
            score.hinge_loss,
            cost == best_cost,
            cost == simplest_cost,
        )
        for cost, fit, score in zip(costs, model.svms.fits, scores)
    ]
    return create_small_table(spark, rows, _REPORT_SCHEMA)


def _scores(predictions: DataFrame) -> DataFrame:
    def average_over_split(split: str, value: Column) -> Column:
        return F.avg(F.when(F.col("split") == split, value.cast("double")))

    is_correct = F.col("prediction") == F.col("label")
    margin = F.abs("decision") * F.when(is_correct, 1).otherwise(-1)
    return predictions.groupBy("candidate").agg(
        F.count_if(F.col("split") == VAL).alias("n_val"),
        average_over_split(TRAIN, is_correct).alias("train"),
        average_over_split(VAL, is_correct).alias("val"),
        average_over_split(VAL, F.greatest(1 - margin, F.lit(0.0))).alias("hinge_loss"),
    )
