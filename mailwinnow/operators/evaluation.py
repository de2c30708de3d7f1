"""Evaluation metrics for DataFrames with `label` and `prediction` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.operators.labels import HAM, SPAM, label_counts

# The accuracy that a spam filter is expected to reach.
TARGET_ACCURACY = 0.89

# Tolerance for score comparisons, so floating-point summation order cannot affect the result.
SCORE_MARGIN = 1e-9


def accuracy_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_rows`, `n_correct` and `accuracy` per group."""
    return (
        predictions.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_rows"))
    )


def accuracy(predictions: DataFrame) -> float:
    """Return the fraction of correct predictions."""
    score = accuracy_by(predictions).first().accuracy
    if score is None:
        raise ValueError("cannot measure accuracy: there are no held-out mails")
    return score


def error_report(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, spam precision and spam recall per group."""
    outcomes = {
        "spam_caught": (SPAM, SPAM),
        "spam_missed": (SPAM, HAM),
        "ham_flagged": (HAM, SPAM),
        "ham_passed": (HAM, HAM),
    }
    counts = predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == predicted)
            ).alias(name)
            for name, (label, predicted) in outcomes.items()
        ],
    )
    tp = F.col("spam_caught")
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + F.col("ham_passed"), "n_rows"),
            "spam_precision": F.try_divide(tp, tp + F.col("ham_flagged")),
            "spam_recall": F.try_divide(tp, tp + F.col("spam_missed")),
        }
    )


def label_report(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute precision, recall and F1 per group and `label`, for any number of classes.

    `n_rows` counts actual instances, `n_predicted` predictions and `n_correct` true positives.
    `mistaken_for` is the most frequent incorrect prediction (the smallest label on ties, null if
    there are no errors). Ratios with a zero denominator are null. Null labels are excluded.
    """
    label = F.col("label")
    prediction = F.col("prediction")
    n = F.col("count")
    is_actual = F.col("pos") == 0
    is_correct = label == prediction

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    top_error = F.min(
        F.when(is_actual & ~is_correct, F.struct((-n).alias("rarity"), prediction))
    )
    return (
        predictions.where(label.isNotNull())
        .groupBy(*keys, label, prediction)
        .count()
        .select("*", F.posexplode(F.array(label, prediction)))
        .groupBy(*keys, "col")
        .agg(
            count_where(is_actual).alias("n_rows"),
            count_where(~is_actual).alias("n_predicted"),
            count_where(is_actual & is_correct).alias("n_correct"),
            top_error["prediction"].alias("mistaken_for"),
        )
        .withColumnRenamed("col", "label")
        .withColumns(
            {
                "precision": F.try_divide("n_correct", "n_predicted"),
                "recall": F.try_divide("n_correct", "n_rows"),
                "f1": 2 * F.col("n_correct") / (F.col("n_rows") + F.col("n_predicted")),
            }
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute flagged counts and accuracy at each `spam_probability` threshold from 1% to 99%.

    Mails are pre-aggregated by the highest threshold that flags them, leaving at most 101 rows.
    """
    max_threshold = F.ceil((F.col("spam_probability") - SCORE_MARGIN) * 100) - 1
    flagged = (F.col("threshold_percent") <= F.col("highest")).cast("int")
    tp = F.sum(F.col("n_spam") * flagged)
    fp = F.sum(F.col("n_ham") * flagged)
    n_spam, n_ham = F.sum("n_spam"), F.sum("n_ham")
    return (
        scored.groupBy(max_threshold.alias("highest"))
        .agg(*label_counts("label"))
        .withColumn("threshold_percent", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("threshold_percent")
        .agg(
            tp.alias("spam_caught"),
            fp.alias("ham_flagged"),
            ((tp + n_ham - fp) / (n_spam + n_ham)).alias("accuracy"),
        )
    )
