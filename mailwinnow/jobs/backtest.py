"""Monthly walk-forward backtest of a regularly retrained spam filter on a mail archive."""

import operator
from collections import Counter, defaultdict
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import require_columns, count_array_items
from mailwinnow.functions.markup import to_plain_text
from mailwinnow.functions.terms import term_ngrams
from mailwinnow.models.naive_bayes import NaiveBayes
from mailwinnow.models.naive_bayes_trials import Trial, run_trials
from mailwinnow.operators.evaluation import error_report
from mailwinnow.operators.labels import filter_labelled
from mailwinnow.plans.parallelism import repartition_small_scan
from mailwinnow.plans.scratch import materialize, scratch_scope
from mailwinnow.sources.tables import create_small_table

# Months computed as columns of the same aggregations. Much wider ones lose whole-stage codegen.
MONTHS_PER_PASS = 12

_REPORT_SCHEMA = (
    "month string, n_train bigint, vocabulary_size bigint, n_rows bigint, "
    "spam_missed bigint, ham_flagged bigint, accuracy double"
)


def backtest(
    mails: DataFrame,
    estimator: NaiveBayes = NaiveBayes(),
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Report each month's errors for a Naive Bayes model trained on all earlier months.

    Only mails with a valid label and a valid yyyy-MM-dd `sent_date` are included. The vocabulary,
    document frequencies and priors come from earlier months only, so future mail never leaks into
    a result. Error counts and accuracy are null while the training data is missing a class or has
    an empty vocabulary. Texts are tokenised once, and only monthly counts are collected.
    """
    require_columns(mails, "mail_id", "message", "spam_ham", "sent_date")
    spark = mails.sparkSession
    vectoriser = estimator.vectoriser
    if vectoriser.n_slots:
        raise ValueError("a hashed vectoriser cannot share the passes of a backtest")
    labelled_df = filter_labelled(mails).select(
        "mail_id", "label", "message", _parse_month("sent_date").alias("fold")
    )
    term_counts = count_array_items(
        term_ngrams(to_plain_text("message"), vectoriser.max_words), "term"
    )
    with scratch_scope(spark):
        valid_df = repartition_small_scan(labelled_df.dropna(subset="fold"), "mail_id")
        features_df = materialize(
            valid_df.select("mail_id", "label", "fold", term_counts.alias("bag"))
        )
        monthly_counts, train_counts, trials = (
            _count_by_month(features_df),
            Counter(),
            [],
        )
        for month in sorted(monthly_counts):
            trials.append(Trial(0, vectoriser, month, train_counts))
            train_counts = train_counts + monthly_counts[month]
        report_rows = [
            row
            for batch in batched(trials, months_per_pass)
            for row in _backtest_months(
                features_df, list(batch), monthly_counts, estimator.alpha
            )
        ]
    return create_small_table(spark, report_rows, _REPORT_SCHEMA)


def _parse_month(column_name: str) -> Column:
    """Parse a yyyy-MM-dd date (years 1 to 9999) into a yyyyMM integer, or null if invalid."""
    parsed_date = F.col(column_name).try_cast("date")
    has_valid_format = F.col(column_name).rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    )
    return F.when(has_valid_format, F.year(parsed_date) * 100 + F.month(parsed_date))


def _count_by_month(features_df: DataFrame) -> dict[int, Counter]:
    monthly_counts = defaultdict(Counter)
    for month, label, n_mails in features_df.groupBy("fold", "label").count().collect():
        monthly_counts[month][label] = n_mails
    return monthly_counts


def _backtest_months(
    features_df: DataFrame,
    trials: list[Trial],
    monthly_counts: dict[int, Counter],
    alpha: float,
) -> list[tuple]:
    """Compute the report rows for a batch of successive months."""
    with scratch_scope(features_df.sparkSession):
        history_df = features_df.where(F.col("fold") <= trials[-1].fold)
        predictions_df, vocabulary_sizes = run_trials(
            history_df, trials, operator.lt, alpha
        )
        error_rows = error_report(
            predictions_df.dropna(subset="prediction"), "fold"
        ).collect()
    metrics = {
        row.fold: (row.spam_missed, row.ham_flagged, row.accuracy) for row in error_rows
    }
    return [
        (
            f"{trial.fold // 100:04d}-{trial.fold % 100:02d}",
            sum(trial.n_mails.values()),
            n_terms,
            monthly_counts[trial.fold].total(),
            *(metrics[trial.fold] if n_terms and trial.fold in metrics else [None] * 3),
        )
        for trial, n_terms in zip(trials, vocabulary_sizes)
    ]
