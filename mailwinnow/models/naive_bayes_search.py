"""Cross-validate vectoriser settings for Naive Bayes.

Each combination of a setting and a held-out fold is a trial. All trials share the same passes over
the mails, so the number of passes is independent of the grid size.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mailwinnow.functions.columns import count_array_items
from mailwinnow.functions.terms import term_ngrams
from mailwinnow.models.naive_bayes_trials import Trial, run_trials
from mailwinnow.models.tfidf import Tfidf
from mailwinnow.operators.evaluation import accuracy_by
from mailwinnow.operators.labels import LABELS, require_both_labels
from mailwinnow.operators.splits import N_FOLDS, with_folds
from mailwinnow.plans.parallelism import repartition_small_scan
from mailwinnow.plans.scratch import materialize_texts

VECTORISER_GRID = tuple(
    Tfidf(min_df, max_words) for min_df in (1, 2) for max_words in (1, 2)
)


def fold_accuracies(
    train: DataFrame,
    grid: Sequence[Tfidf] = VECTORISER_GRID,
    n_folds: int = N_FOLDS,
    alpha: float = 1.0,
) -> DataFrame:
    """Return the held-out accuracy per `fold` and `candidate` (an index into the grid)."""
    return accuracy_by(
        held_out_predictions(train, grid, n_folds, alpha), "candidate", "fold"
    )


def held_out_predictions(
    train: DataFrame, grid: Sequence[Tfidf], n_folds: int, alpha: float
) -> DataFrame:
    """Return the out-of-fold `prediction` and spam log odds (`lead`) per mail and `candidate`.

    Raise an error if a fold's training set is missing a label or yields no terms under any setting.
    """
    if any(settings.n_slots for settings in grid):
        raise ValueError("hashed vectorisers cannot share a search")
    terms = term_ngrams("text", max(settings.max_words for settings in grid))
    bags = materialize_texts(
        repartition_small_scan(with_folds(train, n_folds), "mail_id").select(
            "mail_id", "label", "fold", count_array_items(terms, "term").alias("bag")
        )
    )
    n_mails = _count_training_labels(bags, n_folds)
    trials = [
        Trial(candidate, settings, fold, n_mails[fold])
        for candidate, settings in enumerate(grid)
        for fold in range(n_folds)
    ]
    predictions, n_terms = run_trials(bags, trials, operator.ne, alpha)
    if not all(any(n_terms[fold::n_folds]) for fold in range(n_folds)):
        raise ValueError("cannot train: the training mails of a fold yield no term")
    return predictions


def _count_training_labels(bags: DataFrame, n_folds: int) -> list[dict[str, int]]:
    """Count the training mails by label for each held-out fold."""
    counts_by_fold = [dict.fromkeys(LABELS, 0) for _ in range(n_folds)]
    for mail_fold, label, n in bags.groupBy("fold", "label").count().collect():
        for fold in set(range(n_folds)) - {mail_fold}:
            counts_by_fold[fold][label] += n
    for counts in counts_by_fold:
        require_both_labels(counts)
    return counts_by_fold
