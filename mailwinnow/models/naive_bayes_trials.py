"""Fit and evaluate multiple Naive Bayes models in shared passes over the mails.

Each trial holds out one fold and has its own vocabulary, weights and model. Trials are computed as
columns of the same aggregations, so the number of passes is independent of the number of trials.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.terms import phrase_length
from mailwinnow.models.bags import look_up_terms
from mailwinnow.models.block_sums import CountedBlocks
from mailwinnow.models.block_trials import TrialWeighting, compute_trial_sums
from mailwinnow.models.naive_bayes import log_likelihood
from mailwinnow.models.term_blocks import should_use_blocks
from mailwinnow.models.tfidf import Tfidf, inverse_document_frequency
from mailwinnow.operators.evaluation import SCORE_MARGIN
from mailwinnow.operators.labels import HAM, LABELS, SPAM, spam_if
from mailwinnow.plans.lookup import ModelTable
from mailwinnow.plans.scratch import materialize, materialize_with_totals

# Takes a mail's fold and the held-out fold, and returns whether the mail is in the training set.
TrainingPredicate = Callable[[Column, int], Column]


@dataclass(frozen=True)
class Trial:
    """A candidate index, its vectoriser, the held-out fold, and training mail counts by label."""

    candidate: int
    settings: Tfidf
    fold: int
    n_mails: dict[str, int]

    def name(self, prefix: str) -> str:
        """Return this trial's column name for `prefix`."""
        return f"{prefix}_{self.candidate}_{self.fold}"

    def idf(self) -> Column:
        """Return a term's IDF in this trial, or null if the term is out of vocabulary."""
        in_vocabulary = (F.col(f"df_{self.fold}") >= max(self.settings.min_df, 1)) & (
            F.col("n_words") <= self.settings.max_words
        )
        return F.when(in_vocabulary, F.col(f"idf_{self.fold}"))

    def prior_lead(self) -> Column:
        """Return the prior log odds of spam, or null if the training set is missing a label."""
        n_spam = self.n_mails[SPAM]
        n_ham = self.n_mails[HAM]
        return F.lit(math.log(n_spam / n_ham) if n_spam and n_ham else None).cast(
            "double"
        )


def run_trials(
    bags: DataFrame,
    trials: list[Trial],
    is_training: TrainingPredicate,
    alpha: float = 1.0,
) -> tuple[DataFrame, list[int]]:
    """Return the held-out predictions of all trials and each trial's vocabulary size.

    `bags` is a materialized table of `mail_id`, `label`, `fold` and the term counts in `bag`. The
    result has one row per `candidate` and held-out mail. `prediction` is null if the trial's
    training set is missing a label.
    """
    if alpha > 0 and should_use_blocks(bags, F.col("bag")):
        return _run_in_blocks(bags, trials, is_training, alpha)
    vocabulary = _build_vocabularies(bags, trials, is_training)
    norms = _compute_vector_norms(bags, vocabulary, trials)
    normalised_counts = _sum_normalised_term_counts(
        bags.join(norms, "mail_id"), trials, is_training
    )
    log_ratios, n_terms = _compute_spam_log_ratios(
        normalised_counts, vocabulary, trials, alpha
    )
    held_out = bags.where(F.col("fold").isin([trial.fold for trial in trials]))
    return _predict_held_out(held_out, norms, log_ratios, trials), n_terms


def _run_in_blocks(
    bags: DataFrame, trials: list[Trial], is_training: TrainingPredicate, alpha: float
) -> tuple[DataFrame, list[int]]:
    """Run trials on large inputs. Label totals are applied last to avoid storing per-term sums."""
    training_flags = {
        f"df_{trial.fold}": is_training(F.col("fold"), trial.fold) for trial in trials
    }
    blocks = CountedBlocks.store(
        bags,
        ["mail_id", "label", "fold"],
        F.col("bag"),
        training_flags | {"df": F.lit(True)},
        width=max(len(trials) / 8, 1),
    )
    weightings = [
        TrialWeighting(
            t.fold,
            sum(t.n_mails.values()),
            max(t.settings.min_df, 1),
            t.settings.max_words,
        )
        for t in trials
    ]
    vocabulary_sizes = [
        F.count_if(w.keeps(F.col(w.df), F.col("n_words"))) for w in weightings
    ]
    n_terms = list(blocks.vocabulary().agg(*vocabulary_sizes).first())

    def sum_label_weights(i: int, label: str) -> Column:
        condition = F.col(weightings[i].df) & (F.col("label") == label)
        return F.zeroifnull(F.sum(F.when(condition, F.col(f"weight_{i}"))))

    sums, totals = materialize_with_totals(
        compute_trial_sums(blocks, weightings, alpha),
        **{
            t.name(label): sum_label_weights(i, label)
            for i, t in enumerate(trials)
            for label in LABELS
        },
    )

    def compute_log_ratio(i: int) -> Column:
        log_spam_total, log_ham_total = (
            F.log(F.lit(totals[trials[i].name(label)] + alpha * max(n_terms[i], 1)))
            for label in (SPAM, HAM)
        )
        return F.col(f"evidence_{i}") - F.col(f"weight_{i}") * (
            log_spam_total - log_ham_total
        )

    return (
        _to_trial_predictions(
            sums, trials, list(map(compute_log_ratio, range(len(trials))))
        ),
        n_terms,
    )


def _build_vocabularies(
    bags: DataFrame, trials: list[Trial], is_training: TrainingPredicate
) -> ModelTable:
    n_train = {trial.fold: sum(trial.n_mails.values()) for trial in trials}
    frequencies = (
        bags.select("fold", F.inline("bag"))
        .groupBy("term")
        .agg(
            F.count("*").alias("df"),
            *[
                F.count_if(is_training(F.col("fold"), fold)).alias(f"df_{fold}")
                for fold in n_train
            ],
        )
    )
    idfs = [
        inverse_document_frequency(F.col(f"df_{fold}"), n_mails).alias(f"idf_{fold}")
        for fold, n_mails in n_train.items()
    ]
    return ModelTable.store(
        frequencies.select("*", phrase_length("term").alias("n_words"), *idfs), "term"
    )


def _compute_vector_norms(
    bags: DataFrame, vocabulary: ModelTable, trials: list[Trial]
) -> DataFrame:
    def compute_norm(trial: Trial) -> Column:
        raw_weight = F.col("n_occurrences") * trial.idf()
        return F.sqrt(F.sum(raw_weight * raw_weight)).alias(trial.name("length"))

    counts = look_up_terms(vocabulary, bags, ["mail_id"], F.col("bag"), "inner")
    return materialize(counts.groupBy("mail_id").agg(*map(compute_norm, trials)))


def _sum_normalised_term_counts(
    bags_with_norms: DataFrame, trials: list[Trial], is_training: TrainingPredicate
) -> DataFrame:
    """Sum training term counts, each divided by its mail's L2 norm, per term, trial and label."""

    def sum_counts(trial: Trial, label: str) -> Column:
        condition = is_training(F.col("fold"), trial.fold) & (F.col("label") == label)
        normalised_count = F.col("n_occurrences") / F.col(trial.name("length"))
        return F.sum(F.when(condition, normalised_count)).alias(trial.name(label))

    aggregates = [sum_counts(trial, label) for trial in trials for label in LABELS]
    return bags_with_norms.select("*", F.inline("bag")).groupBy("term").agg(*aggregates)


def _compute_spam_log_ratios(
    normalised_counts: DataFrame,
    vocabulary: ModelTable,
    trials: list[Trial],
    alpha: float,
) -> tuple[ModelTable, list[int]]:
    """Compute the IDF-weighted spam-to-ham log-likelihood ratio per term and trial.

    Also return each trial's vocabulary size.
    """
    columns, aggregates = {}, {}
    for trial in trials:
        columns[trial.name("idf")] = idf = trial.idf()
        aggregates[trial.name("n_terms")] = F.count(trial.name("idf"))
        for name in map(trial.name, LABELS):
            columns[name] = F.zeroifnull(name) * idf
            aggregates[name] = F.sum(name)
    sums, totals = materialize_with_totals(
        vocabulary.rows.join(normalised_counts, "term")
        .withColumns(columns)
        .select("term", "df", *columns),
        **aggregates,
    )

    def compute_log_ratio(trial: Trial) -> Column:
        n_terms = totals[trial.name("n_terms")]
        spam_log_prob, ham_log_prob = (
            log_likelihood(F.col(name), totals[name] or 0.0, max(n_terms, 1), alpha)
            for name in map(trial.name, (SPAM, HAM))
        )
        return (F.col(trial.name("idf")) * (spam_log_prob - ham_log_prob)).alias(
            trial.name("evidence")
        )

    # A term that occurs in only one mail cannot be in both the training and held-out sets.
    shared_terms = sums.where(F.col("df") > 1)
    table = ModelTable.store(
        shared_terms.select("term", *map(compute_log_ratio, trials)), "term"
    )
    return table, [totals[trial.name("n_terms")] for trial in trials]


def _predict_held_out(
    bags: DataFrame, norms: DataFrame, log_ratios: ModelTable, trials: list[Trial]
) -> DataFrame:
    def sum_log_ratios(trial: Trial) -> Column:
        name = trial.name("evidence")
        return F.sum(F.col("n_occurrences") * F.col(name)).alias(name)

    sums = (
        look_up_terms(log_ratios, bags, ["mail_id", "label", "fold"], F.col("bag"))
        .groupBy("mail_id", "label", "fold")
        .agg(*map(sum_log_ratios, trials))
        .join(norms, "mail_id", "left")
    )
    normalised = [
        F.col(trial.name("evidence")) / F.col(trial.name("length")) for trial in trials
    ]
    return _to_trial_predictions(sums, trials, normalised)


def _to_trial_predictions(
    mails: DataFrame, trials: list[Trial], log_ratios: list[Column]
) -> DataFrame:
    """Predict each mail's label from its log-likelihood ratio in every trial that holds it out."""

    def build_result(trial: Trial, log_ratio: Column) -> Column:
        return F.struct(
            F.lit(trial.candidate).alias("candidate"),
            F.lit(trial.fold).alias("held_out"),
            (F.zeroifnull(log_ratio) + trial.prior_lead()).alias("lead"),
        )

    log_odds = F.col("lead")
    return (
        mails.select(
            "mail_id",
            "label",
            "fold",
            F.inline(F.array(*map(build_result, trials, log_ratios))),
        )
        .where(F.col("fold") == F.col("held_out"))
        .withColumn(
            "prediction", F.when(log_odds.isNotNull(), spam_if(log_odds > SCORE_MARGIN))
        )
    )
