"""Multinomial Naive Bayes text classifier on TF-IDF weights.

The model is a table of per-term sums plus a few totals, so it supports incremental training and
has no size limit. MLlib's implementation offers neither, and it also smooths the prior.

This is the binary spam classifier. See `MulticlassNaiveBayes` for any number of labels.
"""

import math
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailwinnow.models.block_sums import sum_weights_by_document, sum_weights_by_label
from mailwinnow.models.documents import passthrough_columns, select_passthrough_columns
from mailwinnow.models.term_blocks import should_use_blocks
from mailwinnow.models.tfidf import Tfidf, TfidfModel
from mailwinnow.operators.evaluation import SCORE_MARGIN
from mailwinnow.operators.labels import HAM, LABELS, SPAM, require_both_labels, spam_if
from mailwinnow.plans.lookup import ModelTable
from mailwinnow.plans.scratch import materialize

# Default number of terms used to explain a prediction.
N_REASONS = 5


def log_likelihood(
    weight_sum: Column, total: Column | float, n_terms: int, alpha: float
) -> Column:
    """Return a term's log likelihood under a label, with additive smoothing."""
    return F.log((weight_sum + alpha) / (total + alpha * n_terms))


@dataclass(frozen=True)
class NaiveBayes:
    """Pipeline of a vectoriser and a classifier with additive smoothing `alpha`."""

    vectoriser: Tfidf = Tfidf()
    alpha: float = 1.0

    def fit(self, train: DataFrame, **overrides: Any) -> "NaiveBayesModel":
        """Fit both stages. Keyword arguments override the vectoriser's settings for this fit."""
        vectoriser = replace(self.vectoriser, **overrides)
        documents = vectoriser.tokenised(
            select_passthrough_columns(train, "mail_id", "label")
        )
        n_mails = _count_by_label(documents)
        require_both_labels(n_mails)
        if should_use_blocks(documents, vectoriser.bag(documents)):
            return self._fit_in_blocks(vectoriser, documents, n_mails)
        tfidf = vectoriser.fit(documents, sum(n_mails.values())).require_terms()
        zero_sums = tfidf.vocabulary.rows.withColumns(
            {f"{label}_sum": F.lit(0.0) for label in LABELS}
        )
        deltas = _sum_term_weights(tfidf, documents, F.lit(1))
        return _add_weights(zero_sums, tfidf, deltas, n_mails, self.alpha)

    def _fit_in_blocks(
        self, vectoriser: Tfidf, documents: DataFrame, n_mails: dict[str, int]
    ) -> "NaiveBayesModel":
        n_documents = sum(n_mails.values())
        index = F.array_position(F.lit(list(LABELS)), F.col("label")) - 1
        terms = sum_weights_by_label(
            vectoriser, documents.withColumn("label_index", index), n_documents
        )
        sums_by_index = F.map_from_arrays("label_indices", "weight_sums")
        sums = [
            F.zeroifnull(F.try_element_at(sums_by_index, F.lit(i).cast("long"))).alias(
                f"{label}_sum"
            )
            for i, label in enumerate(LABELS)
        ]
        table, totals = ModelTable.store_with_totals(
            terms.select("term", "df", "idf", *sums),
            "term",
            **{label: F.sum(f"{label}_sum") for label in LABELS},
        )
        tfidf = TfidfModel(vectoriser, table, n_documents).require_terms()
        return NaiveBayesModel(tfidf, n_mails, totals, self.alpha)


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted spam classifier. The vectoriser's vocabulary also holds `ham_sum` and `spam_sum`."""

    tfidf: TfidfModel
    n_mails: dict[str, int]
    total_weights: dict[str, float]
    alpha: float

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return self.tfidf.vocabulary.n_rows

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return `ham_score`, `spam_score`, `spam_probability` and `prediction` per document.

        Unknown terms are ignored, and a document with no known terms is scored on the priors. The
        L2 norm is aggregated together with the scores, so only one row per document is shuffled.
        """
        return self._score(documents)

    def explain(self, documents: DataFrame, n_terms: int = N_REASONS) -> DataFrame:
        """Return each document's `prediction` and its top `n_terms` contributing terms.

        A term's `contribution` is its weight times its log-likelihood ratio for the predicted label
        versus the other. All contributions sum to the score difference, excluding the priors.
        `place` is a 1-based rank; ties at nine decimal places are ordered by term. A document with
        no known terms gets one row with `place` 0 and a null term. Terms are collected by the
        scoring aggregation and ranked within each document's row.
        """
        if n_terms < 1:
            raise ValueError(f"n_terms must be positive: {n_terms}")
        raw_weight = F.col("n_occurrences") * F.col("idf")
        term_score = F.struct(
            "term",
            (raw_weight * (F.col(f"_{SPAM}") - F.col(f"_{HAM}"))).alias("to_spam"),
        )
        scored = self._score(
            documents,
            F.collect_list(F.when(raw_weight.isNotNull(), term_score)).alias("_pulls"),
            F.sqrt(F.sum(raw_weight * raw_weight)).alias("_length"),
        )
        sign = F.when(F.col("prediction") == SPAM, 1).otherwise(-1)

        def to_contribution(term_score: Column) -> Column:
            contribution = sign * term_score["to_spam"] / F.col("_length")
            return F.struct(
                (-F.round(contribution, 9)).alias("order"),
                term_score["term"].alias("term"),
                contribution.alias("contribution"),
            )

        top_terms = F.slice(
            F.sort_array(F.transform("_pulls", to_contribution)), 1, n_terms
        )
        keys = [*passthrough_columns(documents), "prediction"]
        return scored.select(
            *keys, F.posexplode_outer(top_terms).alias("_at", "_reason")
        ).select(
            *keys,
            F.zeroifnull(F.col("_at") + 1).alias("place"),
            "_reason.term",
            "_reason.contribution",
        )

    def learn(self, documents: DataFrame) -> "NaiveBayesModel":
        """Train on each document `times` times with a frozen vocabulary; -1 unlearns a document."""
        return self.with_changes(materialize(self.changes(documents)))

    def changes(self, documents: DataFrame) -> DataFrame:
        """Return the `ham` and `spam` weight deltas per `term` from training on the documents.

        The null-term row holds the mail count deltas. Deltas can be stored, summed and applied later.
        """
        documents = self.tfidf.settings.tokenised(documents)
        times = F.col("times")
        _count_by_label(documents)
        count_deltas = documents.agg(*_sums_by_label(times.cast("double")))
        weight_deltas = _sum_term_weights(self.tfidf, documents, times)
        return weight_deltas.unionByName(count_deltas, allowMissingColumns=True)

    def with_changes(self, deltas: DataFrame) -> "NaiveBayesModel":
        """Return a new model with any number of deltas from `changes` applied."""
        sums = [F.zeroifnull(F.sum(label)).alias(label) for label in LABELS]
        count_deltas = deltas.where(F.col("term").isNull()).agg(*sums).first()
        n_mails = {
            label: self.n_mails[label] + round(count_deltas[label]) for label in LABELS
        }
        weight_deltas = deltas.groupBy("term").agg(*sums)
        return _add_weights(
            self.tfidf.vocabulary.rows, self.tfidf, weight_deltas, n_mails, self.alpha
        )

    def parameters(self) -> DataFrame:
        """Return one row of model parameters per label and term, including unobserved pairs."""
        per_label = [
            F.struct(
                F.lit(label).alias("label"),
                F.col("term"),
                F.col(f"{label}_sum").alias("weight_sum"),
                F.lit(self.n_mails[label]).cast("long").alias("n_mails"),
                self._log_likelihood(label).alias("log_likelihood"),
                F.lit(self._log_prior(label)).alias("log_prior"),
            )
            for label in LABELS
        ]
        return self.tfidf.vocabulary.rows.select(F.inline(F.array(*per_label)))

    def top_terms(self, n: int = 50) -> DataFrame:
        """Return the `n` terms with the highest log-likelihood ratio for each label."""
        order = [F.round("log_ratio", 9).desc(), F.col("term")]

        def select_top_terms(label: str, other_label: str) -> DataFrame:
            log_ratio = self._log_likelihood(label) - self._log_likelihood(other_label)
            terms = self.tfidf.vocabulary.rows.select(
                F.lit(label).alias("label"), "term", log_ratio.alias("log_ratio"), "df"
            )
            return terms.orderBy(*order).limit(n)

        rank = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        combined = select_top_terms(SPAM, HAM).union(select_top_terms(HAM, SPAM))
        return combined.select("label", rank.alias("place"), "term", "log_ratio", "df")

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the table under `path` and return the remaining model state as plain values."""
        return {
            "tfidf": self.tfidf.write_tables(path),
            "n_mails": self.n_mails,
            "total_weights": self.total_weights,
            "alpha": self.alpha,
        }

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, values: dict[str, Any]
    ) -> "NaiveBayesModel":
        """Load a model from the table and values produced by `write_tables`."""
        tfidf = TfidfModel.read_tables(spark, path, values["tfidf"])
        return cls(tfidf, values["n_mails"], values["total_weights"], values["alpha"])

    def _score(self, documents: DataFrame, *extra_aggregates: Column) -> DataFrame:
        """Return predictions, plus any extra aggregates over each document's terms."""
        parameters = self.tfidf.vocabulary.select(
            "idf", *[self._log_likelihood(label).alias(f"_{label}") for label in LABELS]
        )
        names = [f"_{label}" for label in LABELS]
        if extra_aggregates or parameters.fits_broadcast():
            rows = self.tfidf.settings.look_up(parameters, documents)
            raw_weight = F.col("n_occurrences") * F.col("idf")
            products, squares = {
                name: raw_weight * F.col(name) for name in names
            }, raw_weight * raw_weight
        else:
            rows = sum_weights_by_document(
                self.tfidf.settings, parameters, documents, names
            )
            products, squares = {name: F.col(name) for name in names}, F.col("_squares")

        def compute_score(label: str) -> Column:
            doc_log_likelihood = F.sum(products[f"_{label}"]) / F.sqrt(F.sum(squares))
            return F.coalesce(doc_log_likelihood, F.lit(0.0)) + self._log_prior(label)

        log_odds = F.col("spam_score") - F.col("ham_score")
        return (
            rows.groupBy(*passthrough_columns(documents))
            .agg(
                *[compute_score(label).alias(f"{label}_score") for label in LABELS],
                *extra_aggregates,
            )
            .withColumns(
                {
                    "spam_probability": 1 / (1 + F.exp(-log_odds)),
                    "prediction": spam_if(log_odds > SCORE_MARGIN),
                }
            )
        )

    def _log_likelihood(self, label: str) -> Column:
        weight_sum = F.col(f"{label}_sum")
        return log_likelihood(
            weight_sum, self.total_weights[label], self.n_terms, self.alpha
        )

    def _log_prior(self, label: str) -> float:
        return math.log(self.n_mails[label] / sum(self.n_mails.values()))


def _count_by_label(documents: DataFrame) -> dict[str, int]:
    """The number of documents by label. A label other than spam and ham is an error."""
    counts = dict(documents.groupBy("label").count().take(len(LABELS) + 1))
    if invalid_labels := counts.keys() - set(LABELS):
        raise ValueError(
            f"cannot train on labels other than spam and ham: {invalid_labels}"
        )
    return counts


def _sums_by_label(value: Column) -> list[Column]:
    return [
        F.sum(F.when(F.col("label") == label, value)).alias(label) for label in LABELS
    ]


def _sum_term_weights(
    tfidf: TfidfModel, documents: DataFrame, times: Column
) -> DataFrame:
    return (
        tfidf.weights(documents)
        .groupBy("term")
        .agg(*_sums_by_label(F.col("weight") * times))
    )


def _add_weights(
    terms: DataFrame,
    tfidf: TfidfModel,
    deltas: DataFrame,
    n_mails: dict[str, int],
    alpha: float,
) -> NaiveBayesModel:
    """Build a model by adding `deltas` to the weight sums in `terms`."""
    sums = {
        f"{label}_sum": F.col(f"{label}_sum") + F.zeroifnull(label) for label in LABELS
    }
    table, totals = ModelTable.store_with_totals(
        terms.join(deltas, "term", "left").withColumns(sums).drop(*LABELS),
        "term",
        **{label: F.sum(f"{label}_sum") for label in LABELS},
    )
    return NaiveBayesModel(replace(tfidf, vocabulary=table), n_mails, totals, alpha)
