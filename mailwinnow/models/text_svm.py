"""SVM mail classifiers using TF-IDF, TF-IDF plus numeric features, or mean word vectors."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.tokens import normalize_text
from mailwinnow.models.documents import passthrough_columns, select_passthrough_columns
from mailwinnow.models.svm import Svm, SvmModel, fit_svms
from mailwinnow.models.svm.model import explode_candidates
from mailwinnow.models.svm.training import TOLERANCE
from mailwinnow.models.tfidf import Tfidf, TfidfModel
from mailwinnow.models.word2vec import WordVectors
from mailwinnow.operators.splits import TRAIN, filter_splits
from mailwinnow.plans.lookup import ModelTable
from mailwinnow.plans.scratch import materialize


@dataclass(frozen=True)
class TextSvm:
    """Pipeline of a TF-IDF vectorizer and one or more SVMs that are fitted together."""

    candidates: Sequence[Svm] = (Svm(),)
    vectoriser: Tfidf = Tfidf()
    tolerance: float = TOLERANCE

    def fit(self, train: DataFrame, **overrides: Any) -> "TextSvmModel":
        """Fit the vocabulary, gamma and the SVMs using only the training documents.

        Keyword arguments override settings of the vectorizer, or of every candidate, for this fit.
        """
        svm_overrides = {
            f.name: overrides.pop(f.name) for f in fields(Svm) if f.name in overrides
        }
        candidates = [
            replace(candidate, **svm_overrides) for candidate in self.candidates
        ]
        vectorizer = replace(self.vectoriser, **overrides)
        documents = vectorizer.tokenised(
            select_passthrough_columns(train, "mail_id", "label")
        )
        tfidf = vectorizer.fit(documents).require_terms().indexed()
        n_terms = tfidf.vocabulary.n_rows
        svms = fit_svms(tfidf.vectors(documents), n_terms, candidates, self.tolerance)
        return TextSvmModel(tfidf, svms)


@dataclass(frozen=True)
class TextSvmModel:
    """A fitted TF-IDF vectorizer and its SVMs."""

    tfidf: TfidfModel
    svms: SvmModel

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return self.tfidf.vocabulary.n_rows

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return the `decision` value and `prediction` for each document and `candidate`.

        Linear SVMs skip building feature vectors: their weights are joined to the vocabulary, and
        a single aggregation computes each document's L2 norm and decision values.
        """
        if not self.svms.is_linear:
            return self.svms.predict(self.tfidf.vectors(documents))
        terms = ModelTable.store(
            self._weighted_terms().select("term", "idf", "weights"), "term"
        )
        tf_idf = F.col("n_occurrences") * F.col("idf")
        decisions = [
            F.zeroifnull(
                F.sum(tf_idf * F.col("weights")[fit_idx])
                / F.sqrt(F.sum(tf_idf * tf_idf))
            )
            + float(self.svms.fits[fit_idx].dense[-1])
            for fit_idx in self.svms.fit_of
        ]
        return explode_candidates(
            self.tfidf.settings.look_up(terms, documents)
            .groupBy(*passthrough_columns(documents))
            .agg(F.array(*decisions).alias("decisions"))
        )

    def term_weights(self) -> DataFrame:
        """Return each term's `weight`, the `intercept` and `objective` of a single linear SVM."""
        fit, *other_fits = self.svms.fits
        if other_fits or not self.svms.is_linear:
            raise ValueError(
                "only a single linear SVM is described by its term weights"
            )
        return self._weighted_terms().select(
            "term",
            F.col("weights")[0].alias("weight"),
            F.lit(float(fit.dense[-1])).alias("intercept"),
            F.lit(fit.objective).alias("objective"),
            F.lit(self.tfidf.n_documents).cast("long").alias("n_train"),
        )

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the model tables under `path` and return the remaining metadata as a dict."""
        return {
            "tfidf": self.tfidf.write_tables(path),
            "svms": self.svms.write_tables(path),
        }

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "TextSvmModel":
        """Load a model from the tables and metadata produced by `write_tables`."""
        return cls(
            TfidfModel.read_tables(spark, path, metadata["tfidf"]),
            SvmModel.read_tables(spark, path, metadata["svms"]),
        )

    def _weighted_terms(self) -> DataFrame:
        weights = self.svms.weights.for_join().withColumnRenamed("index", "term_index")
        return self.tfidf.vocabulary.for_join().join(weights, "term_index")


def classify_with_columns(
    documents: DataFrame, columns: Sequence[str], svm: Svm
) -> DataFrame:
    """Fit on the train split and predict all rows, appending numeric columns to the TF-IDF vector.

    Each column is standardized using its training mean and standard deviation, or set to 0 if it
    is constant in the train split.
    """
    documents = Tfidf().tokenised(documents)
    train = filter_splits(documents, TRAIN)
    tfidf = Tfidf().fit(train).indexed()
    n_terms = tfidf.vocabulary.n_rows
    stats = train.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(columns, stats)
    ]
    indices = F.lit([n_terms + offset for offset in range(len(columns))]).cast(
        "array<long>"
    )
    vectors = tfidf.vectors(documents).withColumns(
        {
            "indices": F.concat("indices", indices),
            "values": F.concat("values", F.array(*scaled)),
        }
    )
    return _fit_and_predict(vectors, n_terms + len(columns), svm)


def classify_by_word_vectors(
    documents: DataFrame, model: WordVectors, stop_words: Collection[str], svm: Svm
) -> DataFrame:
    """Fit on the train split and predict all rows, using each document's mean word vector.

    Documents with no known words get a zero vector.
    """
    keys = passthrough_columns(documents)
    sentences = documents.select(
        *keys, normalize_text("text", stop_words).alias("tokens")
    )
    values = F.coalesce("vector", F.array())
    vectors = model.mean_vectors(sentences).select(
        *keys,
        F.transform(values, lambda _, index: index.cast("long")).alias("indices"),
        values.alias("values"),
    )
    return _fit_and_predict(vectors, model.dimension, svm)


def _fit_and_predict(vectors: DataFrame, n_features: int, svm: Svm) -> DataFrame:
    vectors = materialize(vectors)
    model = fit_svms(filter_splits(vectors, TRAIN), n_features, [svm])
    return model.predict(vectors).drop("candidate")
