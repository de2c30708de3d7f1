"""Multinomial Naive Bayes for any number of labels of any orderable Spark type.

The model consists of a label table and a sparse table of observed (label, term) pairs.
Unobserved pairs need no row, because a score can be written as

    ln(prior) + (sum of weights) * ln(alpha / (T + alpha V)) + sum of weight * ln(1 + S / alpha)

where S is a term's weight sum under the label, T the label's total, and V the vocabulary size.

A model within the broadcast limit scores in one pass without a shuffle. A larger model is sent
to blocks of whole documents, so each document is aggregated within its partition. Scores are only
expanded to one row per document and label when there are more than `LABELS_PER_BLOCK` labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwinnow.models.bags import BLOCK_COLUMN, look_up_terms
from mailwinnow.models.block_sums import sum_weights_by_label
from mailwinnow.models.documents import passthrough_columns, select_passthrough_columns
from mailwinnow.models.label_matrix import LabelMatrix, predict_block
from mailwinnow.models.naive_bayes import log_likelihood
from mailwinnow.models.term_blocks import BLOCK_DOCUMENTS, TermBlocks, should_use_blocks
from mailwinnow.models.tfidf import Tfidf, TfidfModel
from mailwinnow.operators.evaluation import SCORE_MARGIN
from mailwinnow.plans.lookup import LookupTable, ModelTable, broadcast_limit
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import materialize

# A term's labels are looked up in blocks of this size to keep the row size bounded.
LABELS_PER_BLOCK = 1024

# Approximate maximum number of scores per document block.
_SCORES_PER_BLOCK = 2**24

# Zero-weight sentinel term that joins every document to every label. Real terms have no brackets.
_ANY = "(any)"

# Sentinel label index whose factor is the term's IDF, so its aggregates sum the raw TF-IDF weights.
_NO_LABEL = -1

_DECISION = "label_index long, probability double"


@dataclass(frozen=True)
class MulticlassNaiveBayes:
    """Pipeline of a vectoriser and a classifier with additive smoothing `alpha`."""

    vectoriser: Tfidf = Tfidf()
    alpha: float = 1.0

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError(f"alpha must be positive: {self.alpha}")

    def fit(self, train: DataFrame, **overrides: Any) -> "MulticlassModel":
        """Fit on documents with a non-null `label`. Each distinct value is a class, however rare.

        Keyword arguments override the vectoriser's settings for this fit.
        """
        vectoriser = replace(self.vectoriser, **overrides)
        labelled = select_passthrough_columns(train, "mail_id", "label").where(
            F.col("label").isNotNull()
        )
        documents = vectoriser.tokenised(labelled)
        if should_use_blocks(documents, vectoriser.bag(documents)):
            return self._fit_in_blocks(vectoriser, documents)
        tfidf = vectoriser.fit(documents).require_terms()
        grouped_weights = tfidf.weights(documents).groupBy("label", "term")
        sums = materialize(grouped_weights.agg(F.sum("weight").alias("weight_sum")))
        labels = materialize(
            documents.select("label", F.lit(1).alias("n"))
            .unionByName(sums, allowMissingColumns=True)
            .groupBy("label")
            .agg(
                F.sum("n").alias("n_documents"),
                F.zeroifnull(F.sum("weight_sum")).alias("total"),
            )
        )
        indexed_labels = LookupTable.measure(
            number_rows(labels, ["label"], "label_index"), "label"
        )
        return MulticlassModel(tfidf, indexed_labels, sums, self.alpha)

    def _fit_in_blocks(
        self, vectoriser: Tfidf, documents: DataFrame
    ) -> "MulticlassModel":
        counts = materialize(
            documents.groupBy("label").agg(F.count("*").alias("n_documents"))
        )
        labels = LookupTable.measure(
            number_rows(counts, ["label"], "label_index"), "label"
        )
        indexed_documents = labels.select("label_index").attach(documents)
        n_documents = documents.count()
        terms = materialize(
            sum_weights_by_label(vectoriser, indexed_documents, n_documents)
        )
        vocabulary = ModelTable.measure(terms.select("term", "df", "idf"), "term")
        tfidf = TfidfModel(vectoriser, vocabulary, n_documents).require_terms()
        pair = F.inline(F.arrays_zip("label_indices", "weight_sums"))
        pairs = terms.select("term", pair.alias("label_index", "weight_sum"))
        totals = pairs.groupBy("label_index").agg(F.sum("weight_sum").alias("total"))
        label_stats = labels.rows.join(totals, "label_index", "left").select(
            "label", "n_documents", F.zeroifnull("total").alias("total"), "label_index"
        )
        label_lookup = replace(labels, key="label_index").select("label")
        sums = label_lookup.attach(pairs).select("label", "term", "weight_sum")
        return MulticlassModel(
            tfidf, LookupTable.store(label_stats, "label"), sums, self.alpha
        )


@dataclass(frozen=True)
class MulticlassModel:
    """Fitted multiclass Naive Bayes model.

    `labels` holds each `label` with its `label_index` (assigned in ascending order), `n_documents`
    and `total` weight. `sums` holds a `weight_sum` per `label` and `term`.
    """

    tfidf: TfidfModel
    labels: LookupTable
    sums: DataFrame
    alpha: float

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return self.tfidf.vocabulary.n_rows

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each document's most likely label as `prediction`, with its `probability`.

        Ties for the highest score go to the smallest label. A document with no known terms is
        scored on the class priors alone.
        """
        if self._matrix:
            predictions = self._decide_in_place(documents)
        elif self.labels.n_rows <= LABELS_PER_BLOCK:
            predictions = self._decide_in_blocks(documents)
        else:
            predictions = self._decide_by_joins(documents)
        label_lookup = replace(self.labels, key="label_index").select(
            F.col("label").alias("prediction")
        )
        labelled = label_lookup.attach(
            predictions if label_lookup.fits_broadcast() else materialize(predictions)
        )
        return labelled.select(
            *passthrough_columns(documents), "prediction", "probability"
        )

    def top_terms(self, n: int) -> DataFrame:
        """Return the `n` most discriminative terms seen with each `label`, with a 1-based `rank`.

        `log_ratio` is the log-likelihood ratio of a `term` under the label versus all other labels
        combined. Ratios equal to nine decimal places are ordered by term, in code point order.
        """
        grand_total = self.labels.rows.agg(F.sum("total")).first()[0]
        term_totals = self.sums.groupBy("term").agg(
            F.sum("weight_sum").alias("overall")
        )
        log_prob = partial(log_likelihood, n_terms=self.n_terms, alpha=self.alpha)
        weight_sum = F.col("weight_sum")
        total = F.col("total")
        log_ratio = log_prob(weight_sum, total) - log_prob(
            F.col("overall") - weight_sum, grand_total - total
        )
        rank_window = Window.partitionBy("label").orderBy(
            F.round("log_ratio", 9).desc(), "term"
        )
        return (
            self.labels.select("total")
            .attach(self.sums)
            .join(term_totals, "term")
            .withColumn("log_ratio", log_ratio)
            .select(
                "label",
                F.row_number().over(rank_window).alias("rank"),
                "term",
                "log_ratio",
            )
            .where(F.col("rank") <= n)
        )

    def scores(self, documents: DataFrame) -> DataFrame:
        """Return the `score` for each `mail_id` and `label_index`."""
        bags = self.tfidf.settings.tokenised(
            select_passthrough_columns(documents, "mail_id")
        )
        bag = self.tfidf.settings.bag(bags).cast(
            "array<struct<term:string,n_occurrences:long>>"
        )
        sentinel = F.struct(
            F.lit(_ANY).alias("term"), F.lit(0).cast("long").alias("n_occurrences")
        )
        product = F.col("n_occurrences") * F.get("factors", "pos")
        sums = (
            look_up_terms(
                self._factors(),
                bags,
                ["mail_id"],
                F.array_append(bag, sentinel),
                "inner",
            )
            .select(
                BLOCK_COLUMN,
                "mail_id",
                "n_occurrences",
                "factors",
                F.posexplode("label_indices"),
            )
            .groupBy(BLOCK_COLUMN, "mail_id", F.col("col").alias("label_index"))
            .agg(
                F.sum(product).alias("total"), F.sum(product * product).alias("squares")
            )
        )

        def get_document_stat(name: str) -> Column:
            value = F.when(F.col("label_index") == _NO_LABEL, F.col(name))
            return F.max(value).over(Window.partitionBy(BLOCK_COLUMN, "mail_id"))

        baselines = self._baselines.hint(
            "broadcast" if self.labels.fits_broadcast() else "merge"
        )
        doc_log_likelihood = (
            F.col("weight") * F.col("unseen") + F.col("total")
        ) / F.col("length")
        score = F.col("prior") + F.zeroifnull(doc_log_likelihood)
        return (
            sums.withColumn("weight", get_document_stat("total"))
            .withColumn("length", F.sqrt(get_document_stat("squares")))
            .where(F.col("label_index") != _NO_LABEL)
            .join(baselines, "label_index")
            .select("mail_id", "label_index", score.alias("score"))
        )

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the tables under `path` and return the remaining model state as plain values."""
        self.labels.rows.write.parquet(f"{path}/labels")
        self.sums.write.parquet(f"{path}/sums")
        return {"tfidf": self.tfidf.write_tables(path), "alpha": self.alpha}

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, values: dict[str, Any]
    ) -> "MulticlassModel":
        """Load a model from the tables and values produced by `write_tables`."""
        return cls(
            TfidfModel.read_tables(spark, path, values["tfidf"]),
            LookupTable.measure(spark.read.parquet(f"{path}/labels"), "label"),
            spark.read.parquet(f"{path}/sums"),
            values["alpha"],
        )

    @property
    def _baselines(self) -> DataFrame:
        """The log `prior` and the log likelihood of an `unseen` term for each `label_index`."""
        return self.labels.rows.select(
            "label_index",
            F.log(F.col("n_documents") / self.tfidf.n_documents).alias("prior"),
            log_likelihood(F.lit(0.0), F.col("total"), self.n_terms, self.alpha).alias(
                "unseen"
            ),
        )

    @property
    def _boosts(self) -> DataFrame:
        """The log-likelihood `boost` over an unseen term per observed `term` and `label_index`."""
        boost = F.log1p(F.col("weight_sum") / self.alpha).alias("boost")
        pairs = self.labels.select("label_index").attach(self.sums)
        return pairs.select("term", "label_index", boost)

    @cached_property
    def _matrix(self) -> Broadcast | None:
        """The broadcast `LabelMatrix` fields, or None if the tables exceed the broadcast limit."""
        spark = self.sums.sparkSession
        vocabulary = self.tfidf.vocabulary
        remaining_bytes = (
            broadcast_limit(spark) - vocabulary.n_bytes - self.labels.n_bytes
        )
        pair_bytes = F.octet_length(F.col("term").cast("string")) + 24
        if (
            remaining_bytes < 0
            or self.sums.agg(F.sum(pair_bytes)).first()[0] > remaining_bytes
        ):
            return None
        tables = vocabulary.rows.select("term", "idf"), self._baselines, self._boosts
        matrix = LabelMatrix.of(*(table.toArrow() for table in tables))
        return spark.sparkContext.broadcast(tuple(matrix))

    def _decide_in_place(self, documents: DataFrame) -> DataFrame:
        passthrough = documents.select(passthrough_columns(documents)).schema
        bags = documents.select(
            *passthrough.names, self.tfidf.settings.bag(documents).alias("_bag")
        )
        schema = StructType([*passthrough, *StructType.fromDDL(_DECISION)])
        return bags.mapInArrow(partial(_decide, self._matrix), schema)

    def _decide_in_blocks(self, documents: DataFrame) -> DataFrame:
        documents = self.tfidf.settings.tokenised(documents)
        blocks = TermBlocks.store(
            documents,
            passthrough_columns(documents),
            self.tfidf.settings.bag(documents),
            n_table_rows=self.n_terms + self.sums.count(),
            max_documents=min(BLOCK_DOCUMENTS, _SCORES_PER_BLOCK // self.labels.n_rows),
        )
        idf = self.tfidf.vocabulary.rows.select("term", F.lit(_NO_LABEL), "idf")
        rows = self._boosts.union(idf).withColumn(
            "label_index", F.col("label_index").cast("int")
        )
        baselines = self._baselines.toArrow().sort_by("label_index")
        predict_fn = partial(
            predict_block, *(baselines[name].to_numpy() for name in ("prior", "unseen"))
        )
        return blocks.with_columns(blocks.fetch(rows), predict_fn, _DECISION)

    def _decide_by_joins(self, documents: DataFrame) -> DataFrame:
        documents = self.tfidf.settings.tokenised(documents)
        score_gap = F.max("score").over(Window.partitionBy("mail_id")) - F.col("score")
        odds = F.exp(-F.col("behind")).alias("odds")
        best_label = F.min(
            F.when(F.col("behind") <= SCORE_MARGIN, F.struct("label_index", odds))
        )
        predictions = materialize(
            self.scores(documents)
            .withColumn("behind", score_gap)
            .groupBy("mail_id")
            .agg(
                best_label["label_index"].alias("label_index"),
                (best_label["odds"] / F.sum(odds)).alias("probability"),
            )
        )
        return documents.select(passthrough_columns(documents)).join(
            predictions, "mail_id"
        )

    def _factors(self) -> ModelTable:
        """Build a table of `label_indices` and their `factors` per term and label block."""
        idf = self.tfidf.vocabulary.select("idf")
        term = F.col("term").cast("string")
        boosts = idf.attach(materialize(self._boosts))
        return ModelTable.store(
            boosts.select(
                "label_index", term, (F.col("idf") * F.col("boost")).alias("factor")
            )
            .union(idf.rows.select(F.lit(_NO_LABEL), term, "idf"))
            .union(self.labels.rows.select("label_index", F.lit(_ANY), F.lit(0.0)))
            .groupBy("term", (F.col("label_index") / LABELS_PER_BLOCK).cast("long"))
            .agg(F.collect_list(F.struct("label_index", "factor")).alias("all"))
            .selectExpr(
                "term", "all.label_index AS label_indices", "all.factor AS factors"
            ),
            "term",
        )


def _decide(
    matrix: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        predictions, probabilities = map(
            pa.array, LabelMatrix(*matrix.value).decide(batch["_bag"])
        )
        passthrough = batch.drop_columns("_bag")
        yield passthrough.append_column("label_index", predictions).append_column(
            "probability", probabilities
        )
