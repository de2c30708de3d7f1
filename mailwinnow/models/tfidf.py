"""TF-IDF with smoothed document frequencies and L2-normalized vectors."""

from dataclasses import asdict, dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.columns import bind_once, count_array_items
from mailwinnow.functions.terms import term_ngrams
from mailwinnow.models.bags import BLOCK_COLUMN, look_up_terms
from mailwinnow.models.documents import BAG_PREFIX, passthrough_columns
from mailwinnow.plans.lookup import ModelTable
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import materialize_texts


def inverse_document_frequency(doc_freq: Column, n_documents: int) -> Column:
    """Return the smoothed IDF of a term that occurs in `doc_freq` documents."""
    return F.log((1 + n_documents) / (1 + doc_freq)) + 1


@dataclass(frozen=True)
class Tfidf:
    """TF-IDF vectorizer settings.

    Terms are n-grams of up to `max_words` words. Those found in fewer than `min_df` training
    documents are ignored. Setting `n_slots` enables feature hashing: each term is replaced by its
    hash bucket, so the model stores no term list and its size is bounded.
    """

    min_df: int = 1
    max_words: int = 1
    n_slots: int | None = None

    def terms(self) -> Column:
        """Extract the terms of `text`, including duplicates."""
        ngrams = term_ngrams("text", self.max_words)
        if self.n_slots is None:
            return ngrams
        return F.transform(ngrams, lambda term: F.pmod(F.xxhash64(term), self.n_slots))

    def tokenised(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with term counts and materialize the result for reuse across passes.

        Only vectorizers with the same `max_words` and `n_slots` can read the result.
        """
        if self._bag_name in documents.columns:
            return documents
        return materialize_texts(
            documents.withColumn(self._bag_name, _bag_of_terms_expr(self)).drop("text")
        )

    def bag(self, documents: DataFrame) -> Column:
        """Return an array of (`term`, `n_occurrences`) structs for raw or tokenized documents."""
        return (
            F.col(self._bag_name)
            if self._bag_name in documents.columns
            else _bag_of_terms_expr(self)
        )

    def term_counts(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and term, or one null-term row if a document has no terms."""
        return documents.select(
            *passthrough_columns(documents), F.inline_outer(self.bag(documents))
        )

    def look_up(
        self, table: ModelTable, documents: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join `term_counts` to a term lookup table and add each document's `BLOCK_COLUMN`."""
        if not table.fits_broadcast():
            documents = self.tokenised(documents)
        return look_up_terms(
            table, documents, passthrough_columns(documents), self.bag(documents), how
        )

    def fit(self, train: DataFrame, n_documents: int | None = None) -> "TfidfModel":
        """Build the vocabulary, with no size limit. Pass `n_documents` to skip a count."""
        n_documents = train.count() if n_documents is None else n_documents
        is_tokenized = self._bag_name in train.columns
        terms = (
            F.col(self._bag_name)["term"]
            if is_tokenized
            else F.array_distinct(self.terms())
        )
        vocabulary = (
            train.select(F.explode(terms).alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("df"))
            .where(F.col("df") >= self.min_df)
            .withColumn("idf", inverse_document_frequency(F.col("df"), n_documents))
        )
        return TfidfModel(self, ModelTable.store(vocabulary, "term"), n_documents)

    @property
    def _bag_name(self) -> str:
        return f"{BAG_PREFIX}{self.max_words}_{self.n_slots}"


@cache
def _bag_of_terms_expr(settings: Tfidf) -> Column:
    """Build the term count expression. Cached because building it takes hundreds of JVM calls."""
    return count_array_items(settings.terms(), "term")


@dataclass(frozen=True)
class TfidfModel:
    """A fitted TF-IDF vectorizer. Its vocabulary has the columns `term`, `df` and `idf`."""

    settings: Tfidf
    vocabulary: ModelTable
    n_documents: int

    def require_terms(self) -> "TfidfModel":
        """Return this model, or raise `ValueError` if its vocabulary is empty."""
        if self.vocabulary.n_rows == 0:
            raise ValueError("cannot train: the training mails yield no term")
        return self

    def weights(self, documents: DataFrame) -> DataFrame:
        """Return one row per document and in-vocabulary `term`, with its TF-IDF `weight`.

        L2 norms are partially aggregated before the shuffle and joined to unexploded documents, so
        normalization never shuffles or sorts per-term rows. A vocabulary too large to broadcast
        is joined only once, and each document is normalized within its block.
        """
        keys = passthrough_columns(documents)
        idf = self.vocabulary.select("idf")
        bags = (
            self.settings.tokenised(documents)
            .withColumn("_key", F.struct(*keys))
            .drop(*keys)
        )
        tf_idf = F.col("n_occurrences") * F.col("idf")
        matched = self.settings.look_up(idf, bags, "inner")
        norms = matched.groupBy(BLOCK_COLUMN, "_key").agg(
            F.sqrt(F.sum(tf_idf * tf_idf)).alias("length")
        )
        if idf.fits_broadcast():
            matched = idf.attach(
                self.settings.term_counts(bags.join(norms.drop(BLOCK_COLUMN), "_key"))
            )
        else:
            matched = matched.join(norms.hint("shuffle_hash"), [BLOCK_COLUMN, "_key"])
        return matched.select(
            "_key.*", "term", (tf_idf / F.col("length")).alias("weight")
        )

    def indexed(self) -> "TfidfModel":
        """Return a copy of this model with a zero-based `term_index` in code point order."""
        table = self.vocabulary
        indexed_df = number_rows(table.rows, ["term"], "term_index")
        n_bytes = table.n_bytes + 8 * table.n_rows
        return replace(
            self, vocabulary=replace(table, rows=indexed_df, n_bytes=n_bytes)
        )

    def vectors(self, documents: DataFrame) -> DataFrame:
        """Return a sparse vector (`indices`, `values`) per document. Requires an indexed model."""
        tf_idf = F.col("n_occurrences") * F.col("idf")
        entry = F.when(tf_idf.isNotNull(), F.struct("term_index", tf_idf.alias("raw")))
        l2_norm = F.sqrt(
            F.aggregate("entries.raw", F.lit(0.0), lambda acc, x: acc + x * x)
        )
        values = bind_once(
            l2_norm, lambda norm: F.transform("entries.raw", lambda x: x / norm)
        )
        keys = passthrough_columns(documents)
        return (
            self.settings.look_up(
                self.vocabulary.select("term_index", "idf"), documents
            )
            .groupBy(BLOCK_COLUMN, *keys)
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .select(
                *keys,
                F.col("entries.term_index").alias("indices"),
                values.alias("values"),
            )
        )

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the vocabulary table under `path` and return the remaining metadata as a dict."""
        self.vocabulary.rows.write.parquet(f"{path}/terms")
        return {"settings": asdict(self.settings), "n_documents": self.n_documents}

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "TfidfModel":
        """Load a model from the table and metadata produced by `write_tables`."""
        vocabulary = ModelTable.measure(spark.read.parquet(f"{path}/terms"), "term")
        return cls(Tfidf(**metadata["settings"]), vocabulary, metadata["n_documents"])
