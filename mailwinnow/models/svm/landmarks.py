"""Landmark vectors for kernel approximation, stored untruncated in a Spark table."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.models.svm.sparse import SparseRows
from mailwinnow.plans.lookup import LookupTable, ModelTable
from mailwinnow.plans.scratch import materialize, materialize_with_totals

# The last two landmarks are the class means.
N_MEANS = 2


@dataclass(frozen=True)
class Landmarks:
    """Landmark vectors and their Gram matrix of pairwise dot products.

    `table` has one row per feature `index`, with the IDs of the landmarks that contain the feature
    (`places`) and their values for it (`amounts`). It is None for a linear SVM.
    """

    table: ModelTable | None
    gram: np.ndarray

    @classmethod
    def none(cls) -> "Landmarks":
        """Return the empty landmark set used by linear SVMs."""
        return cls(None, np.zeros((0, 0)))

    @classmethod
    def choose(cls, examples: DataFrame, n_landmarks: int) -> "Landmarks":
        """Select the most frequent vectors, then append class means scaled to their mean norm."""
        norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
        norms = dict(
            examples.where(F.size("indices") > 0)
            .select("copies", "fingerprint", norm.alias("length"))
            .orderBy(F.desc("copies"), "fingerprint")
            .limit(n_landmarks - N_MEANS)
            .coalesce(1)
            .drop("copies")
            .collect()
        )
        entry = F.inline(F.arrays_zip("indices", "values"))
        is_spam = F.col("sign") > 0
        rank = (
            F.array_position(
                F.lit(list(norms)).cast("array<long>"), F.col("fingerprint")
            )
            - 1
        )
        selected = examples.select(rank.alias("place"), "indices", "values").where(
            "place >= 0"
        )
        class_sums, sq_norms = materialize_with_totals(
            examples.select("sign", entry)
            .groupBy("sign", "indices")
            .agg(F.sum("values").alias("x")),
            spam=F.sum(F.when(is_spam, F.col("x") ** 2)),
            ham=F.sum(F.when(~is_spam, F.col("x") ** 2)),
        )
        class_norm = F.sqrt(
            F.when(is_spam, sq_norms["spam"]).otherwise(sq_norms["ham"])
        )
        target_norm = float(np.mean(list(norms.values()) or [1]))
        class_means = class_sums.where(class_norm > 1e-6).select(
            len(norms) + is_spam.cast("int"),
            "indices",
            F.col("x") * target_norm / class_norm,
        )
        table = ModelTable.store(
            selected.select("place", entry)
            .union(class_means)
            .groupBy(F.col("indices").alias("index"))
            .agg(F.collect_list(F.struct("place", "values")).alias("all"))
            .selectExpr("index", "all.place AS places", "all.values AS amounts"),
            "index",
        )
        return cls(table, _gram_matrix(table.rows, len(norms) + N_MEANS))

    def prepare(
        self, vectors: DataFrame
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], np.ndarray]]:
        """Return the vectors and a function that computes a batch's landmark dot products.

        Landmarks are broadcast if they fit within the model's share of the broadcast limit. The
        class means cover every feature, so they exceed it first. In that case they are joined to
        the vector entries instead, along with the other landmarks if those are also too large,
        and a `products` column is added to the vectors.
        """
        size = len(self.gram)
        if self.table is None:
            return vectors, _empty_products
        if self.table.fits_broadcast():
            return vectors, _broadcast_product_fn(self.table.rows, size)
        doc_table = ModelTable.measure(self._part(range(size - N_MEANS)), "index")
        n_bcast = size - N_MEANS if doc_table.fits_broadcast() else 0
        bcast_fn = (
            _broadcast_product_fn(doc_table.rows, n_bcast)
            if n_bcast
            else _empty_products
        )

        def product_fn(batch: pa.RecordBatch) -> np.ndarray:
            joined = batch["products"].flatten().to_numpy().reshape(-1, size - n_bcast)
            return np.hstack([bcast_fn(batch), joined])

        ids = range(n_bcast, size)
        return (
            _with_products(vectors, ModelTable.store(self._part(ids), "index"), ids),
            product_fn,
        )

    def write_tables(self, path: str) -> list[list[float]]:
        """Write the landmark table under `path` and return the Gram matrix as nested lists."""
        if self.table:
            self.table.rows.write.parquet(f"{path}/landmarks")
        return self.gram.tolist()

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, gram: list[list[float]]
    ) -> "Landmarks":
        """Load landmarks from the table and Gram matrix produced by `write_tables`."""
        if not gram:
            return cls.none()
        df = spark.read.parquet(f"{path}/landmarks")
        return cls(ModelTable.measure(df, "index"), np.array(gram))

    def _part(self, landmark_ids: range) -> DataFrame:
        """Filter the table to the given range of landmark IDs."""
        in_range = F.filter(
            F.arrays_zip("places", "amounts"),
            lambda entry: entry["places"].between(
                landmark_ids.start, landmark_ids.stop - 1
            ),
        )
        filtered = self.table.rows.select("index", in_range.alias("own")).where(
            F.size("own") > 0
        )
        return filtered.select("index", "own.places", "own.amounts")


def _empty_products(batch: pa.RecordBatch) -> np.ndarray:
    return np.zeros((len(batch), 0))


def _broadcast_product_fn(
    table: DataFrame, size: int
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Broadcast the first `size` landmarks and return a per-batch dot product function."""
    entries = table.select("index", F.inline(F.arrays_zip("places", "amounts")))
    sorted_entries = entries.toArrow().sort_by(
        [("places", "ascending"), ("index", "ascending")]
    )
    indices, landmark_ids, values = (
        column.to_numpy() for column in sorted_entries.columns
    )
    sizes = np.bincount(landmark_ids, minlength=size)
    landmarks_bc = table.sparkSession.sparkContext.broadcast((sizes, indices, values))
    return lambda batch: SparseRows.from_arrow(batch).products(
        SparseRows(*landmarks_bc.value)
    )


def _with_products(
    vectors: DataFrame, table: LookupTable, landmark_ids: range
) -> DataFrame:
    """Add a `products` column holding each vector's dot products with the given landmarks."""
    keyed = materialize(vectors.withColumn("_vector", F.monotonically_increasing_id()))
    entries = keyed.select(
        "_vector", F.inline(F.arrays_zip("indices", "values")).alias("index", "value")
    )
    product_array = F.transform(
        F.lit(list(landmark_ids)),
        lambda key: F.zeroifnull(F.try_element_at("sums", key)),
    )
    products = materialize(
        table.attach(entries)
        .select("_vector", "value", F.inline(F.arrays_zip("places", "amounts")))
        .groupBy("_vector", "places")
        .agg(F.sum(F.col("value") * F.col("amounts")).alias("product"))
        .groupBy("_vector")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("places", "product"))).alias(
                "sums"
            )
        )
        .select("_vector", product_array.alias("products"))
    )
    products_or_zeros = F.coalesce(
        "products", F.array_repeat(F.lit(0.0), len(landmark_ids))
    )
    joined = keyed.join(products.hint("merge"), "_vector", "left")
    return joined.withColumn("products", products_or_zeros).drop("_vector")


def _gram_matrix(table: DataFrame, size: int) -> np.ndarray:
    entry = F.inline(F.arrays_zip("places", "amounts"))
    sums = (
        table.select("places", "amounts", entry.alias("row", "left"))
        .select("row", "left", entry.alias("column", "right"))
        .groupBy("row", "column")
        .agg(F.sum(F.col("left") * F.col("right")))
    )
    rows, columns, products = (column.to_numpy() for column in sums.toArrow().columns)
    gram = np.zeros((size, size))
    gram[rows, columns] = products
    return gram
