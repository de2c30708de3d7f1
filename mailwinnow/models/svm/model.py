"""SVM hyperparameters and fitted models."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwinnow.models.svm.gamma import GAMMAS
from mailwinnow.models.svm.kernels import KERNELS, KernelMap, compute_kernel_features
from mailwinnow.models.svm.landmarks import N_MEANS, Landmarks
from mailwinnow.models.svm.sparse import SparseRows, fingerprint
from mailwinnow.operators.labels import spam_if
from mailwinnow.plans.lookup import ModelTable

# Round decision values so that identical rows score the same regardless of summation order.
_DECIMALS = 10


@dataclass(frozen=True)
class Svm:
    """SVM hyperparameters: margin penalty `c`, `kernel` and `gamma` (scale, auto or a number).

    The kernels are x.z (linear), exp(-gamma |x - z|^2) (rbf) and (gamma x.z)^3 (poly). The last
    two are approximated using `n_landmarks` landmark vectors. SVMs that are fitted together all
    use the largest `n_landmarks` among them.
    """

    c: float = 1.0
    kernel: str = "linear"
    gamma: str | float = "scale"
    n_landmarks: int = 128

    def __post_init__(self) -> None:
        gamma_ok = (
            self.gamma in GAMMAS if isinstance(self.gamma, str) else self.gamma > 0
        )
        if (
            self.c <= 0
            or self.kernel not in KERNELS
            or not gamma_ok
            or self.n_landmarks < N_MEANS
        ):
            raise ValueError(f"invalid settings: {self}")


def explode_candidates(df: DataFrame) -> DataFrame:
    """Explode the `decisions` array into rows of `candidate`, `decision` and `prediction`."""
    return (
        df.select("*", F.posexplode("decisions").alias("candidate", "decision"))
        .drop("decisions")
        .withColumn("decision", F.round("decision", _DECIMALS))
        .withColumn("prediction", spam_if(F.col("decision") > 0))
    )


class Fit(NamedTuple):
    """The dense weights and convergence statistics of one fitted SVM."""

    kernel: int
    """Index into the model's kernel maps."""
    dense: np.ndarray
    """Landmark feature weights, followed by the intercept."""
    objective: float
    lower_bound: float = 0.0
    """Lower bound on the optimal objective value."""
    n_passes: int = 0


@dataclass(frozen=True)
class SvmModel:
    """One or more SVMs that were fitted together, with spam as the positive class.

    `weights` has one row per feature `index`, with a `weights` array holding one value per fit.
    For nonlinear kernels it includes the private (row-specific) features of the support vectors.
    `fit_of` maps each candidate to its fit index, since equivalent candidates share a fit.
    """

    weights: ModelTable
    landmarks: Landmarks
    maps: list[KernelMap]
    fits: list[Fit]
    fit_of: list[int]

    @property
    def is_linear(self) -> bool:
        """Whether every fit uses the linear kernel."""
        return all(kernel_map.kernel == "linear" for kernel_map in self.maps)

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Score each vector, returning one `decision` and `prediction` row per `candidate`.

        `indices` and `values` are dropped. The remaining columns must form a unique key.
        """
        key_columns = [
            name for name in vectors.columns if name not in ("indices", "values")
        ]
        private_feature = F.struct(
            fingerprint().alias("indices"), F.lit(1.0).alias("values")
        )
        entry = F.inline(
            F.array_append(F.arrays_zip("indices", "values"), private_feature)
        )
        entries = self._with_kernel_terms(vectors).select(
            *key_columns, "scales", "offsets", entry.alias("index", "value")
        )
        decision_sql = ", ".join(f"""sum(if(index < 0,
                offsets[{fit}] + zeroifnull(weights[{fit}]), scales[{fit}] * value * weights[{fit}]
            ))""" for fit in self.fit_of)
        return explode_candidates(
            self.weights.attach(entries, "left")
            .groupBy(*key_columns)
            .agg(F.expr(f"array({decision_sql})").alias("decisions"))
        )

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the model tables under `path` and return the rest as serializable metadata."""
        self.weights.rows.write.parquet(f"{path}/weights")
        return {
            "landmarks": self.landmarks.write_tables(path),
            "maps": [
                [m.kernel, m.gamma, m.slope, m.whitening.shape, m.whitening.tolist()]
                for m in self.maps
            ],
            "fits": [fit._replace(dense=fit.dense.tolist()) for fit in self.fits],
            "fit_of": self.fit_of,
        }

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "SvmModel":
        """Load a model from the tables and metadata produced by `write_tables`."""
        return cls(
            ModelTable.measure(spark.read.parquet(f"{path}/weights"), "index"),
            Landmarks.read_tables(spark, path, metadata["landmarks"]),
            [
                KernelMap(*args, np.reshape(data, shape))
                for *args, shape, data in metadata["maps"]
            ],
            [
                Fit(kernel, np.array(dense), *stats)
                for kernel, dense, *stats in metadata["fits"]
            ],
            metadata["fit_of"],
        )

    def _with_kernel_terms(self, vectors: DataFrame) -> DataFrame:
        """Add per-fit `scales` for the sparse features and `offsets` for the dense terms."""
        landmark_sq_norms = np.diag(self.landmarks.gram)
        maps = self.maps
        fits = self.fits
        if self.is_linear:
            intercepts = [float(fit.dense[-1]) for fit in fits]
            return vectors.withColumns(
                {"scales": F.lit([1.0] * len(fits)), "offsets": F.lit(intercepts)}
            )
        vectors, product_fn = self.landmarks.prepare(vectors)

        def add_kernel_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sq_norms = SparseRows.from_arrow(batch).squared_lengths()
                mapped = compute_kernel_features(
                    product_fn(batch), sq_norms, landmark_sq_norms, maps
                )
                scales = [mapped[fit.kernel].scale for fit in fits]
                offsets = [mapped[fit.kernel].dense @ fit.dense for fit in fits]
                for name, columns in (("scales", scales), ("offsets", offsets)):
                    batch = batch.append_column(
                        name, pa.array(list(np.column_stack(columns)))
                    )
                yield batch

        added_schema = StructType.fromDDL("scales array<double>, offsets array<double>")
        return vectors.mapInArrow(
            add_kernel_terms, StructType([*vectors.schema, *added_schema])
        )
