"""Fit multiple SVMs in shared passes over the training data."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.models.svm.exchange import BroadcastExchange, Exchange, ShuffleExchange
from mailwinnow.models.svm.gamma import GAMMAS, gamma_values
from mailwinnow.models.svm.hinge import Block, Problem
from mailwinnow.models.svm.kernels import KernelMap, compute_kernel_features
from mailwinnow.models.svm.landmarks import Landmarks
from mailwinnow.models.svm.model import Fit, Svm, SvmModel
from mailwinnow.models.svm.solver import solve, sparse_weights
from mailwinnow.models.svm.sparse import SparseRows, fingerprint
from mailwinnow.operators.labels import LABELS, label_counts, require_both_labels
from mailwinnow.plans.lookup import ModelTable, broadcast_limit
from mailwinnow.plans.scratch import materialize_with_totals

TOLERANCE = 0.015

# Bounds on sparse entries per task: enough to amortize task overhead, few enough to fit in memory.
# A Python worker holds several copies of its task's entries during repartitioning and decoding.
_MIN_TASK_ENTRIES = 150_000
_MAX_TASK_ENTRIES = 5_000_000

# Typical number of passes for a fit to converge.
_USUAL_PASSES = 32


def fit_svms(
    vectors: DataFrame,
    n_features: int,
    candidates: Sequence[Svm],
    tolerance: float = TOLERANCE,
) -> SvmModel:
    """Fit each candidate on all rows of a DataFrame with `label`, `indices` and `values` columns.

    Each fit minimizes |w|^2 / 2 + c * (sum of hinge losses) with an unpenalized intercept, and
    stops when the relative duality gap is within `tolerance`. Features are not rescaled.
    """
    spark = vectors.sparkSession
    examples, totals = _deduplicate_examples(vectors)
    landmarks, maps, requested = _prepare_kernels(
        examples, totals["n_rows"], n_features, candidates
    )
    problems = list(dict.fromkeys(requested))
    blocks = _blocks(examples, totals["n_entries"], landmarks, maps)
    exchange, max_running = _choose_exchange(spark, *blocks, n_features, len(problems))
    with closing(exchange):
        fits = solve(exchange, problems, tolerance, max_running)
        weights = exchange.feature_table(sparse_weights)
        if any(kernel_map.kernel != "linear" for kernel_map in maps):
            private = exchange.row_table(
                sparse_weights, partial(_private_weights, problems, fits)
            )
            weights = weights.union(private.dropDuplicates(["index"]))
        weight_table = ModelTable.store(weights, "index")
    return SvmModel(
        weight_table, landmarks, maps, fits, [problems.index(p) for p in requested]
    )


def _deduplicate_examples(vectors: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Deduplicate vectors, keeping their label counts, and return them with dataset totals."""
    values = F.col("values").cast("array<float>").alias("values")
    deduplicated, totals = materialize_with_totals(
        vectors.groupBy("indices", values).agg(
            F.count("*").alias("n"), *label_counts("label")
        ),
        n_rows=F.sum("n"),
        n_entries=F.sum(F.size("indices") + 1),
        **{label: F.sum(f"n_{label}") for label in LABELS},
    )
    require_both_labels(totals)
    if totals["n_rows"] > sum(totals[label] for label in LABELS):
        raise ValueError("cannot train on labels other than spam and ham")
    examples = deduplicated.select(
        "indices",
        "values",
        fingerprint().alias("fingerprint"),
        F.when(F.col("n_spam") > F.col("n_ham"), 1.0).otherwise(-1.0).alias("sign"),
        F.greatest("n_spam", "n_ham").alias("copies"),
        F.least("n_spam", "n_ham").alias("opposed"),
    )
    return examples, totals


def _prepare_kernels(
    examples: DataFrame, n_rows: int, n_features: int, candidates: Sequence[Svm]
) -> tuple[Landmarks, list[KernelMap], list[Problem]]:
    """Return the landmarks, one feature map per distinct kernel and one problem per candidate."""
    landmarks, gammas = Landmarks.none(), dict.fromkeys(GAMMAS, 0.0)
    if any(svm.kernel != "linear" for svm in candidates):
        total_count = (F.col("copies") + F.col("opposed")).alias("copies")
        entries = examples.select(total_count, F.explode("values").alias("weight"))
        gamma_row = gamma_values(entries, n_rows, n_features).first()
        gammas = {name: gamma_row[f"gamma_{name}"] for name in GAMMAS}
        landmarks = Landmarks.choose(
            examples, max(svm.n_landmarks for svm in candidates)
        )
    specs = [
        (
            svm.kernel,
            0.0 if svm.kernel == "linear" else gammas.get(svm.gamma, svm.gamma),
        )
        for svm in candidates
    ]
    kernels = list(dict.fromkeys(specs))
    # Smaller eigenvalues cannot affect a decision, even if every row contributes in that direction.
    eigen_tol = 1e-2 / (n_rows * max(svm.c for svm in candidates))
    maps = [
        KernelMap.fit(kernel, gamma, landmarks.gram, eigen_tol)
        for kernel, gamma in kernels
    ]
    problems = [
        Problem(kernels.index(spec), svm.c) for spec, svm in zip(specs, candidates)
    ]
    return landmarks, maps, problems


def _blocks(
    examples: DataFrame, n_entries: int, landmarks: Landmarks, maps: list[KernelMap]
) -> tuple[RDD, Callable]:
    """Return an RDD of serialized blocks and a decoder. Lost blocks recompute deterministically."""
    examples, product_fn = landmarks.prepare(examples)
    # Broadcast to keep the decoder closure small: the driver retains a copy per stage of each pass.
    kernels_bc = examples.sparkSession.sparkContext.broadcast(
        (np.diag(landmarks.gram), maps)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = {"schema": batch.schema.serialize(), "batch": batch.serialize()}
            yield pa.record_batch(
                {name: [buffer.to_pybytes()] for name, buffer in buffers.items()}
            )

    def decode(encoded: tuple[bytes, bytes]) -> tuple[np.ndarray, Block]:
        schema, data = map(pa.py_buffer, encoded)
        batch = pa.ipc.read_record_batch(data, pa.ipc.read_schema(schema))
        rows = SparseRows.from_arrow(batch)
        kernel_features = [
            mapped._replace(dense=mapped.dense.astype(np.float32))
            for mapped in compute_kernel_features(
                product_fn(batch), rows.squared_lengths(), *kernels_bc.value
            )
        ]
        feature_ids, rows = rows.compact()
        labels = (
            batch[name].to_numpy()
            for name in ("fingerprint", "sign", "copies", "opposed")
        )
        return feature_ids, Block.of(rows, kernel_features, *labels)

    cores = examples.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_entries / (cores * _MAX_TASK_ENTRIES))
    n_partitions = max(min(cores * n_waves, n_entries // _MIN_TASK_ENTRIES), 1)
    partitioned = examples.repartition(n_partitions, "fingerprint")
    sorted_examples = partitioned.sortWithinPartitions(
        "fingerprint", "indices", "values"
    )
    return sorted_examples.mapInArrow(encode, "schema binary, batch binary").rdd, decode


def _choose_exchange(
    spark: SparkSession, blocks: RDD, decode: Callable, n_features: int, n_fits: int
) -> tuple[Exchange, int]:
    """Return a broadcast or shuffle exchange and the maximum number of concurrent fits.

    Weights are broadcast if they fit within the broadcast limit. Each running fit sends several
    vectors, so only a fraction of the limit is available. Each task also returns one value per
    feature for every broadcast, and those results must fit the limit when summed over all passes.
    """
    max_weights = max(broadcast_limit(spark) // 8, 1)
    max_running = max_weights // (4 * max(n_features, 1))
    result_bytes = 4 * n_features * n_fits * blocks.getNumPartitions() * _USUAL_PASSES
    if max_running and result_bytes <= broadcast_limit(spark):
        return BroadcastExchange(spark, blocks, decode, n_features), max_running
    shard_size = math.ceil(max_weights / (16 * n_fits))
    return ShuffleExchange(spark, blocks, decode, n_features, shard_size), n_fits


def _private_weights(
    problems: list[Problem], fits: list[Fit], block: Block, block_weights: np.ndarray
) -> Iterator[tuple]:
    """Return each support vector's fingerprint and its private feature weight for each fit."""
    weights = (np.append(sparse, fit.dense) for sparse, fit in zip(block_weights, fits))
    terms = np.column_stack(list(map(block.private_terms, problems, weights)))
    is_support_vector = terms.any(axis=1)
    return zip(
        block.fingerprints()[is_support_vector].tolist(),
        terms[is_support_vector].tolist(),
    )
