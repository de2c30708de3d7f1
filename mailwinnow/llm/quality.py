"""Classify text quality with a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and each pairwise interaction is weighted by
the dot product of the two vectors (Rendle, 2010). The interaction term equals half the difference
between the squared sum and the sum of squares, so scoring is linear in the number of features. The
model has a fixed size and is broadcast, so scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.support.adam import Adam
from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
    segment_sums,
)
from mailwinnow.llm.support.batches import (
    to_bytes_and_lengths,
    to_list_array,
    sanitise_text,
    unique_column_name,
    with_computed_columns,
)
from mailwinnow.llm.support.words import (
    WordBatch,
    byte_class,
    hash_strings,
    in_byte_class,
    split_words,
)

N_BUCKETS = 2**14
N_STATISTICS = 12

_BYTE_CLASSES = {
    "upper": byte_class(rb"[A-Z]"),
    "lower": byte_class(rb"[a-z]"),
    "digit": byte_class(rb"[0-9]"),
    "symbol": byte_class(rb"[^A-Za-z0-9\x80-\xFF]"),
    "stop": byte_class(rb"[.?]"),
}
_FEATURES = "statistics array<float>, buckets array<short>, amounts array<float>"
_BATCH_ROWS = 128


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with one row per text."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the submatrix for the given row indices."""
        lengths = np.diff(self.offsets)[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )


def factorisation_machine_logits(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the latent vector sums needed for the gradient.

    The first row of `parameters` holds the linear weights; the rest hold the latent factors.
    """

    def weighted_sums(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(rows.features) * values, rows.offsets)

    sums = np.array([weighted_sums(row, rows.values) for row in parameters])
    sum_of_squares = weighted_sums((parameters[1:] ** 2).sum(axis=0), rows.values**2)
    return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2, sums[1:]


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, with the means and standard deviations used to scale the text statistics."""

    metadata: tuple[str, ...]
    scaling: np.ndarray
    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        metadata: Sequence[str] = (),
        max_examples: int = 6_000,
        rank: int = 4,
        n_epochs: int = 6,
        min_steps: int = 300,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit on the `max_examples` labelled documents whose ids have the smallest hashes.

        Only features are collected to the driver, at most `N_BUCKETS` hashed features per document.
        Labels other than 0 or 1, or with a null or unknown id, are ignored. Duplicate and
        conflicting labels count as separate examples. With no examples, the model scores every text
        as 1. Training runs for about `n_epochs` epochs, or longer if needed to reach `min_steps`
        steps.
        """
        texts = documents.select(
            quoted_col(id).alias("id"),
            sanitise_text(text).alias("text"),
            _hash_metadata(documents, metadata).alias("metadata"),
        )
        sample_key = F.xxhash64(F.lit(seed), "id")
        sampled_labels = (
            labels.select(
                quoted_col(id).alias("id"),
                quoted_col(label).cast("double").alias("label"),
            )
            .where(F.col("label").isin(0, 1))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .orderBy(sample_key, "label")
            .limit(max_examples)
        )
        labelled_df = texts.join(F.broadcast(sampled_labels), "id")
        examples = (
            with_computed_columns(
                labelled_df, _features, _FEATURES, F.col("text"), F.col("metadata")
            )
            .drop("text", "metadata")
            .orderBy(sample_key, "label", "statistics", "buckets")
            .limit(max_examples)
            .toArrow()
        )
        if not len(examples):
            zero_weights = np.zeros((1 + rank, N_BUCKETS + N_STATISTICS))
            return cls(
                tuple(metadata), np.ones((2, N_STATISTICS)), np.inf, zero_weights
            )
        statistics = _flatten_to_numpy(examples["statistics"]).reshape(-1, N_STATISTICS)
        scaling = np.stack(
            [statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.1)]
        )
        rows = _build_sparse_rows(examples, scaling)
        targets = examples["label"].to_numpy()
        n_steps = max(min_steps, n_epochs * len(targets) // _BATCH_ROWS)
        return cls(
            tuple(metadata), scaling, *fit_machine(rows, targets, rank, n_steps, seed)
        )

    def predict(
        self, documents: DataFrame, *, text: str = "text", threshold: float = 0.7
    ) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`).

        Existing columns with these names are replaced. Null text is scored as empty, null metadata
        is treated as a distinct value, and texts are never truncated. Rows are neither dropped nor
        deduplicated. Empty input produces empty output.
        """
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            self.parameters
        )
        scaling, bias = self.scaling, self.bias

        def classify(texts: pa.Array, metadata: pa.Array) -> dict:
            rows = _build_sparse_rows(_features(texts, metadata), scaling)
            score = _sigmoid(
                bias + factorisation_machine_logits(broadcast_params.value, rows)[0]
            )
            return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

        inputs = sanitise_text(text), _hash_metadata(documents, self.metadata)
        return with_computed_columns(
            documents, classify, "score double, predicted int", *inputs
        )

    def keep_accepted(
        self, documents: DataFrame, *, text: str = "text", threshold: float = 0.7
    ) -> DataFrame:
        """Return the documents scoring at least `threshold`, with their columns unchanged."""
        inputs = [quoted_col(name) for name in {text, *self.metadata}]
        row_col = unique_column_name(documents, "row")
        scored_df = self.predict(
            documents.select(*inputs, F.struct("*").alias(row_col)),
            text=text,
            threshold=threshold,
        )
        return scored_df.where(F.col("predicted") == 1).select(f"{row_col}.*")


def _hash_metadata(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket, first binning numbers by signed log2 magnitude."""
    buckets = []
    for name in columns:
        value = quoted_col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(N_BUCKETS)))
    return F.array(*buckets).cast("array<long>")


def _features(texts: pa.Array, metadata: pa.Array) -> dict[str, pa.Array]:
    """Extract text statistics and hashed features, weighting words by sqrt(relative frequency)."""
    words = split_words(texts)
    word_buckets = (hash_strings(words.vocabulary) % np.uint64(N_BUCKETS)).astype(
        np.int64
    )
    keys = np.sort(
        lengths_to_segment_ids(words.lengths) * N_BUCKETS + word_buckets.take(words.ids)
    )
    key_starts = np.flatnonzero(run_start_mask(keys))
    row_ids, buckets = np.divmod(keys[key_starts], N_BUCKETS)
    counts = np.diff(key_starts, append=len(keys))
    values = np.sqrt(counts / words.lengths[row_ids])
    n_nonzero = np.bincount(row_ids, minlength=len(texts))
    n_metadata = pc.list_value_length(metadata).to_numpy()
    row_ends = np.repeat(np.cumsum(n_nonzero), n_metadata)
    statistics = _compute_text_statistics(
        words, np.bincount(row_ids, counts * (counts - 1.0), len(texts))
    )
    return {
        "statistics": to_list_array(
            statistics.ravel(), np.full(len(texts), N_STATISTICS)
        ),
        "buckets": to_list_array(
            np.insert(buckets, row_ends, _flatten_to_numpy(metadata)).astype(np.int16),
            n_nonzero + n_metadata,
        ),
        "amounts": to_list_array(
            np.insert(values, row_ends, 1).astype(np.float32), n_nonzero + n_metadata
        ),
    }


def _compute_text_statistics(words: WordBatch, n_equal_pairs: np.ndarray) -> np.ndarray:
    """Compute structural features. Ratios are smoothed to avoid extreme values on short texts."""
    data, sizes = to_bytes_and_lengths(words.vocabulary)
    byte_counts = {
        name: segment_sums(
            in_byte_class(data, table), lengths_to_offsets(sizes), np.int32
        )
        for name, table in _BYTE_CLASSES.items()
    }
    smoothed_length = words.lengths + 4.0

    def smoothed_mean(word_values: np.ndarray) -> np.ndarray:
        return (
            segment_sums(word_values.take(words.ids), words.offsets) / smoothed_length
        )

    is_repeat = ~run_start_mask(words.ids)
    is_repeat[words.offsets[:-1][words.lengths > 0]] = False
    n_lines = np.diff(
        np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.text_starts)
    )
    statistics = [
        np.log1p(words.lengths),
        np.log1p(smoothed_mean(sizes)),
        np.log1p(n_lines / smoothed_length),
        smoothed_mean((byte_counts["upper"] > 1) & (byte_counts["lower"] == 0)),
        smoothed_mean(byte_counts["upper"] > 0),
        smoothed_mean(byte_counts["digit"] > 0),
        smoothed_mean(byte_counts["symbol"] > 1),
        smoothed_mean(byte_counts["symbol"] == sizes),
        smoothed_mean(byte_counts["stop"] > 0),
        smoothed_mean(sizes > 24),
        segment_sums(is_repeat, words.offsets) / smoothed_length,
        np.sqrt(n_equal_pairs) / smoothed_length,
    ]
    return np.stack(statistics, axis=1).astype(np.float32)


def _build_sparse_rows(
    features: pa.Table | dict[str, pa.Array], scaling: np.ndarray
) -> SparseRows:
    """Build a sparse row per text: hashed features followed by standardised statistics."""
    lengths = pc.list_value_length(features["buckets"]).to_numpy()
    statistics = (
        _flatten_to_numpy(features["statistics"]).reshape(-1, N_STATISTICS) - scaling[0]
    ) / scaling[1]
    row_ends = np.repeat(np.cumsum(lengths), N_STATISTICS)
    statistic_indices = np.tile(N_BUCKETS + np.arange(N_STATISTICS), len(lengths))
    return SparseRows(
        lengths_to_offsets(lengths + N_STATISTICS),
        np.insert(
            _flatten_to_numpy(features["buckets"]).astype(np.intp),
            row_ends,
            statistic_indices,
        ),
        np.insert(_flatten_to_numpy(features["amounts"]), row_ends, statistics.ravel()),
    )


def fit_machine(
    rows: SparseRows, targets: np.ndarray, rank: int, n_steps: int, seed: int
) -> tuple[float, np.ndarray]:
    """Fit the bias and parameters on logistic loss, with stronger L2 on factors and hashed features."""
    rng = np.random.default_rng(seed)
    n_features = N_BUCKETS + N_STATISTICS
    bias = np.zeros(1)
    parameters = rng.normal(0, 0.01, (1 + rank, n_features))
    l2_penalty = np.full_like(parameters, 1e-2)
    l2_penalty[0, :N_BUCKETS], l2_penalty[0, N_BUCKETS:] = 1e-3, 1e-4
    optimiser = Adam([bias, parameters], rate=0.1, n_steps=n_steps)
    for _ in range(n_steps):
        batch_indices = rng.choice(
            len(targets), min(_BATCH_ROWS, len(targets)), replace=False
        )
        batch = rows.take(batch_indices)
        logits, factor_sums = factorisation_machine_logits(parameters, batch)
        errors = (_sigmoid(bias + logits) - targets[batch_indices]) / len(batch_indices)
        row_ids = lengths_to_segment_ids(np.diff(batch.offsets))
        linear_grads = errors[row_ids] * batch.values
        grad_terms = [
            linear_grads,
            *(linear_grads * factor[row_ids] for factor in factor_sums),
        ]
        gradient = np.array(
            [np.bincount(batch.features, terms, n_features) for terms in grad_terms]
        )
        self_interactions = np.bincount(
            batch.features, linear_grads * batch.values, n_features
        )
        gradient[1:] -= parameters[1:] * self_interactions
        optimiser.step([errors.sum(), gradient + l2_penalty * parameters])
    return float(bias[0]), parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
