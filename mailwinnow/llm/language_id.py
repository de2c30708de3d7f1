"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of characters that are neither letters nor marks becomes one
space. Training counts n-grams within each partition and then aggregates the counts by language.
The model has a fixed size (languages x buckets), so it is broadcast and scoring needs no shuffle.
A batch is scored by multiplying its sparse (texts x buckets) count matrix by the log-probabilities.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.support.arrays import lengths_to_offsets, segment_sums
from mailwinnow.llm.support.batches import (
    sanitise_text,
    text_slices,
    with_computed_columns,
)
from mailwinnow.plans.lookup import BROADCAST_LIMIT_SETTING, broadcast_limit

UNDETERMINED = "und"

_SPACE = ord(" ")
# Characters hashed at a time, so that the working arrays of a long text stay in the CPU cache.
_CHUNK_SIZE = 2**17


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes n-grams of 1 to `max_length` characters into `2 ** bucket_bits` buckets."""

    max_length: int = 4
    bucket_bits: int = 17

    def rows(
        self, texts: pa.Array, folding_table: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse matrices, as (bucket indices, text offsets), that sum to the n-gram counts."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = folding_table.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        code_points = code_points[keep_mask]
        offsets = lengths_to_offsets(segment_sums(keep_mask, offsets, np.int64))
        # Zero-pad each text so that its last n-grams do not extend into the next text.
        pad_width = self.max_length - 1
        code_points = np.insert(code_points, np.repeat(offsets[1:], pad_width), 0)
        offsets += pad_width * np.arange(len(offsets))
        for start in range(0, len(code_points) - pad_width, _CHUNK_SIZE):
            chunk = code_points[start : start + _CHUNK_SIZE + pad_width]
            size = len(chunk) - pad_width
            pad_positions = np.flatnonzero(chunk[:size] == 0)
            hashes = np.zeros(size, np.uint32)
            for length in range(self.max_length):
                hashes ^= hashes >> np.uint32(15)
                hashes += chunk[length : length + size]
                hashes *= np.uint32(0x9E3779B1)
                buckets = (hashes >> np.uint32(32 - self.bucket_bits)).astype(np.intp)
                buckets[pad_positions] = self.n_buckets
                yield buckets, np.clip(offsets - start, 0, size)

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets, and the index of an extra, ignored bucket for padding."""
        return 2**self.bucket_bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model: sorted languages, each with a log-prior and a row of log-probabilities."""

    ngrams: CharacterNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        text: str = "text",
        language: str = "lang",
        ngrams: CharacterNgrams = CharacterNgrams(),
        smoothing: float = 0.1,
    ) -> "LanguageIdentifier":
        """Train on the full text of every row with a non-null language, including duplicates.

        Raises ValueError if there are too many languages for the model to fit the broadcast limit.
        """
        labelled_df = documents.select(
            sanitise_text(text).alias("text"),
            quoted_col(language).cast("string").alias("language"),
        ).dropna(subset="language")
        max_languages = broadcast_limit(documents.sparkSession) // (
            4 * ngrams.n_buckets
        )
        doc_counts = dict(
            sorted(labelled_df.groupBy("language").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"over {max_languages} languages need a larger {BROADCAST_LIMIT_SETTING}"
            )
        languages = tuple(doc_counts)
        shape = (len(languages), ngrams.n_buckets + 1)
        folding_broadcast = documents.sparkSession.sparkContext.broadcast(
            _case_folding_table()
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape, np.int64)
            for batch in batches:
                labels = batch["language"].dictionary_encode()
                for code, label in enumerate(labels.dictionary.to_pylist()):
                    texts = batch["text"].filter(labels.indices.to_numpy() == code)
                    bucket_counts = counts[languages.index(label)]
                    for text_slice in text_slices(texts, 2**20):
                        for buckets, _ in ngrams.rows(
                            texts[text_slice], folding_broadcast.value
                        ):
                            np.add.at(bucket_counts, buckets, 1)
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

        partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
        total_counts = (
            partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(shape)
        counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
        counts[:, ngrams.n_buckets] = 0
        # Skip buckets unseen in training: they carry no signal and would favour the rarest language.
        seen = counts.any(axis=0)
        smoothed = counts[:, seen] + smoothing
        log_probabilities = np.zeros(shape, np.float32)
        log_probabilities[:, seen] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        class_counts = np.array(list(doc_counts.values()), float)
        return cls(
            ngrams,
            languages,
            np.log(class_counts / class_counts.sum()),
            log_probabilities,
        )

    def predict(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add or replace the columns `lang_pred` and `score`, its posterior probability.

        A text that is null or has no letters gets `und` and 0, as does every text if the model has
        no languages. Ties go to the language that sorts first. Rows are never dropped or merged,
        and texts are never truncated. Empty input returns an empty DataFrame.
        """
        ngrams, log_priors = self.ngrams, self.log_priors
        labels = pa.array([*self.languages, UNDETERMINED])
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (_case_folding_table(), self.log_probabilities)
        )

        def classify(texts: pa.Array, has_letter: pa.Array) -> dict:
            folding_table, log_probabilities = model_broadcast.value
            log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
            for buckets, offsets in ngrams.rows(texts, folding_table):
                for language_scores, bucket_log_probs in zip(
                    log_joint, log_probabilities
                ):
                    language_scores += segment_sums(
                        bucket_log_probs.take(buckets), offsets
                    )
            is_classifiable = has_letter.to_numpy(zero_copy_only=False)
            label_indices = np.full(len(texts), len(log_joint))
            score = np.zeros(len(texts))
            if len(log_joint):
                label_indices[is_classifiable] = log_joint.argmax(axis=0)[
                    is_classifiable
                ]
                score[is_classifiable] = (
                    1
                    / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[
                        is_classifiable
                    ]
                )
            return {"lang_pred": labels.take(label_indices), "score": score}

        inputs = sanitise_text(text), sanitise_text(text).rlike(r"\p{L}")
        return with_computed_columns(
            documents, classify, "lang_pred string, score double", *inputs
        )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup that lower-cases letters and marks and maps the rest to a space."""
    folding_table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in map(chr, range(len(folding_table))):
        if unicodedata.category(character)[0] in "LM":
            folding_table[ord(character)] = ord(character.lower()[0])
    return folding_table
