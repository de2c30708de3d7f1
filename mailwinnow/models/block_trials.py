"""Aggregate weights for multiple Naive Bayes trials over a corpus partitioned into `TermBlocks`.

Blocks send normalised term counts to the shards and receive IDF-weighted log ratios for the terms in
their held-out mails. Most of these values are zero and are encoded as nulls to reduce shuffle size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailwinnow.models.block_sums import CountedBlocks, compute_idf
from mailwinnow.models.term_blocks import Block, serialize_message
from mailwinnow.operators.labels import HAM, LABELS, SPAM


class TrialWeighting(NamedTuple):
    """A trial's held-out fold, training set size and vocabulary thresholds."""

    fold: int
    n_mails: int
    min_df: int
    max_words: int

    @property
    def df(self) -> str:
        """The column name of both the training set flag and the training document frequency."""
        return f"df_{self.fold}"

    def keeps(self, doc_freq: Any, n_words: Any) -> Any:
        """Check which terms are in the trial's vocabulary. Accepts columns or arrays."""
        return (doc_freq >= self.min_df) & (n_words <= self.max_words)

    def idf(self, term_stats: pa.Table) -> np.ndarray:
        """Return the IDF of each term, or 0 for out-of-vocabulary terms."""
        doc_freq = term_stats[self.df].to_numpy()
        return compute_idf(doc_freq, self.n_mails) * self.keeps(
            doc_freq, term_stats["n_words"].to_numpy()
        )


def compute_trial_sums(
    counted: CountedBlocks, trials: Sequence[TrialWeighting], alpha: float
) -> DataFrame:
    """Return the mails with a `weight_n` column holding their summed TF-IDF weights for trial n.

    For held-out mails, `evidence_n` sums each weight times the log ratio of the term's smoothed spam
    and ham weight sums. Mails need a `label` and a `fold`, and `df` must be counted over all mails.
    """
    blocks = counted.blocks
    normalised_counts = blocks.at_blocks(
        counted.replies, partial(_emit_normalised_counts, trials)
    )
    term_weights = blocks.at_shards(
        counted.shards.union(normalised_counts),
        partial(_compute_term_weights, trials, alpha),
    )
    sums_schema = ", ".join(
        f"{prefix}_{n} double"
        for prefix in ("weight", "evidence")
        for n in range(len(trials))
    )
    return blocks.with_columns(
        counted.replies.union(term_weights), partial(_score, trials), sums_schema
    )


def _emit_normalised_counts(
    trials: Sequence[TrialWeighting], block: Block, messages: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    """Sum training counts by term, trial and label, dividing each by its mail's TF-IDF L2 norm."""
    replies, mails = dict(messages), block.documents
    moments = np.zeros((2, len(trials), len(mails)))
    for reply in replies.values():
        _add_moments(moments, trials, block, reply)
    scales = {
        (n, label): scale
        * mails[trial.df].to_numpy()
        * _equality_mask(mails["label"], label)
        for n, (trial, scale) in enumerate(zip(trials, _inverse_norms(moments[1])))
        for label in LABELS
    }
    held_out_masks = {
        trial.fold: _equality_mask(mails["fold"], trial.fold) for trial in trials
    }
    for shard, reply in replies.items():
        # A term that occurs in only one mail cannot be in both the training and held-out sets.
        reply = reply.filter(reply["df"].to_numpy() > 1)
        rows, terms, counts = block.entries(reply["place"].to_numpy())
        in_vocabulary = [trial.idf(reply) > 0 for trial in trials]
        columns = {"place": reply["place"], "number": reply["number"]}
        for fold, mask in held_out_masks.items():
            columns[f"wanted_{fold}"] = np.bincount(terms, mask[rows], len(reply)) > 0
        for (n, label), scale in scales.items():
            normalised_counts = np.bincount(terms, counts * scale[rows], len(reply))
            columns[f"{label}_{n}"] = _zeros_to_null(
                normalised_counts * in_vocabulary[n]
            )
        yield serialize_message(block.number, shard, pa.table(columns))


def _compute_term_weights(
    trials: Sequence[TrialWeighting],
    alpha: float,
    shard: int,
    messages: Iterator[tuple],
) -> Iterator[pa.RecordBatch]:
    """Compute IDF times the smoothed spam-to-ham log ratio for each requested term and trial."""
    (_, terms), requests = next(messages), {}
    is_shared = terms["df"].to_numpy() > 1
    terms, id_to_index = (
        terms.drop_columns("term").filter(is_shared),
        np.cumsum(is_shared) - 1,
    )
    sums = {
        f"{label}_{n}": np.zeros(len(terms))
        for n in range(len(trials))
        for label in LABELS
    }
    for block, table in messages:
        indices = id_to_index[table["number"].to_numpy()]
        for name, total in sums.items():
            total[indices] += table[name].fill_null(0).to_numpy()
        requests[block] = indices, table.drop_columns(list(sums))
    term_weights = []
    for n, trial in enumerate(trials):
        idf = trial.idf(terms)
        spam, ham = (sums.pop(f"{label}_{n}") * idf + alpha for label in (SPAM, HAM))
        term_weights.append(idf * np.log(spam / ham))
    for block, (indices, request) in requests.items():
        columns = {
            f"evidence_{n}": _zeros_to_null(
                term_weights[n][indices] * request[f"wanted_{trial.fold}"].to_numpy()
            )
            for n, trial in enumerate(trials)
        }
        yield serialize_message(
            block, shard, pa.table({"place": request["place"], **columns})
        )


def _score(
    trials: Sequence[TrialWeighting], block: Block, tables: Iterator[pa.Table]
) -> list:
    sums = np.zeros((3, len(trials), len(block.documents)))
    weight_sums, squared_norms, log_ratio_sums = sums
    for table in tables:
        if "df" in table.column_names:
            _add_moments(sums[:2], trials, block, table)
            continue
        rows, terms, counts = block.entries(table["place"].to_numpy())
        for n, total in enumerate(log_ratio_sums):
            term_weights = table[f"evidence_{n}"].fill_null(0).to_numpy()
            total += block.per_document(rows, counts * term_weights[terms])
    scales = _inverse_norms(squared_norms)
    return [*weight_sums * scales, *log_ratio_sums * scales]


def _add_moments(
    moments: np.ndarray, trials: Sequence[TrialWeighting], block: Block, reply: pa.Table
) -> None:
    """Accumulate the reply's unnormalised TF-IDF weights and their squares per trial and mail."""
    rows, terms, counts = block.entries(reply["place"].to_numpy())
    for trial, weight_sums, squared_norms in zip(trials, *moments):
        tfidf = counts * trial.idf(reply)[terms]
        weight_sums += block.per_document(rows, tfidf)
        squared_norms += block.per_document(rows, tfidf * tfidf)


def _inverse_norms(squared_norms: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.where(squared_norms, squared_norms, 1))


def _equality_mask(column: pa.ChunkedArray, value: Any) -> np.ndarray:
    return pc.equal(column, value).fill_null(False).to_numpy()


def _zeros_to_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.float64(), mask=values == 0)
