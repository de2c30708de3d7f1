"""Aggregate TF-IDF weights for Naive Bayes over a corpus partitioned into `TermBlocks`."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.models.documents import passthrough_columns
from mailwinnow.models.term_blocks import (
    SHARD_ROWS,
    Block,
    TermBlocks,
    serialize_message,
    deserialize_messages,
)
from mailwinnow.models.tfidf import Tfidf, inverse_document_frequency
from mailwinnow.plans.lookup import LookupTable
from mailwinnow.plans.scratch import materialize_large_rows

# Sentinel block id that marks a shard's vocabulary. It sorts before all other messages.
_VOCABULARY = -1

_LABEL_SUMS_SCHEMA = (
    "term string, df long, label_indices array<long>, weight_sums array<double>"
)


@dataclass(frozen=True)
class CountedBlocks:
    """Term blocks with the corpus-wide document frequencies of their terms.

    `replies` gives each block the `place`, `number`, `n_words` and frequencies of its terms.
    `shards` has one message per shard with the statistics of each `term`, ordered by `number`.
    """

    blocks: TermBlocks
    names: Sequence[str]
    replies: DataFrame
    shards: DataFrame

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        columns: Sequence[str],
        bag: Column,
        flags: Mapping[str, Column],
        min_df: int = 1,
        width: float = 1,
    ) -> "CountedBlocks":
        """Compute document frequencies per flag, keeping terms that reach `min_df` for any flag."""
        flag_columns = [
            F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()
        ]
        blocks = TermBlocks.store(
            documents, [*columns, *flag_columns], bag, list(flags), width=width
        )
        count_frequencies = partial(_count, list(flags), min_df)
        messages = materialize_large_rows(
            blocks.at_shards(blocks.requests(), count_frequencies)
        )
        is_reply = F.col("block") != _VOCABULARY
        return cls(
            blocks, list(flags), messages.where(is_reply), messages.where(~is_reply)
        )

    def vocabulary(self) -> DataFrame:
        """Return one row per term with `n_words` and its document frequencies."""
        columns = ["n_words", *self.names]

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for *_, table in deserialize_messages(batches):
                yield from table.select(columns).to_batches(2**16)

        return self.shards.mapInArrow(
            deserialize_batches, ", ".join(f"`{name}` long" for name in columns)
        )


def compute_idf(doc_freq: np.ndarray, n_documents: int) -> np.ndarray:
    """Compute `inverse_document_frequency` for a NumPy array."""
    return np.log((1 + n_documents) / (1 + doc_freq)) + 1


def sum_weights_by_label(
    vectoriser: Tfidf, documents: DataFrame, n_documents: int
) -> DataFrame:
    """Build the vocabulary of tokenised documents and sum each term's weights by `label_index`.

    Each row has `term`, `df`, `idf`, the `label_indices` the term occurs in and their `weight_sums`.
    """
    bag = vectoriser.bag(documents)
    flags = {"df": F.lit(True)}
    counted = CountedBlocks.store(
        documents, ["label_index"], bag, flags, vectoriser.min_df
    )
    partial_sums = counted.blocks.at_blocks(
        counted.replies, partial(_sum_in_block, n_documents)
    )
    merge_sums = partial(_sum_in_shard, n_documents)
    terms = counted.blocks.at_shards(
        counted.shards.union(partial_sums), merge_sums, _LABEL_SUMS_SCHEMA
    )
    term_type = documents.select(bag["term"]).schema[0].dataType.elementType
    idf = inverse_document_frequency(F.col("df"), n_documents)
    return terms.withColumns({"term": F.col("term").cast(term_type), "idf": idf})


def sum_weights_by_document(
    vectoriser: Tfidf, table: LookupTable, documents: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum the given lookup columns over each document's terms, weighted by term count times `idf`.

    `_squares` is the sum of the squared weights, or null if the document has no in-vocabulary terms.
    """
    documents = vectoriser.tokenised(documents)
    keys = passthrough_columns(documents)
    bag = vectoriser.bag(documents)
    blocks = TermBlocks.store(
        documents, keys or [F.lit(0)], bag, n_table_rows=table.n_rows
    )
    sums_schema = ", ".join(f"`{name}` double" for name in (*columns, "_squares"))
    return blocks.with_columns(
        blocks.fetch(table.rows), partial(_sum_by_document, columns), sums_schema
    )


def _count(
    flag_names: Sequence[str], min_df: int, shard: int, messages: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    requests = dict(messages)
    all_requests = pa.concat_tables(requests.values())
    terms = all_requests["term"].combine_chunks().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    doc_freqs = {
        name: np.bincount(term_indices, all_requests[name].to_numpy()).astype(np.int64)
        for name in flag_names
    }
    meets_min_df = np.any(
        [doc_freq >= min_df for doc_freq in doc_freqs.values()], axis=0
    )
    n_words = pc.count_substring(terms.dictionary, " ").to_numpy().astype(np.int64) + 1
    term_stats = pa.table({"n_words": n_words, **doc_freqs})
    yield serialize_message(
        _VOCABULARY,
        shard,
        term_stats.append_column("term", terms.dictionary).filter(meets_min_df),
    )
    term_stats = term_stats.append_column(
        "number", pa.array(np.cumsum(meets_min_df) - 1, pa.int32())
    )
    for block, request in requests.items():
        request_indices, term_indices = np.split(term_indices, [len(request)])
        reply = term_stats.take(request_indices).append_column(
            "place", request["place"]
        )
        yield serialize_message(
            block, shard, reply.filter(meets_min_df[request_indices])
        )


def _sum_in_block(
    n_documents: int, block: Block, messages: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    """Sum counts by term and label, dividing each by the L2 norm of its document's TF-IDF vector."""
    replies = dict(messages)
    squared_norms = np.zeros(len(block.documents))
    for reply in replies.values():
        rows, terms, counts = block.entries(reply["place"].to_numpy())
        tfidf = counts * compute_idf(reply["df"].to_numpy(), n_documents)[terms]
        squared_norms += block.per_document(rows, tfidf * tfidf)
    norms = np.sqrt(squared_norms)
    labels = block.documents["label_index"].to_numpy()
    for shard, reply in replies.items():
        rows, terms, counts = block.entries(reply["place"].to_numpy())
        term_ids = reply["number"].to_numpy()[terms]
        normalised_counts = {
            "number": term_ids,
            "label": labels[rows],
            "share": counts / norms[rows],
        }
        yield serialize_message(
            block.number, shard, _sum_normalised_counts([pa.table(normalised_counts)])
        )


def _sum_in_shard(
    n_documents: int, _: int, messages: Iterator[tuple]
) -> list[pa.RecordBatch]:
    (_, terms), tables = next(messages), []
    for _, table in messages:
        tables.append(table)
        if sum(map(len, tables)) > max(2 * len(tables[0]), SHARD_ROWS):
            tables = [_sum_normalised_counts(tables)]
    totals = _sum_normalised_counts(tables).sort_by(
        [("number", "ascending"), ("label", "ascending")]
    )
    term_ids, labels, normalised_counts = (
        totals[name].to_numpy() for name in ("number", "label", "share")
    )
    weight_sums = (
        normalised_counts * compute_idf(terms["df"].to_numpy(), n_documents)[term_ids]
    )
    offsets = term_ids.searchsorted(np.arange(len(terms) + 1)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (labels, weight_sums)
    )
    columns = ["term", "df", "label_indices", "weight_sums"]
    return pa.table([terms["term"], terms["df"], *list_arrays], columns).to_batches(
        2**16
    )


def _sum_normalised_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(["number", "label"], use_threads=False)
    return groups.aggregate([("share", "sum")]).rename_columns({"share_sum": "share"})


def _sum_by_document(
    columns: Sequence[str], block: Block, tables: Iterator[pa.Table]
) -> list:
    *sums, squared_norms = np.zeros((len(columns) + 1, len(block.documents)))
    for table in tables:
        rows, terms, counts = block.entries(table["place"].to_numpy())
        tfidf = counts * table["idf"].to_numpy()[terms]
        squared_norms += block.per_document(rows, tfidf * tfidf)
        for total, name in zip(sums, columns):
            total += block.per_document(
                rows, tfidf * table[name].fill_null(0).to_numpy()[terms]
            )
    return [*sums, pa.array(squared_norms, mask=squared_norms == 0)]
