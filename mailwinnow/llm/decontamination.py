"""Detect benchmark contamination in training texts.

Each task splits its texts into shards of a few megabytes and builds a word-level FM-index per
shard. The windows (word n-grams) of all benchmark items are matched by backward search, and
overlapping or adjacent matches are merged into spans. The corpus is never shuffled.

The benchmark's size is measured before it is broadcast. If it exceeds the broadcast limit, it is
searched one partition at a time, and each pass merges its matches with those of the previous pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.fm_index import FmIndex
from mailwinnow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slices_by_weight,
)
from mailwinnow.llm.support.batches import (
    to_list_array,
    to_struct_array,
    sanitise_text,
    with_computed_columns,
)
from mailwinnow.llm.support.spans import replace_spans
from mailwinnow.llm.support.words import WordBatch, byte_class, split_words
from mailwinnow.plans.lookup import broadcast_limit
from mailwinnow.plans.scratch import RollingScratch

# Words consist of ASCII letters, digits and any non-ASCII characters.
_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xFF]")
_SPANS_TYPE = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
# Reserved index symbols precede the word symbols; 0 is the end-of-text sentinel.
_BETWEEN_TEXTS, _ABSENT, _FIRST_WORD = 1, 2, 3
# Batch size for searching windows and generating (text, item) pairs.
_STRIDE = 2**18
# Consecutive windows are grouped into a run as long as they all share this many words.
_CORE_WORDS = 5


@dataclass(frozen=True)
class Decontaminator:
    """Searches texts for benchmark items, ignoring punctuation and ASCII case.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter.
    A word in a text is a hit if it falls within a matching window. A text is contaminated if it
    has at least one hit and hits make up at least `hit_percent` percent of its words.

    Null texts have no words, and items without words are ignored. Items that share an id count as
    one. An item with a null id produces hits but is omitted from `item_ids`. Texts are never
    truncated or split across shards.
    """

    benchmark: DataFrame
    item_id: str = "item_id"
    item_text: str = "text"
    window_words: int = 13
    hit_percent: int = 5
    shard_bytes: int = 2**21

    def find(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add contamination columns, replacing any existing columns with the same names.

        - `n_words`, `n_hit` and `contaminated`: the word count, hit count and contamination flag.
        - `item_ids`: the ids of items with a matching window, in ascending order.
        - `spans`: the runs of consecutive hits, each with `first_word`, `n_words`, and `start` and
          `end` offsets in code points.

        No rows are dropped or merged. Empty input produces empty output.
        """
        spark = documents.sparkSession
        ids_type = (
            f"array<{self.benchmark.schema[self.item_id].dataType.simpleString()}>"
        )
        schema = f"n_words long, spans {_SPANS_TYPE}, item_ids {ids_type}"
        result = documents
        prev_cols = [F.array().cast(_SPANS_TYPE), F.array().cast(ids_type)]
        scratch = RollingScratch(spark)
        broadcast_items = None
        for items in self._parts():
            if broadcast_items:
                path = scratch.replace(result.write.parquet)
                broadcast_items.destroy()
                result = spark.read.schema(result.schema).parquet(path)
                prev_cols = [F.col("spans"), F.col("item_ids")]
            broadcast_items = spark.sparkContext.broadcast(items)
            search = partial(_search_shard, broadcast_items, self.window_words)
            result = with_computed_columns(
                result,
                search,
                schema,
                sanitise_text(text),
                *prev_cols,
                batch_bytes=self.shard_bytes,
            )
        n_hit = F.aggregate(
            "spans.n_words", F.lit(0).cast("long"), lambda total, n: total + n
        )
        return result.withColumns(
            {
                "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
                "n_hit": n_hit,
                "contaminated": (n_hit > 0)
                & (100 * n_hit >= self.hit_percent * F.col("n_words")),
            }
        )

    def keep_clean(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Filter out contaminated documents, preserving the input columns."""
        wrapped = documents.select(
            quoted_col(text).alias("text"), F.struct("*").alias("row")
        )
        return self.find(wrapped).where(~F.col("contaminated")).select("row.*")

    def _parts(self) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
        """Yield the item ids, vocabulary, word ids and item lengths of each benchmark partition.

        Each partition is measured before it is collected, and is split in two by hash until it
        fits the broadcast limit or contains a single item.
        """
        items = self.benchmark.select(
            quoted_col(self.item_id).alias("id"),
            sanitise_text(self.item_text).alias("text"),
        ).distinct()
        # In the worst case, a one-letter word and its space become a four-byte word id.
        estimated_bytes = F.sum(2 * F.octet_length("text").cast("long") + 32)
        limit = broadcast_limit(items.sparkSession)
        pending = [(1, 0)]
        while pending:
            modulus, remainder = pending.pop()
            partition = items.where(
                F.pmod(F.xxhash64("id", "text"), F.lit(modulus)) == remainder
            )
            n_items, n_bytes = partition.agg(F.count("*"), estimated_bytes).first()
            if n_items > 1 and n_bytes > limit:
                pending += [
                    (2 * modulus, remainder),
                    (2 * modulus, remainder + modulus),
                ]
            elif n_items or modulus == 1:
                table = partition.toArrow()
                words = _words(table["text"].combine_chunks())
                yield table[
                    "id"
                ].combine_chunks(), words.vocabulary, words.ids, words.lengths


def remove_spans(text: Column | str, spans: Column | str = "spans") -> Column:
    """Remove the spans returned by `find` from the text. Null input returns null."""
    return replace_spans(
        text, F.transform(spans, lambda span: span.withField("replacement", F.lit("")))
    )


def _words(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _search_shard(
    items: Broadcast,
    window_words: int,
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
) -> dict:
    """Search a shard for the items and merge the matches with its existing spans and item ids."""
    ids, item_vocabulary, item_words, item_lengths = items.value
    words = _words(texts)
    index = FmIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _BETWEEN_TEXTS),
        _FIRST_WORD + len(words.vocabulary),
    )
    vocab_indices = pc.index_in(words.vocabulary, item_vocabulary)
    symbol_map = np.full(len(item_vocabulary), _ABSENT, np.int32)
    symbol_map[vocab_indices.drop_null()] = _FIRST_WORD + np.flatnonzero(
        vocab_indices.is_valid()
    )
    item_indices, lengths, first_rows, n_rows = _find_matching_windows(
        index, symbol_map[item_words], item_lengths, window_words
    )

    # Deduplicate the windows so that each distinct phrase is located only once.
    _, unique_indices, window_phrases = np.unique(
        first_rows * (window_words + 1) + lengths,
        return_index=True,
        return_inverse=True,
    )
    phrases = lengths_to_segment_ids(n_rows[unique_indices])
    positions = index.locate(ranges(first_rows[unique_indices], n_rows[unique_indices]))
    rows = (
        np.searchsorted(lengths_to_offsets(words.lengths + 1), positions, "right") - 1
    )

    prev_spans = spans.flatten()
    prev_starts = (
        words.offsets[_list_row_indices(spans)]
        + prev_spans.field("first_word").to_numpy()
    )
    starts = np.concatenate([positions - rows, prev_starts])
    sizes = np.concatenate(
        [lengths[unique_indices][phrases], prev_spans.field("n_words").to_numpy()]
    )

    id_rows, matched_items = _join_on_phrase(
        rows, phrases, item_indices, window_phrases
    )
    id_rows = np.concatenate([id_rows, _list_row_indices(item_ids)])
    all_ids = pa.concat_arrays(
        [ids.take(matched_items), item_ids.flatten().cast(ids.type)]
    )
    ids_by_row = all_ids.take(np.argsort(id_rows, kind="stable"))
    return {
        "n_words": words.lengths,
        "spans": _merge_spans(words, starts, starts + sizes),
        "item_ids": to_list_array(
            ids_by_row, np.bincount(id_rows, minlength=len(texts))
        ),
    }


def _find_matching_windows(
    index: FmIndex, symbols: np.ndarray, item_lengths: np.ndarray, window_words: int
) -> np.ndarray:
    """Return the item index, length, first suffix array row and row count of each matching window.

    As a prefilter, the words shared by a run of consecutive windows (its core) are searched first.
    If the core has no match, which is almost always the case, one search prunes the whole run.
    """
    widths = np.minimum(item_lengths, window_words)
    n_windows = np.where(item_lengths > 0, item_lengths - widths + 1, 0)
    first_ends = lengths_to_offsets(item_lengths)[:-1] + widths
    max_run_length = max(1, window_words - _CORE_WORDS + 1)
    n_runs = -(-n_windows // max_run_length)
    matches = [np.empty((4, 0), np.int64)]
    for batch in slices_by_weight(n_windows, _STRIDE):
        items = batch.start + lengths_to_segment_ids(n_runs[batch])
        run_offsets = max_run_length * ranges(0, n_runs[batch])
        run_lengths = np.minimum(max_run_length, n_windows[items] - run_offsets)
        core_ends = first_ends[items] + run_offsets
        _, n_core_matches = index.search(
            symbols, core_ends, widths[items] - run_lengths + 1
        )
        run_lengths[n_core_matches == 0] = 0
        items = np.repeat(items, run_lengths)
        ends = ranges(core_ends, run_lengths)
        first_rows, n_rows = index.search(symbols, ends, widths[items])
        matches.append(
            np.stack([items, widths[items], first_rows, n_rows])[:, n_rows > 0]
        )
    return np.concatenate(matches, axis=1)


def _join_on_phrase(
    rows: np.ndarray,
    row_phrases: np.ndarray,
    items: np.ndarray,
    item_phrases: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join rows to items on phrase id and return the distinct (row, item) pairs."""
    row_phrases, rows = np.divmod(np.unique(row_phrases << 32 | rows), 2**32)
    item_phrases, items = np.divmod(np.unique(item_phrases << 32 | items), 2**32)
    starts = np.searchsorted(item_phrases, row_phrases, "left")
    n_items = np.searchsorted(item_phrases, row_phrases, "right") - starts
    pairs = np.empty(0, np.int64)
    for batch in slices_by_weight(n_items, _STRIDE):
        matched_items = items[ranges(starts[batch], n_items[batch])]
        pairs = np.union1d(
            pairs, np.repeat(rows[batch], n_items[batch]) << 32 | matched_items
        )
    return np.divmod(pairs, 2**32)


def _merge_spans(words: WordBatch, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Merge a shard's overlapping or adjacent word ranges into a list of spans per text."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    rows = words.texts_of(starts)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    rows = rows[is_new_span]
    start, end = words.code_points(rows, words.starts[starts], words.ends[stops - 1])
    spans = to_struct_array(
        first_word=starts - words.offsets[rows],
        n_words=stops - starts,
        start=start,
        end=end,
    )
    return to_list_array(spans, np.bincount(rows, minlength=len(words.lengths)))


def _list_row_indices(lists: pa.Array) -> np.ndarray:
    return lengths_to_segment_ids(pc.list_value_length(lists).to_numpy())
