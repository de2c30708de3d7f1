"""An exact self-join of texts on the Jaccard similarity of their word shingles.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008):

1. Shingles are sorted by corpus frequency, rarest first. Similar sets must share a prefix shingle,
   so a text whose prefix shingles occur nowhere else is pruned immediately.
2. Identical sets are deduplicated into one node. Each node is assigned to the cell of its most
   frequent prefix shingle, which co-locates near-duplicates. A join on prefix shingles finds the
   other cells it must be replicated to.
3. Within each tile of a cell, the probe and build sides are joined on prefix shingles. Pairs that
   pass the length, positional and suffix filters are verified, each in exactly one tile.

Pairs are materialised as Spark rows only by `similar_pairs`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.jaccard_filters import (
    OrderedSets,
    prefix_lengths,
    find_verified_pairs,
)
from mailwinnow.llm.support.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
    segment_sums,
    stable_argsort,
)
from mailwinnow.llm.support.batches import (
    to_binary_array,
    to_bytes_and_lengths,
    to_list_array,
    sanitise_text,
)
from mailwinnow.llm.support.components import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    assign_component_ids,
    summarise_links,
)
from mailwinnow.llm.support.corpus_counts import BLOCK_BYTES, Block, BlockedCorpus
from mailwinnow.llm.support.rows import apply_decisions, row_digest
from mailwinnow.llm.support.tiles import compare_in_tiles, select_tile_pairs
from mailwinnow.plans.scratch import materialize, materialize_job

_SETS_SCHEMA = (
    "node long, n_shingles long, high long, low long, prefix array<long>, shared binary"
)
# Minimum weight of a set, in shingles. This bounds a tile's pair count as well as its byte size.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. A text that is null or has no words has no
    shingles and is never linked. Texts are never truncated, and other columns are ignored.
    `block_bytes` and `chunk_shingles` control task size and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    chunk_shingles: int = 2**17

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    def groups(
        self, documents: DataFrame, *, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, `n_shingles`, `component_id` and `n_links` of each row.

        `n_links` counts the other rows linked directly, and `component_id` is the smallest id in
        the row's connected component, including its own. Rows with null or duplicate ids are
        processed normally; `component_id` is null only if every id in the component is null.
        Empty input returns no rows.
        """
        job = partial(self._groups, documents, quoted_col(id), text)
        groups = materialize_job(documents.sparkSession, job)
        return groups.select(
            F.col("id").alias(id), "n_shingles", "component_id", "n_links"
        )

    def keep_one_per_group(
        self, documents: DataFrame, *, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest id in each component.

        Null ids sort last, ties are broken by row hash, and identical rows are kept only once.
        """
        sort_key = F.struct(
            quoted_col(id).isNull().alias("last"),
            quoted_col(id).alias("id"),
            row_digest(documents),
        )

        def job() -> DataFrame:
            groups = self._groups(documents, sort_key, text)
            return groups.select("component_id.digest").distinct()

        return apply_decisions(documents, materialize_job(documents.sparkSession, job))

    def similar_pairs(
        self, documents: DataFrame, *, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each similar pair of distinct sets once, as `id_a`, `id_b` and `similarity`.

        Texts with identical shingle sets are represented by their smallest id.
        """

        def job() -> DataFrame:
            sets = self._sets(documents, quoted_col(id), text)
            exact_groups = group_exact_duplicates(sets)
            pairs = self._compare(
                sets, exact_groups, _list_pairs, "a long, b long, similarity double"
            )
            for side in "ab":
                pairs = pairs.join(
                    exact_groups.selectExpr(f"node as {side}", f"id as id_{side}"), side
                )
            ids = F.array_sort(F.array("id_a", "id_b"))
            return pairs.select(
                ids[0].alias("id_a"), ids[1].alias("id_b"), "similarity"
            )

        return materialize_job(documents.sparkSession, job)

    @property
    def _fraction(self) -> Fraction:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def _groups(self, documents: DataFrame, id: Column, text: str) -> DataFrame:
        sets = self._sets(documents, id, text)
        exact_groups = group_exact_duplicates(sets)
        summaries = self._compare(
            sets, exact_groups, _summarise_tile, LINK_SUMMARY_SCHEMA
        )
        return assign_component_ids(
            sets.select("id", "n_shingles", "digest"), exact_groups, summaries
        )

    def _sets(self, documents: DataFrame, id: Column, text: str) -> DataFrame:
        """Materialise one row per text. Only join candidates get a digest and shingles."""
        corpus = BlockedCorpus.store(
            documents, id, sanitise_text(text), F.lit(True), self.block_bytes
        )
        frequencies = corpus.count(partial(_count_shingles, self.shingle_words))
        build_sets = partial(_build_ordered_sets, self.shingle_words, self._fraction)
        digest = F.when(F.size("prefix") > 0, F.struct("high", "low"))
        sets = corpus.map_blocks(build_sets, _SETS_SCHEMA, frequencies)
        return materialize(sets.withColumn("digest", digest).drop("high", "low"))

    def _compare(
        self,
        sets: DataFrame,
        exact_groups: DataFrame,
        build_output: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply `build_output` to each tile with the endpoints and similarities of its links."""
        threshold = self._fraction

        def compare_tile(tile: pa.Table) -> pa.Table:
            data, n_bytes = to_bytes_and_lengths(tile["shared"])
            ordered = OrderedSets(
                data.view("<i8"), n_bytes // 8, tile["n_shingles"].to_numpy()
            )
            return build_output(
                tile, *find_verified_pairs(ordered, *select_tile_pairs(tile), threshold)
            )

        nodes = sets.where(F.col("digest").isNotNull()).join(
            exact_groups.select("node", "n_copies"), "node"
        )
        payloads = nodes.select("node", "n_copies", "n_shingles", "shared")
        return compare_in_tiles(
            _assign_cells(nodes), payloads, self.chunk_shingles, compare_tile, schema
        )


def _summarise_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    return summarise_links(tile, left, right)


def _list_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    return pa.table({"a": nodes[left], "b": nodes[right], "similarity": similarity})


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Assign each node to its primary cell and higher-frequency cells sharing a prefix shingle."""
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    postings = nodes.select("node", weight, F.explode("prefix").alias("shingle"))
    shared_shingles = materialize(
        postings.groupBy("shingle").count().where(F.col("count") > 1)
    )
    primary_cells = materialize(
        postings.join(shared_shingles, "shingle")
        .groupBy("node", "weight")
        .agg(
            F.max(F.struct("count", "shingle")).alias("home"),
            F.collect_list("shingle").alias("prefix"),
        )
    )
    postings = primary_cells.select(
        "node", "weight", "home", F.explode("prefix").alias("shingle")
    )
    cell_index = materialize(
        postings.select("shingle", F.col("home").alias("place")).distinct()
    )
    return materialize(
        postings.join(cell_index, "shingle")
        .where(F.col("place") >= F.col("home"))
        .select(
            F.col("place.shingle").alias("cell"),
            "node",
            "weight",
            (F.col("place") == F.col("home")).alias("resident"),
        )
        .distinct()
    )


def _hash_shingles(shingle_words: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct (shingle hash, text index) pairs, sorted by hash."""
    positions = block.places()
    text_ids = lengths_to_segment_ids(block.lengths)
    n_words = block.lengths - 1
    shingle_length = np.minimum(n_words, shingle_words).take(text_ids)
    is_shingle_end = (positions >= shingle_length - 1) & (block.tokens != Block.END)
    keys = np.zeros(len(text_ids), np.uint64)
    for length, ngram_keys in zip(range(1, shingle_words + 1), block.ngram_keys()):
        np.copyto(keys, ngram_keys, where=shingle_length == length)
    keys = keys.compress(is_shingle_end)
    text_ids = text_ids.compress(is_shingle_end)
    order = stable_argsort(keys)
    keys = keys.take(order)
    text_ids = text_ids.take(order)
    distinct_mask = run_start_mask(keys) | run_start_mask(text_ids)
    return keys.compress(distinct_mask), text_ids.compress(distinct_mask)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), np.diff(run_starts, append=len(keys))


def _count_shingles(shingle_words: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    return _runs(_hash_shingles(shingle_words, block)[0])


def _build_ordered_sets(
    shingle_words: int, threshold: Fraction, block: Block, frequencies: np.ndarray
) -> dict:
    """Build a block's shingle sets in rarest-first order, omitting shingles unique to one text."""
    keys, text_ids = _hash_shingles(shingle_words, block)
    frequencies = np.repeat(frequencies, _runs(keys)[1])
    n_texts = len(block.lengths)
    sizes = np.bincount(text_ids, minlength=n_texts)
    n_shared = np.bincount(text_ids.compress(frequencies > 1), minlength=n_texts)
    n_prefix = prefix_lengths(sizes, n_shared, threshold)
    n_shared[n_prefix == 0] = 0

    shared_indices = np.flatnonzero((frequencies > 1) & (n_prefix > 0).take(text_ids))
    # Store the log-scaled frequency in the top byte, so numeric order puts rare shingles first.
    log_frequency = np.minimum(3 * np.log2(frequencies[shared_indices]), 127).astype(
        np.int64
    )
    shingles = log_frequency << 56 | (keys[shared_indices] >> np.uint64(8)).view(
        np.int64
    )
    order = stable_argsort(text_ids[shared_indices] << 7 | log_frequency)
    shingles = shingles[order]
    offsets = lengths_to_offsets(n_shared)

    # A set with a unique shingle has no exact duplicate, so salt its digest with the row number.
    salt = np.where(sizes > n_shared, block.rows + 1, 0).astype(np.uint64)
    high = segment_sums(splitmix64(shingles), offsets, np.uint64) + salt
    low = segment_sums(splitmix64(~shingles), offsets, np.uint64)
    return {
        "node": block.rows,
        "n_shingles": sizes,
        "high": high.view(np.int64),
        "low": low.view(np.int64),
        "prefix": to_list_array(shingles[ranges(offsets[:-1], n_prefix)], n_prefix),
        "shared": to_binary_array(shingles.astype("<i8").view(np.uint8), 8 * n_shared),
    }
