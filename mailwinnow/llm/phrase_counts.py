"""Compute exact counts of frequent phrases using HAT-tries that spill to sorted runs.

Each task counts phrases in a size-bounded trie. When the trie is full, its subtrees are spilled as
sorted runs, one per prefix partition, and the runs are then merged by partition. Three techniques
keep resource usage bounded:

- Apriori pruning: a phrase can only be frequent if its subphrases are. Unigrams are counted first,
  then bigrams, then longer n-grams, each pruned with a Bloom filter from the previous pass.
- Skew handling: a subtree that is too large for one partition is split by its next word.
- Multi-stage merging: a spill is split into at most `fan_out` runs. If more partitions are needed,
  runs are merged in stages, each of which sums counts by phrase and partitions its output further.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailwinnow.llm.hat_trie import HatTrie
from mailwinnow.llm.phrase_runs import RUN_COLUMNS, Run, extend_hashes
from mailwinnow.llm.support.batches import text_slices
from mailwinnow.llm.support.bloom import BloomFilter
from mailwinnow.llm.support.numbering import IdEncoder
from mailwinnow.llm.support.words import (
    WordBatch,
    byte_class,
    hash_strings,
    in_byte_class,
    split_words,
)
from mailwinnow.plans.scratch import materialize_with_totals

_PHRASE_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTE = byte_class(rb"[^.,;:!?\x0A-\x0D\x20\x09]")

_RUNS_SCHEMA = "partition long, lane long, " + ", ".join(
    f"{name} binary" for name in RUN_COLUMNS
)
_PHRASES_SCHEMA = "group string, phrase string, n_words int, count long, key long"

# A prefix is a heavy hitter if its count exceeds this fraction of an average partition's total.
_HEAVY_HITTER_FRACTION = 0.25


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to `max_words` words with `min_count` or more per group.

    ASCII letters are lowercased. Line breaks and `.,;:!?` delimit segments, spaces and tabs delimit
    words, and phrases never span segments. Overlapping occurrences are counted separately.

    The remaining settings only affect performance. A task spills its trie at `trie_bytes`, and each
    merge handles the output of `merge_bytes` of text for a single phrase length.
    """

    min_count: int = 100
    max_words: int = 5
    burst_size: int = 16_384
    batch_bytes: int = 2 * 2**20
    trie_bytes: int = 64 * 2**20
    merge_bytes: int = 16 * 2**20
    fan_out: int = 256

    def __post_init__(self):
        if (
            min(self.min_count, self.max_words, self.merge_bytes) < 1
            or self.fan_out < 2
        ):
            raise ValueError(f"invalid settings: {self}")


def count_phrases(
    texts: DataFrame, settings: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return the materialized `group`, `phrase`, `n_words` and `count` of each frequent phrase.

    `texts` must have non-null `group` and `text` columns and is scanned four times. The row for the
    empty phrase holds its group's total word count.
    """
    sc = texts.sparkSession.sparkContext
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = [range(1, 2), range(2, 3), range(3, settings.max_words + 1)][
        : settings.max_words
    ]
    pass_results, n_words = [], 0
    for lengths in passes:
        n_merges = math.ceil(n_bytes * len(lengths) / settings.merge_bytes)
        fan_outs = _stage_fan_outs(
            max(n_merges, sc.defaultParallelism), settings.fan_out
        )
        bloom_filter = _build_bloom_filter(
            pass_results,
            heavy_count=_HEAVY_HITTER_FRACTION * n_words / math.prod(fan_outs),
        )
        counts_df, totals = materialize_with_totals(
            _CountingPass(
                settings, lengths, fan_outs, sc.broadcast(bloom_filter.cells)
            ).run(texts),
            n_words=F.sum(F.when(F.col("n_words") == 0, F.col("count"))),
        )
        pass_results.append(counts_df)
        n_words += totals["n_words"] or 0
    return reduce(DataFrame.union, pass_results).drop("key")


def _stage_fan_outs(n_merges: int, fan_out: int) -> list[int]:
    """Return the number of partitions each stage splits a run into."""
    if n_merges <= fan_out:
        return [n_merges]
    return [fan_out, *_stage_fan_outs(math.ceil(n_merges / fan_out), fan_out)]


def _build_bloom_filter(
    pass_results: list[DataFrame], heavy_count: float
) -> BloomFilter:
    """Build a filter of the last pass's phrase hashes and all heavy hitters' inverted hashes."""
    if not pass_results:
        return BloomFilter(np.zeros(1, np.int64))
    heavy_hitters = reduce(DataFrame.union, pass_results).where(
        F.col("count") > heavy_count
    )
    return BloomFilter.of(
        pass_results[-1].select("key").union(heavy_hitters.select(F.bitwise_not("key")))
    )


@dataclass(frozen=True)
class _CountingPass:
    """A single pass over the texts that counts phrases of the given lengths.

    Runs are merged by `partition` and `lane`, where a lane identifies a subset of the input. Each
    stage produces more partitions and fewer lanes, until a single lane remains.
    """

    settings: PhraseCountConfig
    lengths: range
    fans: list[int]
    filter_cells: Broadcast

    def run(self, texts: DataFrame) -> DataFrame:
        runs = texts.mapInArrow(self._count, _RUNS_SCHEMA)
        for stage in range(1, len(self.fans)):
            runs = self._refine(runs, stage)
        return runs.groupBy("partition").applyInArrow(
            lambda table: self._finish(table), _PHRASES_SCHEMA
        )

    @property
    def _shorter(self) -> BloomFilter:
        return BloomFilter(self.filter_cells.value)

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settings = self.settings
        lane = TaskContext.get().partitionId()
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], settings.batch_bytes)
        )
        is_full = True
        while is_full:
            trie = HatTrie(1 + self.lengths[-1], settings.burst_size)
            vocabulary = IdEncoder(pa.array([b""]))
            is_full = False
            for chunk in chunks:
                trie.add(*self._occurrences(chunk, vocabulary))
                if (
                    is_full := trie.nbytes + vocabulary.values.nbytes
                    > settings.trie_bytes
                ):
                    break
            yield from self._deal(Run.of(vocabulary.values, *trie.items()), 0, lane)

    def _refine(self, runs: DataFrame, stage: int) -> DataFrame:
        def merge_and_repartition(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                self._deal(_merge_runs(table), stage, table["lane"][0].as_py())
            )

        return runs.groupBy("partition", "lane").applyInArrow(
            merge_and_repartition, _RUNS_SCHEMA
        )

    def _finish(self, runs: pa.Table) -> pa.Table:
        run = _merge_runs(runs)
        return run.select(
            np.flatnonzero(run.counts >= self.settings.min_count)
        ).spelled_out()

    def _occurrences(
        self, batch: pa.RecordBatch, vocabulary: IdEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's candidate phrases (group id, then word ids) and their counts."""
        words = split_words(pc.ascii_lower(batch["text"]), _WORD_BYTE)
        token_arrays = [
            pa.array([b""]),
            batch["group"].cast(pa.binary()),
            words.vocabulary,
        ]
        group_ids = 1 + np.arange(len(batch), dtype=np.int32)
        word_ids = 1 + len(batch) + words.ids
        word_group_ids = np.repeat(group_ids, words.lengths)
        blocks = []
        for length, starts in zip(self.lengths, self._starts(words, batch["group"])):
            phrase_ids = [
                word_group_ids.take(starts),
                *(word_ids.take(starts + n) for n in range(length)),
            ]
            blocks.append(np.pad(phrase_ids, ((0, self.lengths[-1] - length), (0, 0))))
        counts = [np.ones(sum(block.shape[1] for block in blocks), np.int64)]
        if 1 in self.lengths:
            blocks.append(
                np.pad([group_ids[words.lengths > 0]], ((0, self.lengths[-1]), (0, 0)))
            )
            counts.append(words.lengths[words.lengths > 0])
        phrases = np.hstack(blocks)
        id_map = np.bincount(phrases.ravel()).astype(np.int32)
        used_ids = np.flatnonzero(id_map)
        id_map[used_ids] = vocabulary.number(
            pa.concat_arrays(token_arrays).take(used_ids)
        )
        return id_map[phrases], np.concatenate(counts)

    def _starts(self, words: WordBatch, groups: pa.Array) -> Iterator[np.ndarray]:
        """Yield, per length, the start indices of single-segment phrases with no rare subphrase."""
        continues_segment = np.ones(len(words.ids) + 1, bool)
        continues_segment[
            words.starts.searchsorted(
                np.flatnonzero(in_byte_class(words.data, _PHRASE_DELIMITERS))
            )
        ] = False
        is_candidate = np.ones(len(words.ids), bool)
        for length in range(1, self.lengths.stop):
            if length > 1:
                is_candidate = (
                    is_candidate[:-1]
                    & is_candidate[1:]
                    & continues_segment[1 : len(is_candidate)]
                )
            if length == self.lengths.start - 1:
                is_candidate &= self._shorter.may_hold(
                    _phrase_hashes(words, groups, length)
                )
            if length in self.lengths:
                yield np.flatnonzero(is_candidate)

    def _deal(self, run: Run, stage: int, lane: int) -> Iterator[pa.RecordBatch]:
        """Hash-partition a run by each phrase's shortest prefix that is not a heavy hitter."""
        partition_keys = np.zeros(len(run.counts), np.uint64)
        is_heavy = True
        for length, hashes in enumerate(run.prefix_hashes(), 1):
            partition_keys = np.where(is_heavy, hashes, partition_keys)
            if length < self.lengths.start:
                is_heavy = is_heavy & self._shorter.may_hold(~hashes)
        n_partitions = math.prod(self.fans[: stage + 1])
        n_lanes = math.prod(self.fans[stage + 1 :])
        subruns = run.split(partition_keys % np.uint64(n_partitions))
        if rows := [
            (partition, lane % n_lanes, *subrun.pack()) for partition, subrun in subruns
        ]:
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["partition", "lane", *RUN_COLUMNS]
            )


def _phrase_hashes(words: WordBatch, groups: pa.Array, length: int) -> np.ndarray:
    """Hash every n-gram of the given length, consistently with `Run.prefix_hashes`."""
    word_hashes = hash_strings(words.vocabulary).take(words.ids)
    hashes = np.repeat(hash_strings(groups), words.lengths)
    for next_hashes in (word_hashes[offset:] for offset in range(length)):
        hashes = extend_hashes(hashes[: len(next_hashes)], next_hashes)
    return hashes


def _merge_runs(runs: pa.Table) -> Run:
    return Run.merge(
        [Run.unpack(**row) for row in runs.select(RUN_COLUMNS).to_pylist()]
    )
