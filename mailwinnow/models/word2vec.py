"""Distributed Word2Vec, with vectors trained, stored and queried as a DataFrame.

MLlib's Word2Vec keeps the whole model in one process and cannot resume training. Here the
sentences are partitioned into shards of bounded size. In each round, a tree of joins sends every
shard the vectors it needs, the shard trains them, and a tree aggregation merges the updates.
No task holds more than one shard and nothing is collected, so the vocabulary size is unbounded.
Most words are rare enough to be shard-local. They are initialized in their shard and bypass both
trees.

Averaging the updates would waste all but one shard's work on a rare word, and summing them would
overshoot on a frequent one. Instead, each update carries its progress: the fraction of the
distance to the word's converged vector that its occurrences can cover. The summed update is
rescaled to the progress expected from all occurrences, so learning does not weaken as the number
of shards grows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, permutations
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailwinnow.functions.columns import require_columns, count_array_items
from mailwinnow.models.cbow import Cbow
from mailwinnow.plans.fan_out import FanOut
from mailwinnow.plans.lookup import LookupTable, ModelTable
from mailwinnow.plans.ranking import number_rows
from mailwinnow.plans.scratch import (
    RollingScratch,
    materialize,
    materialize_with_totals,
    scratch_path,
    materialization_scope,
)

# The shard count defaults to `SMALL_CORPUS_SHARDS`, adjusted to keep shards within these bounds.
MIN_SHARD_TOKENS = 25_000
MAX_SHARD_TOKENS = 2_000_000
SMALL_CORPUS_SHARDS = 8

# The cumulative learning rate over a word's occurrences at which its progress reaches 63%.
_SATURATION = 3.0

# Vectors are summed in chunks, because Spark skips code generation for very wide aggregates.
_SUMS_PER_ROW = 20

# During training, `state` packs a word's vector and its target vector as float32 bytes.
_STATE_SCHEMA = "word string, n_occurrences bigint, state binary"
# `move` is a state delta, and `covered` is the total progress of the updates summed into it.
_UPDATE_SCHEMA = "word string, shard int, covered double, move binary"
# For a shard-local word (`is_own`), `move` holds the next state instead of a delta.
_SHARD_RESULT_SCHEMA = f"{_UPDATE_SCHEMA}, n_occurrences bigint, is_own boolean"
_TRAINED_SCHEMA = (
    "word string, n_occurrences bigint, vector array<float>, target array<float>"
)

# States do not benefit from dictionary encoding or compression.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one `vector` per unique `word`.

    A trained model also has `n_occurrences` and the `target` vectors used to resume training.
    """

    rows: DataFrame
    dimension: int

    @classmethod
    def from_table(cls, df: DataFrame) -> "WordVectors":
        """Create a model from a DataFrame of pretrained vectors."""
        require_columns(df, "word", "vector")
        first_row = df.select(F.size("vector")).first()
        return cls(df, first_row[0] if first_row else Word2Vec.dimension)

    def lookup(self, words: DataFrame) -> DataFrame:
        """Add `found` and `vector` columns. The vector is null for an out-of-vocabulary `word`."""
        return (
            self._table_for(words)
            .attach(words, "left")
            .select(
                *words.columns, F.col("vector").isNotNull().alias("found"), "vector"
            )
        )

    def mean_vectors(self, sentences: DataFrame) -> DataFrame:
        """Replace `tokens` with `n_words`, `n_known` and the mean `vector` of the known words.

        The other columns must uniquely identify each row. The vector is null if no word is known.
        """
        keys = [name for name in sentences.columns if name != "tokens"]
        counts = sentences.select(
            *keys, F.inline_outer(count_array_items(F.col("tokens"), "word"))
        )
        chunk_starts = F.lit(list(range(0, self.dimension, _SUMS_PER_ROW)))
        sums_sql = ", ".join(
            f"sum(double(get(vector, start + {offset})) * n_occurrences)"
            for offset in range(_SUMS_PER_ROW)
        )
        n_known = F.sum(F.when(F.col("vector").isNotNull(), F.col("n_occurrences")))
        vector_sum = F.flatten(
            F.sort_array(F.collect_list(F.struct("start", "sums")))["sums"]
        )
        mean = F.transform(
            F.slice("vector", 1, self.dimension), lambda x: x / F.col("n_known")
        )
        return (
            self._table.attach(counts, "left")
            .withColumn("start", F.explode(chunk_starts))
            .groupBy(*keys, "start")
            .agg(
                F.zeroifnull(F.sum("n_occurrences")).alias("n_words"),
                F.zeroifnull(n_known).alias("n_known"),
                F.expr(f"array({sums_sql})").alias("sums"),
            )
            .groupBy(*keys, "n_words", "n_known")
            .agg(vector_sum.alias("vector"))
            .withColumn("vector", F.when(F.col("n_known") > 0, mean))
        )

    def write_tables(self, path: str) -> dict[str, Any]:
        """Write the vector table under `path` and return the remaining metadata as a dict."""
        self.rows.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/vectors"
        )
        return {"dimension": self.dimension}

    @classmethod
    def read_tables(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "WordVectors":
        """Load a model from the table and metadata produced by `write_tables`."""
        return cls(spark.read.parquet(f"{path}/vectors"), metadata["dimension"])

    def _table_for(self, words: DataFrame) -> LookupTable:
        """Return the lookup table, filtering a large one to `words` if they can be broadcast."""
        if self._table.fits_broadcast():
            return self._table
        query_words = ModelTable.store(words.select("word").distinct(), "word")
        if not query_words.fits_broadcast():
            return self._table
        matched = self._table.rows.join(
            F.broadcast(query_words.rows), "word", "left_semi"
        )
        return ModelTable.store(matched, "word")

    @cached_property
    def _table(self) -> LookupTable:
        return LookupTable.measure(self.rows.select("word", "vector"), "word")


@dataclass(frozen=True)
class Word2Vec:
    """Settings for CBOW training with negative sampling.

    `thinning` is the usual word2vec subsampling threshold: words above this fraction of all tokens
    are randomly downsampled in each epoch so they do not dominate training. `merge_fan_in` limits
    both the fan-out of the distribution tree and the fan-in of the merge tree. The vectors depend
    only on the sentences and these settings, not on row order, partitioning or core count.
    """

    dimension: int = 100
    window: int = 5
    min_count: int = 1
    epochs: int = 5
    epochs_per_merge: int = 2
    negatives: int = 5
    learning_rate: float = 0.05
    thinning: float = 1e-3
    seed: int = 42
    n_shards: int | None = None
    merge_fan_in: int = 1024

    def fit(
        self, sentences: DataFrame, start: WordVectors | None = None
    ) -> WordVectors:
        """Learn a vector for each word in `tokens`. Long sentences are never split or truncated.

        Pass `start` to resume training from an existing model. Its words are initialized to their
        stored vectors, and new words to the mean stored vector of their context words. Words
        absent from the corpus are left unchanged.
        """
        if start and start.dimension != self.dimension:
            raise ValueError(
                f"cannot resume {start.dimension} dimensions with {self.dimension}"
            )
        spark = sentences.sparkSession
        path = scratch_path(spark, "vectors")
        with materialization_scope(spark):
            states = self._train(sentences, start, path)
        vectors = states.mapInArrow(_unpack_states, _TRAINED_SCHEMA)
        if start:
            vectors = _merge_previous_vocabulary(vectors, start)
        return WordVectors(vectors, self.dimension)

    def _train(
        self, sentences: DataFrame, start: WordVectors | None, path: str
    ) -> DataFrame:
        """Train and return the final states, written under `path`. The corpus is sharded once."""
        spark = sentences.sparkSession
        materialized, totals = materialize_with_totals(
            sentences.select("tokens", F.monotonically_increasing_id().alias("copy")),
            n_tokens=F.zeroifnull(F.sum(F.array_size("tokens"))),
        )
        n_shards = self.n_shards or _shard_count(totals["n_tokens"])
        n_tasks = min(n_shards, 8 * spark.sparkContext.defaultParallelism)
        corpus = (
            number_rows(materialized, [F.xxhash64("tokens"), "copy"], "sentence")
            .select(
                "tokens",
                "sentence",
                F.pmod("sentence", n_shards).cast("int").alias("shard"),
            )
            .repartitionById(n_tasks, "shard")
            .persist(StorageLevel.DISK_ONLY)
        )
        result_scratch = RollingScratch(spark)
        model_scratch = RollingScratch(spark)

        def checkpoint(
            df: DataFrame, scratch: RollingScratch, output_path: str | None = None
        ) -> DataFrame:
            write = df.write.options(**_UNCOMPRESSED_WRITE_OPTIONS).parquet
            if output_path:
                write(output_path)
            return spark.read.schema(df.schema).parquet(
                output_path or scratch.replace(write)
            )

        def run_shards(
            states: DataFrame, move: Callable, progress_fn: Callable
        ) -> DataFrame:
            sharded = states.repartitionById(n_tasks, "shard").withColumn(
                "seed", self._word_seed()
            )
            cogrouped = corpus.groupBy("shard").cogroup(sharded.groupBy("shard"))
            return cogrouped.applyInArrow(
                partial(_process_shard, move, progress_fn, self.dimension),
                _SHARD_RESULT_SCHEMA,
            )

        try:
            words = corpus.select("shard", F.explode("tokens").alias("word"))
            shard_words = materialize(words.groupBy("shard", "word").count())
            vocabulary = materialize(self._vocabulary(shard_words, start, n_tasks))
            local_words, shared_words = vocabulary.where("is_own"), vocabulary.where(
                "NOT is_own"
            ).drop("shard")
            requests = materialize(shard_words.drop("count").join(shared_words, "word"))
            fan_out = FanOut.plan(
                requests, "word", n_shards, self.merge_fan_in, n_tasks
            )
            # Randomly initialized states are read only by the first merge, so skip the checkpoint.
            model = self._first_state(shared_words, start)
            if start:
                model = checkpoint(model, model_scratch)
            steps = (
                [(partial(_init_new_words, self.window), np.ones_like)] if start else []
            )
            runs = self._runs(totals["n_tokens"])
            steps += [(partial(_train_shard, run), run.covered_by_all) for run in runs]
            if not steps:
                return checkpoint(
                    self._first_state(vocabulary, start), model_scratch, path
                )
            for step_number, (move, progress_fn) in enumerate(steps, 1):
                # Each shard randomly initializes any word whose state is null.
                shared_states = requests.withColumn("state", F.lit(None).cast("binary"))
                if start or step_number > 1:
                    shared_states = fan_out.hand_out(
                        model.drop("n_occurrences"), requests
                    )
                states = shared_states.unionByName(
                    local_words, allowMissingColumns=True
                )
                final_path = path if step_number == len(steps) else None
                results = checkpoint(
                    run_shards(states, move, progress_fn),
                    result_scratch,
                    final_path and f"{final_path}/own",
                )
                local_words = (
                    results.where("is_own")
                    .withColumnRenamed("move", "state")
                    .drop("covered")
                )
                updates = results.where("NOT is_own").drop("n_occurrences", "is_own")
                merged = self._merge(model, updates, n_shards, progress_fn)
                model = checkpoint(
                    merged, model_scratch, final_path and f"{final_path}/shared"
                )
            return model.union(local_words.select(model.columns))
        finally:
            corpus.unpersist()

    def _merge(
        self, model: DataFrame, updates: DataFrame, n_shards: int, progress_fn: Callable
    ) -> DataFrame:
        """Apply all updates to the states, pre-aggregating in groups if there are many shards.

        `progress_fn` maps word counts to the target progress of their merged updates.
        """
        while n_shards > self.merge_fan_in:
            updates = (
                updates.withColumn(
                    "group", (F.col("shard") / self.merge_fan_in).cast("int")
                )
                .repartition("word", "group")
                .sortWithinPartitions("word", "shard")
                .mapInArrow(_sum_updates, _UPDATE_SCHEMA)
            )
            n_shards = math.ceil(n_shards / self.merge_fan_in)
        return (
            model.withColumnRenamed("state", "move")
            .unionByName(updates, allowMissingColumns=True)
            .repartition("word")
            .sortWithinPartitions("word", F.asc_nulls_first("shard"))
            .mapInArrow(partial(_apply_updates, progress_fn), _STATE_SCHEMA)
        )

    def _vocabulary(
        self, shard_words: DataFrame, start: WordVectors | None, n_tasks: int
    ) -> DataFrame:
        """Build the vocabulary of words that occur at least `min_count` times.

        `is_stored` marks words in `start`. `is_own` marks new words that occur in only one `shard`.
        """
        words = (
            shard_words.repartition(n_tasks, "word")
            .groupBy("word")
            .agg(
                F.sum("count").alias("n_occurrences"),
                F.min("shard").alias("shard"),
                (F.count("word") == 1).alias("is_own"),
            )
            .where(F.col("n_occurrences") >= self.min_count)
        )
        if not start:
            return words
        stored_words = start.rows.select("word", F.lit(True).alias("is_stored"))
        is_local = F.col("is_own") & F.col("is_stored").isNull()
        return words.join(stored_words, "word", "left").withColumn("is_own", is_local)

    def _word_seed(self) -> Column:
        return F.xxhash64("word", F.lit(self.seed))

    def _first_state(
        self, vocabulary: DataFrame, start: WordVectors | None
    ) -> DataFrame:
        words = vocabulary.select(
            "word", "n_occurrences", self._word_seed().alias("seed")
        )
        if start:
            words = words.join(start.rows.drop("n_occurrences"), "word", "left")
        return words.mapInArrow(
            partial(_pack_states, dimension=self.dimension), _STATE_SCHEMA
        )

    def _runs(self, n_tokens: int) -> Iterator["_Run"]:
        """Group the epochs into runs. Any shorter run comes first, when shards diverge fastest."""
        rates = np.linspace(self.learning_rate, 0, self.epochs + 1)
        for end in reversed(range(self.epochs, 0, -self.epochs_per_merge)):
            yield _Run(
                rates[max(end - self.epochs_per_merge, 0) : end + 1],
                self.window,
                self.negatives,
                common_count=self.thinning * n_tokens,
                seed=(self.seed, end),
            )


class _Run(NamedTuple):
    """Training settings for the epochs between two merges.

    Each consecutive pair of `rates` is the start and end learning rate of one epoch.
    """

    rates: np.ndarray
    window: int
    negatives: int
    common_count: float
    seed: tuple[int, int]

    def keep_chance(self, global_counts: np.ndarray) -> np.ndarray:
        """Return the probability that subsampling keeps an occurrence of each word."""
        ratio = self.common_count / global_counts
        return np.minimum(np.sqrt(ratio) + ratio, 1)

    def covered(
        self, n_occurrences: np.ndarray, global_counts: np.ndarray
    ) -> np.ndarray:
        """Estimate each word's progress from training on `n_occurrences` of its occurrences."""
        cumulative_rate = (
            n_occurrences * self.keep_chance(global_counts) * np.trapezoid(self.rates)
        )
        return -np.expm1(-cumulative_rate / _SATURATION)

    def covered_by_all(self, global_counts: np.ndarray) -> np.ndarray:
        """Estimate each word's progress from training on all of its occurrences."""
        return self.covered(global_counts, global_counts)


def _process_shard(
    move: Callable,
    progress_fn: Callable,
    dimension: int,
    key: tuple,
    corpus: pa.Table,
    model: pa.Table,
) -> pa.Table:
    """Compute a shard's state updates with `move`, and apply those of its shard-local words."""
    if model.num_rows == 0:
        return pa.table({})
    model = model.sort_by("word")
    needs_init = model["state"].is_null().to_numpy()
    states = np.zeros((model.num_rows, 2 * dimension), np.float32)
    states[needs_init, :dimension] = _init_vectors(
        model["seed"].to_numpy()[needs_init], dimension
    )
    if not needs_init.all():
        states[~needs_init] = _matrix(model["state"].drop_null().combine_chunks())
    model = model.drop_columns("state")
    progress, updates = move(key[0].as_py(), corpus, model, states)
    is_local = model["is_own"].to_numpy()
    local_states = states[is_local]
    target_progress = progress_fn(model["n_occurrences"].to_numpy()[is_local])
    updates[is_local] = _interpolate_states(
        local_states,
        local_states + updates[is_local],
        progress[is_local],
        target_progress,
    )
    output_indices = np.append(
        np.flatnonzero(is_local), np.flatnonzero(~is_local & (progress > 0))
    )
    words = model.select(["word", "shard", "n_occurrences", "is_own"]).take(
        output_indices
    )
    return words.append_column(
        "covered", pa.array(progress[output_indices])
    ).append_column("move", _pack_rows(updates[output_indices]))


def _train_shard(
    run: _Run, shard: int, corpus: pa.Table, model: pa.Table, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard and return each word's progress and state delta."""
    word_ids, sentence_ids = _encode_corpus(corpus, model)
    global_counts = model["n_occurrences"].to_numpy()
    shard_counts = np.bincount(word_ids)
    keep_prob = run.keep_chance(global_counts)
    cbow = Cbow(
        *(half.copy() for half in np.hsplit(states, 2)),
        # Across all shards, this samples a word in proportion to its count to the power of 3/4.
        noise=shard_counts * global_counts**-0.25,
        window=run.window,
        negatives=run.negatives,
    )
    rng = np.random.default_rng([*run.seed, shard])
    for rates in pairwise(run.rates):
        keep_mask = rng.random(len(word_ids)) < keep_prob[word_ids]
        cbow.train(word_ids[keep_mask], sentence_ids[keep_mask], rates, rng)
    return (
        run.covered(shard_counts, global_counts),
        np.hstack([cbow.vectors, cbow.targets]) - states,
    )


def _init_new_words(
    window: int, shard: int, corpus: pa.Table, model: pa.Table, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of each new word's stored context vectors as progress and update."""
    word_ids, sentence_ids = _encode_corpus(corpus, model)
    is_new = model["is_stored"].is_null().to_numpy()
    sums = np.zeros_like(states)
    counts = np.zeros(len(states))
    width = states.shape[1]
    for distance in range(1, window + 1):
        pair_starts = np.flatnonzero(
            sentence_ids[distance:] == sentence_ids[:-distance]
        )
        for center, context in permutations(
            [word_ids[pair_starts], word_ids[pair_starts + distance]]
        ):
            pairs = np.flatnonzero(is_new[center] & ~is_new[context])
            np.add.at(counts, center[pairs], 1)
            for chunk in np.array_split(pairs, 1 + len(pairs) // 1_000):
                # `np.add.at` is many times faster with flat indices than with whole rows.
                flat_indices = center[chunk, None] * np.intp(width) + np.arange(width)
                np.add.at(
                    sums.ravel(), flat_indices.ravel(), states[context[chunk]].ravel()
                )
    return counts, sums


def _encode_corpus(corpus: pa.Table, model: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the model row index and sentence index of each in-vocabulary token."""
    tokens = corpus.sort_by("sentence")["tokens"].combine_chunks()
    word_ids = pc.index_in(tokens.flatten(), model["word"])
    sentence_ids = pc.list_parent_indices(tokens).filter(word_ids.is_valid())
    return word_ids.drop_null().to_numpy(), sentence_ids.to_numpy()


def _shard_count(n_tokens: int) -> int:
    default_shards = min(SMALL_CORPUS_SHARDS, n_tokens // MIN_SHARD_TOKENS)
    return max(1, default_shards, math.ceil(n_tokens / MAX_SHARD_TOKENS))


def _merge_previous_vocabulary(trained: DataFrame, start: WordVectors) -> DataFrame:
    """Upsert the trained vectors into the previous vocabulary, summing the occurrence counts."""
    previous = trained.limit(0).unionByName(start.rows, allowMissingColumns=True)
    joined = trained.alias("new").join(previous.alias("old"), "word", "full")
    n_occurrences = F.zeroifnull("new.n_occurrences") + F.zeroifnull(
        "old.n_occurrences"
    )
    return joined.select(
        "word",
        n_occurrences.alias("n_occurrences"),
        F.coalesce("new.vector", "old.vector").alias("vector"),
        F.coalesce("new.target", "old.target").alias("target"),
    )


def _pack_states(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    """Pack initial states from stored vectors, defaulting to small random ones seeded per word."""
    for batch in batches:
        states = np.zeros((batch.num_rows, 2, dimension), np.float32)
        states[:, 0] = _init_vectors(batch["seed"].to_numpy(), dimension)
        for index, name in enumerate(("vector", "target")):
            if name in batch.column_names:
                is_stored = batch[name].is_valid().to_numpy(zero_copy_only=False)
                states[is_stored, index] = (
                    batch[name].flatten().to_numpy().reshape(-1, dimension)
                )
        yield _state_batch(batch["word"], batch["n_occurrences"], states)


def _init_vectors(seeds: np.ndarray, dimension: int) -> np.ndarray:
    """Generate small random vectors, in chunks to limit the memory used by 64-bit intermediates."""
    chunks = np.array_split(seeds, 1 + len(seeds) // 2_000)
    samples = ((_uniform(chunk, dimension) - 0.5) * 2 / dimension for chunk in chunks)
    return np.vstack([vectors.astype(np.float32) for vectors in samples])


def _uniform(seeds: np.ndarray, size: int) -> np.ndarray:
    """Generate `size` uniform values in [0, 1) per seed using SplitMix64."""
    bits = (
        seeds.view(np.uint64)[:, None]
        + np.arange(size, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits >> 40) / 2**24


def _rebatch_by_word(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by word so that no word spans two batches.

    Each batch is yielded with the start offset of each word.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.append(0, pc.run_end_encode(rows["word"]).run_ends.to_numpy()[:-1])
        pending = [rows[starts[-1] :]]
        if starts[-1]:
            yield rows[: starts[-1]], starts[:-1]
    for rows in pending:
        yield rows, np.zeros(1, int)


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the updates by word and `group`, which becomes the output `shard`."""
    for rows, starts in _rebatch_by_word(batches):
        starts = np.union1d(
            starts, np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1
        )
        yield pa.record_batch(
            {
                "word": rows["word"].take(starts),
                "shard": rows["group"].take(starts),
                "covered": np.add.reduceat(rows["covered"].to_numpy(), starts),
                "move": _pack_rows(_segment_sums(_matrix(rows["move"]), starts)),
            }
        )


def _apply_updates(
    progress_fn: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply each word's rescaled updates. A word's first row must hold its state and count."""
    for rows, starts in _rebatch_by_word(batches):
        global_counts = rows["n_occurrences"].take(starts).to_numpy()
        values = _matrix(rows["move"])
        progress = np.add.reduceat(rows["covered"].fill_null(0).to_numpy(), starts)
        states = _interpolate_states(
            values[starts],
            _segment_sums(values, starts),
            progress,
            progress_fn(global_counts),
        )
        yield _state_batch(rows["word"].take(starts), global_counts, states)


def _interpolate_states(
    states: np.ndarray,
    end_states: np.ndarray,
    progress: np.ndarray,
    target_progress: np.ndarray,
) -> np.ndarray:
    """Linearly interpolate the states to `target_progress`, given `end_states` at `progress`."""
    scale = (target_progress / np.where(progress, progress, 1)).astype(np.float32)
    return states + scale[:, None] * (end_states - states)


def _unpack_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unpacked = batch.select(["word", "n_occurrences"])
        for name, half in zip(
            ("vector", "target"), np.hsplit(_matrix(batch["state"]), 2)
        ):
            offsets = np.arange(0, half.size + 1, half.shape[1], dtype=np.int32)
            unpacked = unpacked.append_column(
                name, pa.ListArray.from_arrays(offsets, half.ravel())
            )
        yield unpacked


def _segment_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment of rows. Avoids `np.add.reduceat`, which iterates per segment and column."""
    sums = rows[starts]
    lengths = np.diff(starts, append=len(rows))
    for offset in range(1, lengths.max()):
        active_segments = np.flatnonzero(lengths > offset)
        sums[active_segments] += rows[starts[active_segments] + offset]
    return sums


def _matrix(states: pa.Array) -> np.ndarray:
    width = len(states[0].as_py())
    fixed_size = states.cast(pa.binary(width))
    data = fixed_size.buffers()[1].slice(
        fixed_size.offset * width, len(fixed_size) * width
    )
    return np.frombuffer(data, np.float32).reshape(len(fixed_size), -1)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(matrix, np.float32)
    row_type = pa.binary(data.itemsize * math.prod(data.shape[1:]))
    fixed_size = pa.Array.from_buffers(
        row_type, len(data), [None, pa.py_buffer(data.ravel())]
    )
    return fixed_size.cast(pa.binary())


def _state_batch(words: pa.Array, counts: Any, states: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": words, "n_occurrences": counts, "state": _pack_rows(states)}
    )
