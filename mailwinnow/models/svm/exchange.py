"""Distribute per-feature values to cached blocks of rows, and aggregate the blocks' results.

A block is a pair of its feature indices and its data. There is global per-feature state, and each
block has its own local state. `PassSteps` defines how a pass updates both.

This uses RDDs, as MLlib's own solvers do, because a block is decoded once and then read dozens of
times. All mutable state is checkpointed to shared storage every few passes, so losing an executor
recomputes those passes at most.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, cycle
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from mailwinnow.plans.scratch import RollingScratch

_WEIGHTS = "index bigint, weights array<double>"
_PASSES_PER_CHECKPOINT = 10

# Tags that identify the record types in a union of co-partitioned RDDs.
_MESSAGE, _MEMORY, _FIXED, _TOTALS = range(4)

Totals = list[np.ndarray]


class PassSteps(NamedTuple):
    """The callbacks for one pass. All matrices have one column per feature."""

    send: Callable[[Any], np.ndarray]
    """Maps the feature state, which is initially the number of features, to a matrix."""
    work: Callable[[Any, Any, np.ndarray], tuple[Any, Totals, np.ndarray]]
    """Maps a block's data, local state and columns to its new local state, totals and a matrix."""
    n_sums: int
    """The number of rows in the matrix that `work` returns."""
    receive: Callable[[Any, np.ndarray], tuple[Any, Totals]]
    """Maps the feature state and the sum of the `work` matrices to the new state and totals."""


class Exchange(ABC):
    """Base class for running passes over cached blocks, co-partitioned with their local state."""

    def __init__(self, spark: SparkSession, encoded: RDD, decode: Callable):
        self._spark = spark
        self._n_tasks = encoded.getNumPartitions()
        indexed = encoded.mapPartitionsWithIndex(
            lambda task, blocks: ((task, block) for block in enumerate(blocks))
        )
        self._blocks = _persist(
            indexed.partitionBy(self._n_tasks).mapValues(
                lambda block: (_FIXED, (block[0], *decode(block[1])))
            )
        )
        self._memories = _StateRDD(spark)

    @abstractmethod
    def run(self, steps: PassSteps) -> tuple[Totals, Totals]:
        """Run one pass, and return the summed totals of the blocks and of the feature state."""

    @abstractmethod
    def feature_table(self, send: Callable) -> DataFrame:
        """Return the matrix columns produced by `send` as rows of `index` and `weights`."""

    def row_table(self, send: Callable, emit: Callable) -> DataFrame:
        """Return the rows of `index` and `weights` that `emit(data, matrix)` yields per block."""

        def to_rows(task, features, matrix, block_states, blocks) -> Iterator[tuple]:
            for _, block_features, data in blocks:
                yield from emit(data, matrix[:, features.searchsorted(block_features)])

        return self._spark.createDataFrame(
            self._visit(send, to_rows), _WEIGHTS, verifySchema=False
        )

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        self._blocks.unpersist()
        self._memories.close()

    @abstractmethod
    def _deliver(self, send: Callable) -> tuple[list[RDD], Callable]:
        """Return any message RDDs, and a decoder from a task's messages to features and columns."""

    def _visit(self, send: Callable, func: Callable) -> RDD:
        """Call `func(task, features, matrix, block_states, blocks)` on partitions with blocks."""
        messages, unpack = self._deliver(send)

        def process_partition(task: int, records: Iterator[tuple]) -> Iterator:
            received, block_states = [], {}
            for _, (tag, value, *_) in records:
                if tag == _FIXED:
                    blocks = chain([value], (block for _, (_, block) in records))
                    yield from func(task, *unpack(received), block_states, blocks)
                elif tag == _MEMORY:
                    block_states = value
                else:
                    received.append(value)

        combined = reduce(RDD.union, [*messages, *self._memories.current, self._blocks])
        return combined.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )


class BroadcastExchange(Exchange):
    """An exchange for small feature sets: values are broadcast and results are tree-reduced."""

    def __init__(
        self, spark: SparkSession, encoded: RDD, decode: Callable, n_features: int
    ):
        super().__init__(spark, encoded, decode)
        self._state: Any = n_features
        self._broadcasts = []

    def run(self, steps: PassSteps) -> tuple[Totals, Totals]:
        results = _persist(self._visit(steps.send, partial(_run_task, steps)))
        sums, *block_totals = _tree_sum(
            results.values().map(lambda item: [item[-1], *item[2]])
        )
        if self._memories.advance(results):
            self._destroy_broadcasts()
        self._state, state_totals = steps.receive(self._state, sums)
        return block_totals, state_totals

    def feature_table(self, send: Callable) -> DataFrame:
        matrix = send(self._state)
        weights = pa.FixedSizeListArray.from_arrays(matrix.T.ravel(), len(matrix))
        columns = [np.arange(len(weights)), weights.cast(pa.list_(pa.float64()))]
        return self._spark.createDataFrame(pa.table(columns, ["index", "weights"]))

    def close(self) -> None:
        super().close()
        self._destroy_broadcasts()

    def _deliver(self, send: Callable) -> tuple[list[RDD], Callable]:
        for previous in self._broadcasts[-1:]:
            previous.unpersist()
        self._broadcasts.append(
            broadcast := self._spark.sparkContext.broadcast(send(self._state))
        )
        return [], lambda _: (np.arange(broadcast.value.shape[1]), broadcast.value)

    def _destroy_broadcasts(self) -> None:
        while self._broadcasts:
            self._broadcasts.pop().destroy()


class ShuffleExchange(Exchange):
    """An exchange for any number of features: state is sharded and values are shuffled to tasks.

    Each pass is one job. It shuffles one column per task and feature used by that task, so even a
    feature that occurs in every row is sent only once per task. Both sides know the feature
    indices, so only the values are shuffled, with lossless compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        encoded: RDD,
        decode: Callable,
        n_features: int,
        shard_size: int,
    ):
        super().__init__(spark, encoded, decode)
        self._n_features = n_features
        self._n_shards = n_shards = max(
            math.ceil(n_features / shard_size), self._n_tasks // 16
        )

        def get_task_features(task: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
            used = reduce(
                np.union1d,
                (block[1] for _, (_, block) in blocks),
                np.zeros(1, np.int64),
            )
            yield task, (_MESSAGE, used)

        def build_routes(record: tuple) -> Iterator[tuple]:
            task, (_, used) = record
            for shard, indices in _group_by_shard(used, n_shards):
                yield shard, (task, used[indices] // n_shards)

        self._features = _persist(
            self._blocks.mapPartitionsWithIndex(get_task_features, True)
        )
        by_shard = self._features.flatMap(build_routes).partitionBy(n_shards)
        self._routes = _persist(by_shard.mapValues(lambda route: (_FIXED, route)))
        sizes = spark.sparkContext.range(n_shards, numSlices=n_shards).map(
            lambda shard: (shard, (_MEMORY, len(range(shard, n_features, n_shards))))
        )
        self._state = _StateRDD(spark, sizes.partitionBy(n_shards))

    def run(self, steps: PassSteps) -> tuple[Totals, Totals]:
        n_shards = self._n_shards
        n_features = self._n_features

        def route_to_shards(result: tuple) -> Iterator[tuple]:
            task, (_, _, totals, features, sums) = result
            yield task % n_shards, (_TOTALS, (task, totals))
            for shard, indices in _group_by_shard(features, n_shards):
                yield shard, (_MESSAGE, (task, _pack_matrix(sums[:, indices])))

        def update_shard(records: Iterator[tuple]) -> Iterator[tuple]:
            shard, (_, state, *_) = next(records)
            sums = np.zeros(
                (steps.n_sums, len(range(shard, n_features, n_shards))), np.float32
            )
            block_totals, columns = [], {}
            for _, (tag, (task, value)) in records:
                if tag == _FIXED:
                    columns[task] = value
                elif tag == _TOTALS:
                    block_totals = _add_nested(block_totals, value)
                else:
                    sums[:, columns[task]] += _unpack_matrix(*value)
            state, state_totals = steps.receive(state, sums)
            yield shard, (_MEMORY, state, [block_totals, state_totals])

        results = _persist(self._visit(steps.send, partial(_run_task, steps)))
        partial_sums = results.flatMap(route_to_shards).partitionBy(n_shards)
        combined = self._shards.union(self._routes).union(partial_sums)
        updated = _persist(combined.mapPartitions(update_shard, True))
        block_totals, state_totals = _tree_sum(
            updated.values().map(lambda item: item[2])
        )
        self._memories.advance(results)
        if self._state.advance(updated):
            # Shuffle files from before a checkpoint are never read again and would fill the disks.
            updated.cleanShuffleDependencies(blocking=True)
        return block_totals, state_totals

    def feature_table(self, send: Callable) -> DataFrame:
        n_shards = self._n_shards

        def to_rows(record: tuple) -> Iterator[tuple]:
            shard, (_, state, *_) = record
            for local_index, weights in enumerate(send(state).T):
                yield shard + local_index * n_shards, weights.tolist()

        return self._spark.createDataFrame(
            self._shards.flatMap(to_rows), _WEIGHTS, verifySchema=False
        )

    def close(self) -> None:
        super().close()
        self._features.unpersist()
        self._routes.unpersist()
        self._state.close()

    @property
    def _shards(self) -> RDD:
        return self._state.current[0]

    def _deliver(self, send: Callable) -> tuple[list[RDD], Callable]:
        n_shards = self._n_shards

        def route_to_tasks(records: Iterator[tuple]) -> Iterator[tuple]:
            shard, (_, state, *_) = next(records)
            matrix = send(state)
            for _, (_, (task, columns)) in records:
                yield task, (_MESSAGE, (shard, _pack_matrix(matrix[:, columns])))

        def unpack(received: list) -> tuple[np.ndarray, np.ndarray]:
            features, *parts = received
            by_shard = np.hstack(
                [_unpack_matrix(*packed) for _, packed in sorted(parts)]
            )
            matrix = np.empty_like(by_shard)
            matrix[:, np.argsort(features % n_shards, kind="stable")] = by_shard
            return features, matrix

        messages = self._shards.union(self._routes).mapPartitions(route_to_tasks)
        return [self._features, messages.partitionBy(self._n_tasks)], unpack


class _StateRDD:
    """A state RDD with one record per partition, replaced each pass. `current` holds it, if any."""

    def __init__(self, spark: SparkSession, *initial: RDD):
        self._context = spark.sparkContext
        self._n_passes = 0
        # Retain the previous checkpoint too, since others may be written from the same lineage.
        self._scratches = cycle([RollingScratch(spark), RollingScratch(spark)])
        self.current = list(initial)

    def advance(self, new_state: RDD) -> bool:
        """Replace the state with a cached RDD, and return whether it was checkpointed."""
        self._n_passes += 1
        should_checkpoint = self._n_passes % _PASSES_PER_CHECKPOINT == 0
        self.close()
        if should_checkpoint:
            n_partitions = new_state.getNumPartitions()
            compressed = new_state.mapValues(lambda item: _compress(item[:2]))
            path = next(self._scratches).replace(compressed.saveAsPickleFile)
            new_state.unpersist()
            reloaded = self._context.pickleFile(path, n_partitions).partitionBy(
                n_partitions
            )
            new_state = reloaded.mapValues(_decompress)
        self.current = [new_state]
        return should_checkpoint

    def close(self) -> None:
        for rdd in self.current:
            rdd.unpersist()


def _run_task(
    steps: PassSteps,
    task: int,
    features: np.ndarray,
    inputs: np.ndarray,
    states: dict,
    blocks: Iterator,
) -> Iterator[tuple]:
    totals = []
    sums = np.zeros((steps.n_sums, len(features)), np.float32)
    for block_id, block_features, data in blocks:
        idx = features.searchsorted(block_features)
        states[block_id], subtotals, matrix = steps.work(
            data, states.get(block_id), inputs[:, idx]
        )
        totals = _add_nested(totals, subtotals)
        sums[:, idx] += matrix
    yield task, (_MEMORY, states, totals, features, sums)


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def _compress(value: Any) -> tuple[bytes, int]:
    data = cloudpickle.dumps(value)
    return pa.compress(data, "zstd", asbytes=True), len(data)


def _decompress(compressed: tuple[bytes, int]) -> Any:
    return cloudpickle.loads(pa.decompress(*compressed, "zstd"))


def _pack_matrix(matrix: np.ndarray) -> tuple:
    """Compress each byte plane separately, since sign and exponent bytes vary little."""
    planes = matrix.ravel().view(np.uint8).reshape(-1, matrix.itemsize).T
    return (
        matrix.shape,
        matrix.dtype.str,
        [_compress(plane.tobytes()) for plane in planes],
    )


def _unpack_matrix(shape: tuple, dtype: str, planes: list) -> np.ndarray:
    raw_bytes = np.column_stack(
        [np.frombuffer(_decompress(plane), np.uint8) for plane in planes]
    )
    return raw_bytes.view(dtype).reshape(shape)


def _group_by_shard(
    features: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Group features by shard, returning pairs of shard ID and indices into `features`."""
    order = np.argsort(features % n_shards, kind="stable")
    shards, starts = np.unique(features[order] % n_shards, return_index=True)
    return zip(shards.tolist(), np.split(order, starts[1:]))


def _add_nested(left: list | np.ndarray, right: list | np.ndarray) -> list | np.ndarray:
    """Add arrays, or nested lists of arrays, element-wise. An empty list counts as zero."""
    if not isinstance(left, list):
        return left + right
    return list(map(_add_nested, left, right)) if left and right else left or right


def _tree_sum(arrays: RDD) -> list:
    """Sum lists of arrays with a tree reduction whose fan-in is at most about 16."""
    depth = math.ceil(math.log(arrays.getNumPartitions(), 16))
    return (
        arrays.treeReduce(_add_nested, depth)
        if depth > 1
        else arrays.reduce(_add_nested)
    )
