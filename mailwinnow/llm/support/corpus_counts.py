"""Compute corpus-wide counts for the n-grams in each block of a corpus.

Texts are tokenised once and materialized in blocks of about a million words. Each block
pre-aggregates its n-gram counts and sends them to hash-partitioned shards. Each shard sums the
partial counts and returns the totals to the requesting blocks. An n-gram is therefore shuffled once
per block regardless of its frequency, no task holds more than one block or shard, and each request
from a block to a shard is a single row.

A block emits at most `FAN_OUT` rows. With more shards than that, intermediate relays form an
aggregation tree: each receives one key range from a group of blocks, sums the counts by key and
forwards its own requests as a block would. The row count thus grows linearly rather than
quadratically with the corpus, and rows stay large enough to shuffle efficiently.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from mailwinnow.llm.support.arrays import (
    splitmix64,
    factorise_keys,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    segment_sums,
    stable_argsort,
)
from mailwinnow.llm.support.batches import (
    to_binary_array,
    to_bytes_and_lengths,
    to_list_array,
    text_slices,
)
from mailwinnow.llm.support.words import hash_strings, split_words
from mailwinnow.plans.scratch import materialize, materialize_with_totals

BLOCK_BYTES = 5 * 2**20
TOKENS_PER_SHARD = 2**20
FAN_OUT = 1024

# A key's high bits select its shard, so the low bytes suffice to distinguish keys within a shard.
_KEY_BYTES = 6
# Counts are encoded as single bytes; this sentinel means the count is in the `large` overflow list.
_LARGE = 255
_COUNTS = "block long, shard long, small binary, large array<long>"
_QUESTIONS = f"{_COUNTS}, keys binary"
_BLOCK = (
    "block long, n_tokens long, n_counted long, lengths array<long>, counted array<boolean>, "
    "vocabulary binary, tokens binary"
)


@dataclass(frozen=True)
class Block:
    """A batch of complete texts as a single token sequence, with `END` after each text.

    Tokens are indices into `vocabulary`, which holds word hashes. `rows` gives each text an ID that
    is unique across the corpus, and `counted` flags the texts that contribute to corpus counts.
    """

    END = 0

    ids: pa.Array
    rows: np.ndarray
    lengths: np.ndarray
    counted: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    def places(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        return ranges(0, self.lengths)

    def ngram_keys(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on.

        The sequence wraps around, so every text is preceded by `END`.
        """
        keys = hashes = self.vocabulary.take(self.tokens)
        while True:
            yield keys
            keys = splitmix64(np.roll(keys, 1)) + hashes


@dataclass(frozen=True)
class CorpusTotals:
    """Count responses for all blocks, and the number of distinct keys with a positive total."""

    answers: DataFrame
    n_distinct: int


class _ShuffleLevel(NamedTuple):
    """Partitioning of one shuffle stage, with one receiver per key range and sender group.

    The `block` column identifies the sender and `shard` the receiver, even when they are relays.
    """

    n_ranges: int
    n_groups: int


@dataclass(frozen=True)
class BlockedCorpus:
    """Materialized blocks, with token counts for all texts and for those flagged as `counted`."""

    blocks: DataFrame
    id_type: DataType
    n_tokens: int
    n_counted: int

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        id: Column,
        text: Column,
        counted: Column,
        block_bytes: int,
    ) -> "BlockedCorpus":
        """Tokenise non-null texts (ASCII lower-casing and whitespace) into materialized blocks."""
        texts_df = rows.select(
            id.alias("id"),
            text.alias("text"),
            counted.alias("counted"),
            F.monotonically_increasing_id().alias("row"),
        )
        id_type = texts_df.schema["id"].dataType
        schema = StructType.fromDDL(_BLOCK).add("ids", ArrayType(id_type))
        arrow_schema = to_arrow_schema(schema)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_slice in text_slices(batch["text"], block_bytes):
                    yield pa.RecordBatch.from_pydict(
                        _pack_block(batch[block_slice]), arrow_schema
                    )

        aggregations = {
            name: F.coalesce(F.sum(name), F.lit(0))
            for name in ("n_tokens", "n_counted")
        }
        blocks_df, totals = materialize_with_totals(
            texts_df.mapInArrow(pack_batches, schema), **aggregations
        )
        return cls(blocks_df, id_type, **totals)

    def count(
        self, count_block: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> CorpusTotals:
        """Sum counts across blocks. `count_block` returns distinct ascending hashes and counts."""
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        first_level, *remaining_levels = _levels(
            max(parallelism, self.n_tokens // TOKENS_PER_SHARD)
        )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    block = _unpack_block(batch[row : row + 1])
                    yield _build_count_requests(
                        block.rows[0], *count_block(block), first_level
                    )

        requests_df = self.blocks.mapInArrow(build_requests, _QUESTIONS)
        routing_dfs = []
        for level in remaining_levels:
            requests_df, routing_df = _relay_requests(requests_df, level)
            routing_dfs.append(routing_df)
        responses_df, totals = materialize_with_totals(
            requests_df.groupBy("shard").applyInArrow(
                _build_count_responses, f"{_COUNTS}, n_distinct long"
            ),
            n_distinct=F.coalesce(F.sum("n_distinct"), F.lit(0)),
        )
        for routing_df in reversed(routing_dfs):
            relay_groups = routing_df.groupBy("relay").cogroup(
                responses_df.groupBy("block")
            )
            responses_df = materialize(
                relay_groups.applyInArrow(_route_responses, _COUNTS)
            )
        return CorpusTotals(responses_df.drop("n_distinct"), **totals)

    def map_blocks(
        self, compute: Callable[..., dict], schema: str, *totals: CorpusTotals
    ) -> DataFrame:
        """Apply `compute` to each block, returning one row per text with `id` and `schema` columns.

        `compute` receives a block and, for each of `totals`, the corpus-wide counts of the keys
        that the block requested. It returns one array per column.
        """
        result_schema = StructType(
            [StructField("id", self.id_type), *StructType.fromDDL(schema)]
        )
        arrow_schema = to_arrow_schema(result_schema)
        n_totals = len(totals)

        def process_block(packed_block: pa.Table, responses: pa.Table) -> pa.Table:
            block, responses = _unpack_block(packed_block), responses.sort_by("shard")
            counts = [
                _counts(responses.filter(pc.field("part") == i))
                for i in range(n_totals)
            ]
            return pa.Table.from_pydict(
                {"id": block.ids, **compute(block, *counts)}, arrow_schema
            )

        response_dfs = [
            total.answers.withColumn("part", F.lit(i)) for i, total in enumerate(totals)
        ]
        grouped_responses = reduce(DataFrame.unionByName, response_dfs).groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(grouped_responses)
            .applyInArrow(process_block, result_schema)
        )


def _pack_block(texts: pa.RecordBatch) -> dict:
    words = split_words(pc.ascii_lower(texts["text"]))
    # Give frequent words small IDs and split the IDs into byte planes to improve compression.
    frequency_order = stable_argsort(len(words.ids) - np.bincount(words.ids))
    token_ids = (stable_argsort(frequency_order) + 1).astype("<u4")
    tokens = np.insert(token_ids.take(words.ids), words.offsets[1:], Block.END)
    end_hash = splitmix64(np.zeros(1, np.uint64))
    vocabulary = np.concatenate(
        [end_hash, hash_strings(words.vocabulary)[frequency_order]]
    )
    lengths = words.lengths + 1
    counted = texts["counted"].to_numpy(zero_copy_only=False)
    return {
        "block": texts["row"][:1],
        "n_tokens": [len(tokens)],
        "n_counted": [lengths[counted].sum()],
        "lengths": [lengths],
        "counted": [counted],
        "vocabulary": [vocabulary.astype("<u8").tobytes()],
        "tokens": [
            pa.compress(tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", True)
        ],
        "ids": to_list_array(texts["id"], np.array([len(texts)])),
    }


def _unpack_block(packed_block: pa.Table | pa.RecordBatch) -> Block:
    row = {name: packed_block[name][0] for name in packed_block.schema.names}
    byte_planes = pa.decompress(
        row["tokens"].as_buffer(), 4 * row["n_tokens"].as_py(), "zstd"
    )
    return Block(
        ids=row["ids"].values,
        rows=row["block"].as_py() + np.arange(len(row["ids"])),
        lengths=row["lengths"].values.to_numpy(),
        counted=row["counted"].values.to_numpy(zero_copy_only=False),
        vocabulary=np.frombuffer(row["vocabulary"].as_py(), "<u8"),
        tokens=np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), 1)
        .view("<i4")
        .ravel(),
    )


def _levels(n_shards: int) -> list[_ShuffleLevel]:
    """Plan levels of about `n_shards` receivers, each with finer key ranges and fewer groups."""
    levels, n_ranges = [], FAN_OUT
    while n_ranges < n_shards:
        levels.append(_ShuffleLevel(n_ranges, -(-n_shards // n_ranges)))
        n_ranges *= FAN_OUT
    return [*levels, _ShuffleLevel(n_shards, 1)]


def _build_count_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, level: _ShuffleLevel
) -> pa.RecordBatch:
    """Build one request per range of the ascending keys. Relays need full keys to route them."""
    range_ids = (
        (keys >> np.uint64(32)) * np.uint64(level.n_ranges) >> np.uint64(32)
    ).view(np.int64)
    range_starts = np.flatnonzero(run_start_mask(range_ids))
    lengths = np.diff(range_starts, append=len(keys))
    sender_group = splitmix64(np.array([sender])).item() % level.n_groups
    encoded_keys = (
        keys.astype("<u8")
        if level.n_groups > 1
        else _low_bytes(keys.astype("<u8")).copy()
    )
    return pa.record_batch(
        {
            "block": np.full(len(range_starts), sender),
            "shard": range_ids[range_starts] * level.n_groups + sender_group,
            **_count_columns(counts, lengths),
            "keys": to_binary_array(
                encoded_keys.view(np.uint8), encoded_keys.itemsize * lengths
            ),
        }
    )


def _relay_requests(
    requests_df: DataFrame, next_level: _ShuffleLevel
) -> tuple[DataFrame, DataFrame]:
    """Return merged requests, and routing rows whose `places` map incoming keys to merged keys."""

    def merge_requests(incoming: pa.Table) -> pa.Table:
        key_bytes, sizes = to_bytes_and_lengths(incoming["keys"])
        keys = key_bytes.view("<u8")
        first_indices, key_codes = factorise_keys(keys)
        counts = np.bincount(key_codes, _counts(incoming)).astype(np.int64)
        outgoing = pa.table(
            _build_count_requests(
                incoming["shard"][0].as_py(), keys[first_indices], counts, next_level
            )
        )
        packed_codes = to_binary_array(
            key_codes.astype("<i4").view(np.uint8), 4 * (sizes // keys.itemsize)
        )
        routing_table = incoming.select(["block", "shard"]).append_column(
            "places", packed_codes
        )
        return pa.concat_tables([outgoing, routing_table], promote_options="default")

    relay_groups = requests_df.groupBy("shard")
    relay_output_df = materialize(
        relay_groups.applyInArrow(merge_requests, f"{_QUESTIONS}, places binary")
    )
    routing_df = relay_output_df.dropna(subset="places").select(
        "block", F.col("shard").alias("relay"), "places"
    )
    return relay_output_df.drop("places").dropna(subset="keys"), routing_df


def _route_responses(routing_table: pa.Table, responses: pa.Table) -> pa.Table:
    packed_codes, sizes = to_bytes_and_lengths(routing_table["places"])
    totals = _counts(responses.sort_by("shard")).take(packed_codes.view("<i4"))
    routing_columns = {"block": routing_table["block"], "shard": routing_table["relay"]}
    return pa.table(routing_columns | _count_columns(totals, sizes // 4))


def _build_count_responses(requests: pa.Table) -> pa.Table:
    low_bytes, sizes = to_bytes_and_lengths(requests["keys"])
    keys = np.zeros(len(low_bytes) // _KEY_BYTES, "<u8")
    _low_bytes(keys)[:] = low_bytes.view(f"V{_KEY_BYTES}")
    key_codes = factorise_keys(keys)[1]
    totals = np.bincount(key_codes, _counts(requests)).astype(np.int64)
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **_count_columns(totals.take(key_codes), sizes // _KEY_BYTES),
            "n_distinct": n_distinct,
        }
    )


def _low_bytes(keys: np.ndarray) -> np.ndarray:
    """Return a view of the low bytes of each little-endian key, which are sent to the shards."""
    return np.ndarray(len(keys), f"V{_KEY_BYTES}", keys, strides=(8,))


def _count_columns(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= _LARGE
    n_large = segment_sums(is_large, lengths_to_offsets(lengths), np.int64)
    return {
        "small": to_binary_array(np.minimum(counts, _LARGE).astype(np.uint8), lengths),
        "large": to_list_array(counts[is_large].astype(np.int64), n_large),
    }


def _counts(rows: pa.Table) -> np.ndarray:
    counts = to_bytes_and_lengths(rows["small"])[0].astype(np.int64)
    counts[counts == _LARGE] = pc.list_flatten(rows["large"]).to_numpy()
    return counts
