"""Join a large corpus to its vocabulary using a few compact shuffles.

As in MLlib's ALS, both sides are partitioned: documents into blocks, and terms into shards by hash.
Data sent between a block and a shard is packed into one message row holding a compressed table.
A block sends each term string once; later messages refer to it by its index in the block (`place`)
or in the shard (`number`). A frequent term is thus shuffled once per block, which avoids key skew.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwinnow.plans.lookup import broadcast_limit
from mailwinnow.plans.scratch import materialize_large_rows

LETTERS = "block int, shard int, data binary"

# An entry is a (document, term) pair. These limits bound task memory without dropping any data.
BLOCK_ENTRIES = 6_000_000
BLOCK_DOCUMENTS = 200_000
SHARD_ROWS = 1_500_000

_BYTES_PER_TERM = 64

# Sentinel shard IDs for a block's components. They are negative so they sort before its messages.
_TERMS, _DOCUMENTS, _SIZES, _ENTRIES = range(-4, 0)


class Block(NamedTuple):
    """Documents with an inverted index: `offsets` delimits each term's `rows` and `counts`."""

    number: int
    documents: pa.Table
    offsets: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def entries(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document row, index into `term_ids` and count for each matching entry."""
        terms, positions = _expand_ranges(
            self.offsets[term_ids], self.offsets[term_ids + 1]
        )
        return self.rows[positions], terms, self.counts[positions]

    def per_document(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` by document row."""
        return np.bincount(rows, values, len(self.documents))


def should_use_blocks(documents: DataFrame, bag: Column) -> bool:
    """Check that a materialized corpus is large enough to justify blocks and unique on `mail_id`."""
    n_entries, n_documents = _size(documents, bag)
    if n_entries * _BYTES_PER_TERM <= broadcast_limit(documents.sparkSession):
        return False
    return documents.select("mail_id").distinct().count() == n_documents


@dataclass(frozen=True)
class TermBlocks:
    """Materialized document blocks. `columns` is the document schema."""

    parts: DataFrame
    columns: StructType
    n_blocks: int
    n_shards: int

    @classmethod
    def store(
        cls,
        documents: DataFrame,
        columns: Sequence[Column | str],
        bag: Column,
        counted: Sequence[str] = (),
        n_table_rows: int = 0,
        max_documents: int = BLOCK_DOCUMENTS,
        width: float = 1,
    ) -> "TermBlocks":
        """Pack materialized documents into blocks without a shuffle.

        Block and shard sizes are divided by `width`. For each boolean column in `counted`, a block
        records each term's document frequency among the rows where that column is true. Shards are
        sized to also hold a lookup table of `n_table_rows` rows.
        """
        cores = documents.sparkSession.sparkContext.defaultParallelism
        max_entries = math.ceil(BLOCK_ENTRIES / width)
        n_tasks = cores * max(
            math.ceil(_size(documents, bag)[0] / (cores * max_entries)), 1
        )
        bags = documents.select(
            *columns,
            bag["term"].cast("array<string>").alias("_terms"),
            bag["n_occurrences"].cast("array<int>").alias("_counts"),
        )
        encoded = materialize_large_rows(
            bags.coalesce(n_tasks).mapInArrow(
                partial(
                    _encode_blocks,
                    counted,
                    max_entries,
                    math.ceil(max_documents / width),
                ),
                f"{LETTERS}, task int, n_terms long",
            )
        )
        n_terms = F.sum(F.when(F.col("shard") == _TERMS, F.col("n_terms")))
        totals = encoded.agg(F.max("task") + 1, F.max("block") + 1, n_terms).first()
        n_tasks, blocks_per_task, n_terms = (total or 1 for total in totals)
        block_id = (F.col("task") * blocks_per_task + F.col("block")).alias("block")
        return cls(
            encoded.select(block_id, "shard", "data"),
            documents.select(*columns).schema,
            n_tasks * blocks_per_task,
            cores * math.ceil((n_terms * width + n_table_rows) / (cores * SHARD_ROWS)),
        )

    def requests(self) -> DataFrame:
        """Build block-to-shard messages with each `term`, its `place` and `counted` frequencies."""
        terms = self.parts.where(F.col("shard") == _TERMS)
        return terms.mapInArrow(partial(_partition_terms, self.n_shards), LETTERS)

    def at_shards(
        self, messages: DataFrame, work: Callable, schema: str = LETTERS
    ) -> DataFrame:
        """Apply `work(shard, messages)` to each shard. Messages are (block ID, table) pairs."""
        return _deliver(messages, "shard", "block", self.n_shards, work, schema)

    def at_blocks(
        self, messages: DataFrame, work: Callable, schema: StructType | str = LETTERS
    ) -> DataFrame:
        """Apply `work(block, messages)` to each block. Messages are (shard ID, table) pairs."""

        def process_block(
            number: int, tables: Iterator[tuple]
        ) -> Iterator[pa.RecordBatch]:
            return work(_decode_block(number, tables), tables)

        combined = self.parts.where(F.col("shard") != _TERMS).union(messages)
        return _deliver(
            combined, "block", "shard", self.n_blocks, process_block, schema
        )

    def with_columns(
        self, messages: DataFrame, work: Callable, added_ddl: str
    ) -> DataFrame:
        """Add the `added_ddl` columns to the documents, using arrays from `work(block, tables)`."""
        schema = StructType([*self.columns, *StructType.fromDDL(added_ddl)])

        def append_columns(
            block: Block, messages: Iterator[tuple]
        ) -> list[pa.RecordBatch]:
            arrays = work(block, (table for _, table in messages))
            return pa.table(
                [*block.documents.columns, *arrays], schema.names
            ).to_batches()

        return self.at_blocks(messages, append_columns, schema)

    def fetch(self, table: DataFrame) -> DataFrame:
        """Look up each block's terms in `table`. Replies replace `term` with ascending `place`."""
        term = F.col("term").cast("string")
        shard = (F.crc32(term) % self.n_shards).cast("int")
        sharded = table.withColumns({"term": term, "shard": shard})
        combined = self.requests().unionByName(sharded, allowMissingColumns=True)
        return combined.repartitionById(self.n_shards, "shard").mapInArrow(
            _serve_lookups, LETTERS
        )


def serialize_message(block: int, shard: int, table: pa.Table) -> pa.RecordBatch:
    """Serialize a table as one `LETTERS` row, delta-encoding the mostly ascending term IDs."""
    encodings = dict.fromkeys(("place", "number"), "DELTA_BINARY_PACKED")
    encodings |= {"term": "DELTA_LENGTH_BYTE_ARRAY"}
    int_columns = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=dict.fromkeys(int_columns, "BYTE_STREAM_SPLIT") | encodings,
        write_statistics=False,
        store_schema=False,
    )
    return _row(block, shard, sink.getvalue())


def deserialize_messages(
    batches: Iterator[pa.RecordBatch],
    first_key: str = "block",
    second_key: str = "shard",
) -> Iterator[tuple[int, int, pa.Table]]:
    """Lazily deserialize messages, yielding the two key values and the table of each."""
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            reader = pa.BufferReader(batch["data"][row].as_buffer())
            if shard == _DOCUMENTS:
                table = pa.ipc.open_stream(reader).read_all()
            else:
                table = pq.ParquetFile(reader).read(use_threads=False)
            yield batch[first_key][row].as_py(), batch[second_key][row].as_py(), table


def _size(documents: DataFrame, bag: Column) -> tuple[int, int]:
    n_entries = F.zeroifnull(F.sum(F.array_size(bag["n_occurrences"])))
    return tuple(documents.agg(n_entries, F.count("*")).first())


def _row(block: int, shard: int, data: pa.Buffer) -> pa.RecordBatch:
    columns = {
        "block": np.int32([block]),
        "shard": np.int32([shard]),
        "data": [data.to_pybytes()],
    }
    return pa.record_batch(columns)


def _deliver(
    df: DataFrame,
    key: str,
    sender: str,
    n: int,
    work: Callable,
    schema: StructType | str,
) -> DataFrame:
    def dispatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for receiver, group in groupby(
            deserialize_messages(batches, key, sender), itemgetter(0)
        ):
            yield from work(receiver, (message[1:] for message in group))

    return (
        df.repartitionById(n, key)
        .sortWithinPartitions(key, sender)
        .mapInArrow(dispatch, schema)
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range indices and positions."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(sizes))[range_ids]


def _encode_blocks(
    counted: Sequence[str],
    max_entries: int,
    max_documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = np.int32([TaskContext.get().partitionId()])
    for block_id, chunks in groupby(
        _split_into_blocks(batches, max_entries, max_documents), itemgetter(0)
    ):
        documents, sizes, counts, terms = [], [], [], []
        for _, chunk in chunks:
            # Copy the data so that the batch's raw term strings can be freed.
            documents.append(
                chunk.drop_columns(["_terms", "_counts"]).take(np.arange(len(chunk)))
            )
            sizes.append(pc.list_value_length(chunk["_counts"]).to_numpy())
            counts.append(chunk["_counts"].flatten().to_numpy().copy())
            terms.append(chunk["_terms"].flatten().dictionary_encode())
        terms = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
        term_ids = terms.indices.to_numpy()
        sizes = np.concatenate(sizes)
        order = np.argsort(term_ids, kind="stable")
        rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        entries = pa.table({"row": rows, "count": np.concatenate(counts)[order]})
        documents = pa.concat_batches(documents)
        vocab = pa.table({"term": terms.dictionary})
        for name in counted:
            mask = np.repeat(documents[name].to_numpy(zero_copy_only=False), sizes)
            frequencies = np.bincount(term_ids[mask], minlength=len(vocab))
            vocab = vocab.append_column(name, pa.array(frequencies, pa.int32()))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, documents.schema, options=options) as stream:
            stream.write(documents)
        for part in (
            serialize_message(block_id, _TERMS, vocab),
            _row(block_id, _DOCUMENTS, sink.getvalue()),
            serialize_message(
                block_id, _SIZES, pa.table({"size": np.bincount(term_ids)})
            ),
            serialize_message(block_id, _ENTRIES, entries),
        ):
            yield part.append_column("task", partition_id).append_column(
                "n_terms", [len(vocab)]
            )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], max_entries: int, max_documents: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (block ID, batch slice) pairs without splitting any document across blocks."""
    offset = 0
    for batch in filter(len, batches):
        sizes = pc.list_value_length(batch["_counts"]).to_numpy().astype(np.int64)
        sizes = np.maximum(sizes, math.ceil(max_entries / max_documents))
        block_ids = (offset + np.cumsum(sizes) - sizes) // max_entries
        offset += sizes.sum()
        for block_id, start, n in zip(
            *np.unique(block_ids, return_index=True, return_counts=True)
        ):
            yield int(block_id), batch.slice(start, n)


def _decode_block(number: int, tables: Iterator[tuple]) -> Block:
    documents, sizes, entries = (next(tables)[1] for _ in range(3))
    offsets = np.append(0, np.cumsum(sizes["size"].to_numpy()))
    return Block(
        number, documents, offsets, *(column.to_numpy() for column in entries.columns)
    )


def _partition_terms(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's terms into shards, matching Spark's `crc32`."""
    for block, _, terms in deserialize_messages(batches):
        chunks = (
            batch["term"].cast(pa.large_binary()) for batch in terms.to_batches(2**16)
        )
        term_bytes = chain.from_iterable(
            chunk.to_numpy(zero_copy_only=False) for chunk in chunks
        )
        shards = np.fromiter(map(zlib.crc32, term_bytes), np.int64) % n_shards
        order, terms = (
            np.argsort(shards, kind="stable").astype(np.int32),
            terms.combine_chunks(),
        )
        unique_shards, starts = np.unique(shards[order], return_index=True)
        for shard, term_ids in zip(unique_shards, np.split(order, starts[1:])):
            yield serialize_message(
                block,
                shard,
                terms.take(term_ids).append_column("place", pa.array(term_ids)),
            )


def _serve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a shard's lookup requests to its table rows on `term`, yielding one reply per request."""
    requests, rows = [], []
    for batch in batches:
        is_request = batch["data"].is_valid()
        requests += deserialize_messages([batch.filter(is_request)])
        rows.append(
            batch.drop_columns(["block", "shard", "data"]).filter(pc.invert(is_request))
        )
    if not requests:
        return
    table = pa.concat_batches(rows)
    terms = table["term"].dictionary_encode()
    term_ids = terms.indices.to_numpy()
    table = pa.table(
        table.drop_columns("term").take(np.argsort(term_ids, kind="stable"))
    )
    unknown_id = len(terms.dictionary)
    offsets = np.append(0, np.cumsum(np.bincount(term_ids, minlength=unknown_id + 1)))
    requested_terms = pa.concat_tables(request for *_, request in requests)["term"]
    pending_ids = (
        pc.index_in(requested_terms, terms.dictionary).fill_null(unknown_id).to_numpy()
    )
    for block, shard, request in requests:
        lookup_ids, pending_ids = np.split(pending_ids, [len(request)])
        request_rows, table_rows = _expand_ranges(
            offsets[lookup_ids], offsets[lookup_ids + 1]
        )
        block_term_ids = request["place"].take(request_rows)
        yield serialize_message(
            block, shard, table.take(table_rows).append_column("place", block_term_ids)
        )
