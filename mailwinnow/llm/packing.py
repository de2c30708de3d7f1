"""Pack documents into training sequences along a space-filling curve.

Documents are sorted by their Hilbert curve keys, so those in the same sequence tend to share a
language and a topic. Their tokens are then concatenated and split into sequences, so only the last
sequence can need padding.

Texts are tokenised once. The range sort and the running token total use only keys and lengths.
Duplicate texts share a curve key but can still span multiple partitions, which avoids skew.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailwinnow.functions.columns import quoted_col
from mailwinnow.llm.hilbert import HilbertCurve
from mailwinnow.llm.support.arrays import lengths_to_segment_ids, ranges
from mailwinnow.llm.support.batches import (
    to_binary_array,
    to_bytes_and_lengths,
    sanitise_text,
    text_slices,
)
from mailwinnow.llm.token_ids import TextEncoder, create_encoder
from mailwinnow.plans.lookup import broadcast_limit
from mailwinnow.plans.scratch import materialize

ID_TYPE = np.dtype("<u4")

_TOKENISED_SCHEMA = "curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of `length` tokens, appending `end_id` to each document.

    `tokenizer_file` is the path of a `tokenizers` JSON file on the driver. Token ids are returned
    as bytes; decode them with `numpy.frombuffer(ids, ID_TYPE)`.
    """

    tokenizer_file: str
    length: int = 4096
    end_id: int = 2
    pad_id: int = 0
    curve: HilbertCurve = HilbertCurve()

    def __post_init__(self):
        if self.length < 1 or min(self.end_id, self.pad_id) < 0:
            raise ValueError(f"invalid settings: {self}")

    def pieces(
        self, df: DataFrame, id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Tokenise documents and split them at sequence boundaries, returning one row per piece.

        Each row has the input id as `doc_id`, the document's token count `doc_tokens`, and the
        piece's `start` in the document, `length`, `sequence_id`, `offset` in that sequence and
        token `ids`.

        A null or empty text produces only the end token, and a long text can span any number of
        sequences. Ties on the curve key are broken by id, nulls first, and duplicate rows are each
        packed. Other columns are ignored, and empty input gives no pieces. The result does not
        depend on row order or partitioning.
        """
        spark = df.sparkSession
        tokenizer_json = Path(self.tokenizer_file).read_text("utf-8")
        if len(tokenizer_json) > broadcast_limit(spark):
            raise ValueError(f"{self.tokenizer_file} is too large to broadcast")
        texts_df = df.select(
            quoted_col(id).alias("doc_id"), sanitise_text(text).alias("text")
        )

        def prepend_id_field(schema: str) -> StructType:
            return StructType([texts_df.schema["doc_id"], *StructType.fromDDL(schema)])

        tokenizer_broadcast = spark.sparkContext.broadcast(
            {"definition": tokenizer_json}
        )
        tokenise = partial(_tokenise, tokenizer_broadcast, self.end_id, self.curve)
        tokenised_df = materialize(
            texts_df.mapInArrow(
                tokenise, prepend_id_field(_TOKENISED_SCHEMA)
            ).withColumns(
                {"checksum": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
            )
        )
        sort_cols = ["curve_key", "doc_id", "checksum", "row"]
        positions_df = _with_running_total(
            tokenised_df.drop("ids"), sort_cols, "doc_tokens"
        )
        joined_df = tokenised_df.join(positions_df.select("row", "position"), "row")
        projected_df = joined_df.select("doc_id", "position", "doc_tokens", "ids")
        return projected_df.mapInArrow(
            partial(_split_at_sequence_boundaries, self.length),
            prepend_id_field(_PIECES_SCHEMA),
        )

    def sequences(self, pieces_df: DataFrame) -> DataFrame:
        """Aggregate pieces by `sequence_id` into `ids`, `n_tokens`, `doc_ids` and `offsets`.

        The offsets mark document boundaries for attention masking. A short sequence is padded with
        `pad_id`, unless its length is a power of two.
        """
        n_tokens = F.col("n_tokens")
        n_pads = (
            F.when(F.bit_count(n_tokens) == 1, 0)
            .otherwise(self.length - n_tokens)
            .cast("int")
        )
        padding = F.unhex(
            F.repeat(F.lit(np.array(self.pad_id, ID_TYPE).tobytes().hex()), n_pads)
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        )
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        return (
            pieces_df.groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
            .select(
                "sequence_id",
                F.concat(ids, padding).alias("ids"),
                "n_tokens",
                F.col("pieces.doc_id").alias("doc_ids"),
                F.col("pieces.offset").alias("offsets"),
            )
        )


def _tokenise(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    curve: HilbertCurve,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise texts and compute their curve keys.

    Until documents are split into pieces, ids are stored as uint16 if the vocabulary fits.
    """
    encoder = _get_worker_encoder(tokenizer_broadcast.value)
    storage_dtype = "<u2" if max(encoder.greatest_id, end_id) < 2**16 else ID_TYPE
    for batch in _slice_batches(batches, "text"):
        ids, lengths = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(storage_dtype), np.cumsum(lengths), end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": curve.keys(ids, lengths + 1),
                "doc_tokens": lengths + 1,
                "ids": to_binary_array(
                    ids.view(np.uint8), (lengths + 1) * ids.itemsize
                ),
            }
        )


def _get_worker_encoder(broadcast_value: dict) -> TextEncoder:
    """Return the encoder, cached in the broadcast value so that a worker reuses it across tasks."""
    if "encoder" not in broadcast_value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        broadcast_value["encoder"] = create_encoder(broadcast_value["definition"])
    return broadcast_value["encoder"]


def _split_at_sequence_boundaries(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, "ids"):
        positions = batch["position"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        first_sequence_ids = positions // length
        n_pieces = (positions + doc_lengths - 1) // length - first_sequence_ids + 1
        doc_indices = lengths_to_segment_ids(n_pieces)
        sequence_ids = ranges(first_sequence_ids, n_pieces)
        starts = np.maximum(positions[doc_indices], sequence_ids * length)
        ends = np.minimum(
            (positions + doc_lengths)[doc_indices], (sequence_ids + 1) * length
        )
        id_bytes = to_bytes_and_lengths(batch["ids"])[0]
        ids = id_bytes.view(f"<u{len(id_bytes) // doc_lengths.sum()}").astype(ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts - positions[doc_indices],
                "length": ends - starts,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": starts % length,
                "ids": to_binary_array(
                    ids.view(np.uint8), (ends - starts) * ids.itemsize
                ),
            }
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[col_name], _BATCH_BYTES)
    )


def _with_running_total(
    df: DataFrame, sort_cols: list[str], value_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `value_col` as `position`, collecting one sum per partition."""
    repartitioned_df = df.repartitionByRange(*sort_cols)
    materialized_df = materialize(
        repartitioned_df.withColumn("range", F.spark_partition_id())
    )
    partition_sums = dict(materialized_df.groupBy("range").sum(value_col).collect())
    offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    partition_offset = F.get(F.lit(np.fromiter(offsets, np.int64)), "range")
    running_total = F.sum(value_col).over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    return materialized_df.withColumn(
        "position", partition_offset + running_total - F.col(value_col)
    )
