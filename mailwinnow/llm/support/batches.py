"""Run NumPy code over a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mailwinnow.functions.columns import quoted_col, null_to_empty
from mailwinnow.llm.support.arrays import lengths_to_offsets, slices_by_weight


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(quoted_col(name).cast("string")))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of at most `max_bytes`. An oversized text is kept whole in its own slice."""
    return slices_by_weight(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    text: Column,
    *extra_cols: Column,
    batch_bytes: int = 2**20,
) -> DataFrame:
    """Add the columns in `schema`, replacing existing columns with the same names.

    `compute` receives a batch of `text` and of each extra column as Arrow arrays, and returns one
    array per new column. All other columns stay in the JVM.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute_slices(*inputs: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for batch_slice in text_slices(inputs[0], batch_bytes):
            values = compute(*(array[batch_slice] for array in inputs))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic to prevent filter pushdown from evaluating it twice.
    compute_udf = F.arrow_udf(compute_slices, result_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, compute_udf(text, *extra_cols))
        .withColumns({name: F.col(result_col)[name] for name in result_schema.names})
        .drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine parallel arrays into a struct array."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split a byte buffer into binary values of the given lengths."""
    buffers = [
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    blobs = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, *buffers])
    return blobs.cast(pa.binary())


def to_bytes_and_lengths(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte lengths of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )
