"""Run vectorised Python functions over Spark partitions in size-limited batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpanel.llm.documents import expand_struct

# Intermediate arrays are many times larger than the text, and are fastest when they fit CPU cache.
CHUNK_BYTES = 2**19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, object]


def text_bytes() -> Column:
    """Return the ``text`` column as valid UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).cast(
        "binary"
    )


def add_columns_in_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each chunk of rows.

    The first input column, by default :func:`text_bytes`, must be binary and non-null. It is passed
    to ``func`` as a list of ``bytes``; any additional columns are passed as Arrow arrays.
    """
    _prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        texts, *extra_arrays = arrays
        results = (
            func(texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays))
            for chunk in chunk_by_size(pc.binary_length(texts).to_numpy())
        )
        return pa.concat_arrays(
            [_to_batch(result, arrow_schema).to_struct_array() for result in results]
        )

    # Mark as nondeterministic so Catalyst does not inline the UDF into filters and run it twice.
    batch_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return expand_struct(df, batch_udf(*(input_cols or [text_bytes()])))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    schema: str,
    sort_cols: Iterable[str] = (),
    min_rows: int = 0,
) -> DataFrame:
    """Repartition by an integer key and call ``func`` on batches of whole groups and their offsets.

    Batching avoids one Python call per group. The caller must ensure that group sizes are bounded.
    """
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, key, min_rows):
            for columns in func(table, run_bounds(table[key].to_numpy())):
                yield _to_batch(columns, arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to cumulative offsets, from 0 through the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``bounds`` must span 0 to ``len(values)``."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def build_list_array(
    parent_indices: np.ndarray, n_lists: int, **fields: object
) -> pa.ListArray:
    """Group flat fields into one list of structs per parent. Input must be sorted by parent."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets; the inverse of :func:`build_binary_array`."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def concat_segments(
    strings: pa.LargeBinaryArray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the byte strings within each segment defined by ``bounds``."""
    data, offsets = unpack_binary_array(strings)
    return build_binary_array(data, offsets[bounds])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > min_rows:
            table = pa.Table.from_batches(buffered)
            last_group_start = run_bounds(table[key].to_numpy())[-2]
            buffered = table[last_group_start:].to_batches()
            if last_group_start:
                yield table[:last_group_start]
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` and limit the Arrow batch size if unset."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
