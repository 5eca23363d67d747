"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import tideload
from tideload.llm.arrays import find_run_bounds
from tideload.llm.rows import extend
from tideload.session import make_scratch_path
from tideload.sources.files import Folder

# Intermediate arrays are tens of times larger than their input slice.
SLICE_LENGTH = 1 << 20
SLICE_ROWS = 2048
# A task holds several copies of an Arrow batch, all in off-heap memory that Spark does not track.
BATCH_BYTES = 2 * SLICE_LENGTH
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | Sequence]

_contexts_with_library = weakref.WeakSet()
_ship_library_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already set."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    ship_library(spark)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(tideload.__file__).parent
        zip_buffer = io.BytesIO()
        # If the library was imported from an archive, it was already shipped at job submission.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            folder = Folder(spark, make_scratch_path(spark, "code"))
            folder.create("tideload-modules.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile(folder / "tideload-modules.zip")
        _contexts_with_library.add(spark.sparkContext)


def to_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    arrays = (
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    )
    return pa.RecordBatch.from_arrays(list(arrays), schema=schema)


def to_lists(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Build a list array from the rows of a matrix, or from flat ``values`` and ``lengths``."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values.ravel()
    )


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_LENGTH`` bytes or list elements of ``column``.

    Rows are never split, and no slice is empty.
    """
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_func(batch[column]).fill_null(0).to_numpy()
        cumulative_lengths = np.cumsum(
            np.maximum(lengths, SLICE_LENGTH // SLICE_ROWS), dtype=np.int64
        )
        bounds = find_run_bounds(cumulative_lengths // SLICE_LENGTH)
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of each output batch."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (to_batch(schema, columns) for columns in func(batches)),
        from_arrow_schema(schema),
    )


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each slice from :func:`slice_batches` to produce the output columns."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Map each partition's row iterator to output tuples. Intended for per-row file I/O.

    Results are emitted in batches whose string and binary lengths total about ``SLICE_LENGTH``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_size = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_size += sum(
                len(value) for value in result if isinstance(value, str | bytes)
            )
            if buffered_size >= SLICE_LENGTH or len(buffer) >= SLICE_ROWS:
                yield list(zip(*buffer))
                buffer, buffered_size = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(df, process_partition, schema)


def append_computed(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Replace ``input_cols`` with the output of ``compute``, sizing slices by the first input."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0]):
            passthrough = batch.drop_columns(input_cols)
            computed = to_batch(schema, compute(*batch.select(input_cols).columns))
            yield pa.record_batch(
                passthrough.columns + computed.columns,
                passthrough.schema.names + schema.names,
            )

    prepare_workers(df.sparkSession)
    output_schema = StructType(
        [*df.drop(*input_cols).schema, *from_arrow_schema(schema)]
    )
    return df.mapInArrow(append_columns, output_schema)


def with_computed_columns(
    df: DataFrame,
    source_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compute`` to each slice of a string or list column and append the output columns."""
    return extend(
        df,
        {"input": source_col},
        lambda staged_df: append_computed(staged_df, ["input"], compute, schema),
        schema.names,
    )
