"""Helpers for running Python functions over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.runtime import is_local

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 1 << 20


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow slices of ``df``. It must return the columns of ``schema``, keyed by name.

    Each slice holds at most ``slice_bytes`` bytes, or a single row, so task memory scales with the largest
    row rather than the partition size.
    """
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(dict(func(batch_slice)), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on local workers without installing it. Clusters use ``--py-files``."""
    if is_local(spark):
        _add_package(spark.sparkContext)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the ``lengths`` of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch


@cache
def _add_package(sc: SparkContext) -> None:
    sc.addFile(str(Path(__file__).resolve().parents[1]), recursive=True)
