"""Helpers for running Arrow and NumPy code on size-bounded batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodmarket.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that takes a text column and any additional columns.

    `func` receives complete texts, about `slice_bytes` at a time. Null texts are replaced with empty strings, and
    invalid UTF-8 bytes with U+FFFD.
    """

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(byte_lengths(columns[0]), slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda text, *extra_columns: udf(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), *extra_columns
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size below `limit` when its last element is excluded."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans two batches. The caller must bound the group size."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_group_start = run_offsets(buffer[key].to_numpy())[-2]
        if last_group_start:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
