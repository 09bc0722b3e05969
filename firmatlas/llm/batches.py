"""Helpers for running vectorized code over a task's Arrow batches in size-bounded slices."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Small enough for the arrays derived from one slice to fit in the CPU cache.
BATCH_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 16


def to_utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    init_task: Callable[[], Callable[[pa.Array], Sequence]],
    output_schema: pa.Schema,
    slice_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns computed from a single input column, overwriting existing columns with the same names.

    ``init_task`` is called once per task. The function it returns takes a slice of ``input_col`` values and
    returns one sequence of values per field in ``output_schema``. Only the input column leaves the JVM.
    """

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_task()
        for batch in batches:
            for row_slice in iter_batch_slices(batch, slice_size):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(batch[row_slice]), output_schema)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(output_schema))

    # Mark the UDF nondeterministic, or a filter on an added column would be pushed down and evaluate it twice.
    compute_udf = F.arrow_udf(
        process_partition, from_arrow_schema(output_schema)
    ).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_col, compute_udf(input_col)).drop(
        *output_schema.names
    )
    return computed_df.select("*", f"{temp_col}.*").drop(temp_col)


def iter_batch_slices(
    values: pa.Array, slice_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Slice an array of texts or lists into about ``slice_size`` bytes or elements each, without splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    ends = np.cumsum(
        lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    return itertools.starmap(
        slice,
        itertools.pairwise(
            [*find_run_starts(ends // slice_size).tolist(), len(values)]
        ),
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets: each text's start, then the final end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the bytes of the elements between consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to offsets: each segment's start, then the final end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_idx = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx + 1]] = True
    return mask


def sweep_intervals(
    keys: Sequence[np.ndarray], starts: np.ndarray, ends: np.ndarray, depth: int = 1
) -> list[np.ndarray]:
    """Return the keys, starts and ends of the maximal ranges covered by at least ``depth`` intervals with equal keys.

    Adjacent ranges are merged. Within a group, at least ``depth`` intervals are open from the (n + depth - 1)-th
    start to the n-th end.
    """
    order = np.lexsort(keys[::-1])
    is_group_start = np.zeros(len(order), bool)
    for key in keys:
        is_group_start[find_run_starts(key[order])] = True
    group_offsets = np.cumsum(is_group_start) << 32
    lows = np.sort(group_offsets + starts[order])[depth - 1 :]
    highs = np.sort(group_offsets + ends[order])[: len(lows)]
    non_empty = np.flatnonzero(lows < highs)
    is_gap = np.ones(len(non_empty) + 1, bool)
    is_gap[1:-1] = lows[non_empty[1:]] > highs[non_empty[:-1]]
    first_idx = non_empty[is_gap[:-1]]
    last_idx = non_empty[is_gap[1:]]
    return [
        *(key[order[first_idx]] for key in keys),
        lows[first_idx] - group_offsets[first_idx],
        highs[last_idx] - group_offsets[first_idx],
    ]
