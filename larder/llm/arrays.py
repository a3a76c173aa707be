"""Helpers for operators that read texts as Arrow batches and work on them with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORK_BYTES = 1 << 20


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def keyed_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Two columns, ``key`` and ``text`` (bytes), whatever else ``df`` holds."""
    return df.select(F.col(key).alias("key"), utf8(text).alias("text"))


def slices(lengths: np.ndarray, limit: int = WORK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes each; one long row stands alone."""
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > limit:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a binary column without nulls, as views of its buffers."""
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)
    offsets = offsets[column.offset:column.offset + n + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True in a boolean array."""
    edge = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)],
        schema=schema)


MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of two 64-bit values, element by element."""
    x = a * MIX_A
    x += b
    x ^= x >> np.uint64(32)
    x *= MIX_B
    x ^= x >> np.uint64(29)
    return x


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer keys, as one table each; only the last group is held back."""
    held: list[pa.Table] = []
    for rows in batches:
        if not len(rows):
            continue
        table = pa.Table.from_batches([rows])
        change = np.zeros(len(rows) - 1, bool)
        for k in keys:
            values = rows[k].to_numpy(zero_copy_only=False)
            change |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(rows)]
        if held and any(held[-1][k][-1] != rows[k][0] for k in keys):
            yield pa.concat_tables(held).combine_chunks()
            held = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held).combine_chunks()
