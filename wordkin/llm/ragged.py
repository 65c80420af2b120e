"""Utilities for ragged arrays stored as one flat array, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    return np.where(
        np.diff(bounds) > 0, np.add.reduceat(np.append(values, 0), bounds[:-1]), 0
    )


def from_binary(
    rows: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array without nulls to ``(values, bounds)``, reinterpreting the bytes as ``dtype``."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric list array without nulls to ``(values, bounds)``."""
    return rows.flatten().to_numpy(), lengths_to_bounds(rows.value_lengths().to_numpy())


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string array without nulls into Unicode code points and row bounds."""
    data, bounds = from_binary(strings)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, bounds - np.searchsorted(continuation_offsets, bounds)


def to_strings(points: np.ndarray, bounds: np.ndarray) -> pa.Array:
    data = np.frombuffer(
        points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
    return to_binary(data, lengths_to_bounds(byte_lengths)[bounds]).view(
        pa.large_string()
    )
