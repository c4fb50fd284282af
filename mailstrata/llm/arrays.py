"""Task-local helpers for ragged arrays: strings or lists stored as a flat value buffer plus offsets."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ARRAY_HEADER = struct.Struct("<8sQ")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values in ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of equal values."""
    offsets = find_run_offsets(keys)
    return np.arange(len(keys)) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_batch_slices(
    offsets: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``max_size``. An oversized item gets its own batch."""
    start, n_items = 0, len(offsets) - 1
    while start < n_items:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + (max_items or n_items))
        yield slice(start, stop)
        start = stop


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer (zero-copy) and offsets of a string array. The array must not contain nulls."""
    binary_array = strings.cast(pa.large_binary())
    if not len(binary_array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Invert :func:`strings_to_buffers`. Offsets are in bytes, regardless of the dtype of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_to_buffers(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. The array must not contain nulls."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def ids_to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert token ids to Arrow lists of 32-bit integers."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize token ids as little-endian uint32 byte strings, the format that trainers load."""
    return buffers_to_strings(np.ascontiguousarray(ids, "<u4"), 4 * offsets).cast(
        pa.binary()
    )


def pack_arrays(magic: bytes, arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize flat arrays as an 8-byte ``magic`` prefix followed by each array's dtype, length and values.

    The dtype is an 8-byte NumPy type string, such as ``<u2``, and the length is a little-endian 64-bit
    count. Values are padded to 8-byte alignment so that every array can be read in place.
    """
    parts = [magic]
    for array in arrays:
        parts += [
            _ARRAY_HEADER.pack(array.dtype.str.encode(), len(array)),
            array.tobytes(),
            bytes(-array.nbytes % 8),
        ]
    return b"".join(parts)


def unpack_arrays(magic: bytes, content: bytes | np.memmap) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack_arrays` into zero-copy views of ``content``."""
    if bytes(content[: len(magic)]) != magic:
        raise ValueError(f"The file does not start with {magic!r}.")
    arrays, offset = [], len(magic)
    while offset < len(content):
        dtype, count = _ARRAY_HEADER.unpack_from(content, offset)
        array = np.frombuffer(
            content, dtype.rstrip(b"\0").decode(), count, offset + _ARRAY_HEADER.size
        )
        offset += _ARRAY_HEADER.size + array.nbytes + -array.nbytes % 8
        arrays.append(array)
    return arrays
