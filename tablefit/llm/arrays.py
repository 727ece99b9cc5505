"""Helpers for segmented arrays: flat NumPy arrays within a task, Arrow binary values between tasks.

With one row per word, row overhead would dominate the shuffle. Tasks therefore emit one row per
destination, with all values for that destination packed into binary columns.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def assign_buckets(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit fingerprints into equal-width buckets and return the bucket indices."""
    return ((fingerprints >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, storing elements at their native width."""
    byte_offsets = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack a binary or string array into one flat NumPy array of `dtype`."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if len(packed) == 0:
        return np.empty(0, dtype)
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].view(dtype)


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack_binary`, but varint-encoded: seven data bits per byte, with a high continuation bit."""
    values = values.astype(np.uint64)
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_varints` into a flat array of 64-bit integers."""
    data = unpack_binary(packed, np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(indices):
        pending = np.flatnonzero(data[positions - 1] > 127)
        indices = indices[pending]
        positions = positions[pending] - 1
        values[indices] = values[indices] << 7 | data[positions] & 127
    return values
