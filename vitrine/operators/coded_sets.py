"""Task-local helpers for sorted sets of integer codes, stored as one flat array plus an array of set sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list column, which must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def sizes_to_starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes_to_starts(sizes), sizes)


def iter_batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose sizes total at most `max_batch_size`. An oversized item gets its own slice."""
    start, end_offsets = 0, np.cumsum(sizes)
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_batch_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def pack(lists: pa.Array) -> pa.Array:
    """Delta-encode each non-empty set as varints: seven data bits per byte, with the high bit marking the last byte."""
    codes, sizes = flatten(lists)
    deltas = np.diff(codes, prepend=0)
    starts = sizes_to_starts(sizes)
    deltas[starts] = codes[starts]
    byte_widths = 1 + np.searchsorted(128 ** np.arange(1, 9), deltas, "right")
    data = (
        np.repeat(deltas, byte_widths)
        >> 7 * spans(np.zeros_like(byte_widths), byte_widths)
        & 127
    ).astype(np.uint8)
    data[np.cumsum(byte_widths) - 1] |= 128
    offsets = np.append(sizes_to_starts(byte_widths)[starts], len(data)).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def unpack(packed: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode the output of `pack` into a flat array of codes."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    positions = np.flatnonzero(data >= 128)
    deltas = (data[positions] & 127).astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] < 128)
    while len(pending):
        positions[pending] -= 1
        deltas[pending] = deltas[pending] << 7 | data[positions[pending]]
        pending = pending[data[positions[pending] - 1] < 128]
    starts = sizes_to_starts(sizes)
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas)
