"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` starts at ``starts[i]`` and has ``counts[i]`` values ``step`` apart."""
    offsets = counts_to_offsets(counts) * step
    return np.arange(0, offsets[-1], step) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def split_segments(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split each segment into chunks of at most ``max_length``. Empty segments are dropped."""
    chunk_counts = -(-np.diff(offsets) // max_length)
    return np.append(concat_ranges(offsets[:-1], chunk_counts, max_length), offsets[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's last element, is at most ``limit``."""
    bounds = run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective mixer in which each input bit affects all output bits."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_string_array(
    data: np.ndarray | bytes, offsets: np.ndarray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow string or binary array from a byte buffer and offsets."""
    return pa.Array.from_buffers(
        arrow_type,
        len(offsets) - 1,
        [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)],
    )


def from_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    filled = strings.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(filled) + 1, 4 * filled.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TimeMajorLayout:
    """A time-major ordering for vectorizing a recurrence across variable-length sequences.

    ``values[order]`` holds the first element of every sequence, longest sequence first, then the second elements,
    and so on. ``first`` is the slice for the first time step.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.order = offsets[longest_first][
            concat_ranges(0, batch_sizes)
        ] + segment_ids(batch_sizes)
        self.first = slice(0, np.count_nonzero(lengths))
        self._bounds = memoryview(counts_to_offsets(batch_sizes))

    def steps(self, *, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) element slices for every time step after the first."""
        step_indices = range(len(self._bounds) - 2)
        for step in reversed(step_indices) if backwards else step_indices:
            prev_start, start, end = self._bounds[step : step + 3]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def restore(self, time_major: np.ndarray) -> np.ndarray:
        """Convert time-major values back to their original sequence-major order."""
        values = np.empty_like(time_major)
        values[self.order] = time_major
        return values
