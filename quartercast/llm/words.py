"""Vectorised tokenisation and hashing of text batches, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.arrays import (
    to_string_array,
    from_string_array,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
)

WHITE_SPACE = string.whitespace.encode()
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_WINDOW_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """A batch of ``texts`` split into words. Null texts have no words. ``lower`` lowercases ASCII letters first.

    ``data`` holds the UTF-8 bytes of all texts, each newline-terminated, with text boundaries in ``text_offsets``.
    ``starts`` and ``ends`` are each word's byte offsets. ``offsets`` and ``counts`` give each text's range of words.
    """

    def __init__(
        self, texts: pa.Array, *, lower: bool = False, separators: bytes = WHITE_SPACE
    ):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_offsets = from_string_array(
            pc.ascii_lower(terminated) if lower else terminated
        )
        self.in_word = ~self.bytes_among(separators)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def bytes_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        return to_string_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        return span_hashes(self.data, self.starts, self.ends)

    def shingles(
        self, width: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order, and the shingle count per text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words yields a single shingle.
        """
        padded_starts = self.offsets[:-1] + np.arange(len(self.counts)) * (width - 1)
        padded_hashes = np.zeros(
            self.offsets[-1] + len(self.counts) * (width - 1), np.uint64
        )
        padded_hashes[concat_ranges(padded_starts, self.counts)] = self.hashes
        shingle_counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(keep_short))
        )
        return (
            window_hashes(padded_hashes, width)[
                concat_ranges(padded_starts, shingle_counts)
            ],
            shingle_counts,
        )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range ``[start, end)``, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    chunk_offsets = concat_ranges(8, tail_counts, 8)
    tail_chunks = (
        uint64_view[starts[span_ids] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64(tail_chunks ^ splitmix64(chunk_offsets.view(np.uint64))),
        counts_to_offsets(tail_counts),
        np.uint64,
    )
    return splitmix64(hashes + lengths.view(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive ``hashes``."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= _WINDOW_HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return splitmix64(combined)
