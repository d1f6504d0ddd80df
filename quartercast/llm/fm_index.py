"""A compressed FM-index over one shard's word sequences, used to compute matching statistics by backward search."""

import numpy as np

from quartercast.llm.arrays import counts_to_offsets, segment_ids, run_offsets

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.n_zeros = len(bits) - int(self._before[-1])

    def __len__(self) -> int:
        return self.n_zeros + int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree using less than entropy + 1 bits per symbol. Every symbol from 0 to the maximum must occur.

    Frequent symbols get short codes. The nodes of each level are concatenated into one bit vector, left children
    before right children, and codes that end at that level come last (Claude, Navarro and Ordonez, 2015).
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.maximum(1, np.ceil(np.log2(len(sequence) / counts))).astype(
            np.int8
        )
        self._paths = np.zeros(len(counts), np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(self._depths.max()):
            leaf_symbols = np.flatnonzero(self._depths == level + 1)
            children = np.concatenate([nodes, nodes | (1 << level)])
            nodes, self._paths[leaf_symbols] = np.split(
                children, [len(children) - len(leaf_symbols)]
            )
            nodes = nodes[: len(counts)]

        self.levels = []
        codes = self._paths[sequence]
        for level in range(self._depths.max()):
            is_right = (codes & (1 << level)).astype(bool)
            self.levels.append(BitVector(is_right))
            codes = np.concatenate(
                [codes.compress(~is_right), codes.compress(is_right)]
            )
            codes = codes[: counts[self._depths > level + 1].sum()]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        depth_order = np.argsort(-depths, kind="stable")
        codes = self._paths[symbols[depth_order]]
        cursors = positions.take(depth_order, axis=1)
        for level, n_active in enumerate(
            len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        ):
            bits = self.levels[level]
            active_cursors = cursors[:, :n_active]
            n_ones = bits.rank(active_cursors)
            active_cursors -= n_ones
            active_cursors += ((codes[:n_active] >> level) & 1) * (
                bits.n_zeros + n_ones - active_cursors
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[:, depth_order] = cursors
        return leaf_positions


class FMIndex:
    """An FM-index for patterns of up to ``depth`` symbols. Every symbol from 0 to the maximum must occur in the input.

    Stores the Burrows-Wheeler transform as a wavelet tree, along with the parent of each suffix array interval.
    The text and the suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int):
        self.depth = depth
        self._separator = int(symbols.max(initial=-1)) + 1
        text = np.insert(symbols.astype(np.int64), offsets[1:], self._separator)
        suffix_array, self._common = _sort_suffixes(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._smaller = counts_to_offsets(np.bincount(text))
        self._enclosing = np.repeat(
            np.array([[0], [len(text)]], np.int32), len(text) + 1, axis=1
        )
        for length in range(1, depth):
            boundaries = np.flatnonzero(self._common < length)
            interior = np.flatnonzero(self._common == length)
            next_idx = np.searchsorted(boundaries, interior)
            self._enclosing[:, interior] = (
                boundaries[next_idx - 1],
                boundaries[next_idx],
            )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match starting at each query position that occurs at least ``min_count`` times in the index.

        Returns the match lengths, capped at ``depth``, and the first row of each match's suffix array interval. Matches
        of equal length are identical if and only if their rows are equal. All sequences are scanned backwards as a
        batch. A match that cannot be extended falls back to its parent interval (Ohlebusch, Gog and Kuegel, 2010).
        """
        lengths, rows = np.zeros((2, len(symbols)), np.int64)
        non_empty = np.flatnonzero(np.diff(offsets))
        start, position = offsets[non_empty], offsets[non_empty + 1] - 1
        length = np.zeros(len(non_empty), np.int64)
        bounds = self._enclosing.take(length, axis=1).astype(np.int64)
        while len(position):
            symbol = np.minimum(symbols[position], self._separator)
            next_bounds = self._smaller[symbol] + self._transform.rank(symbol, bounds)
            matched = (next_bounds[1] - next_bounds[0] >= min_count) & (
                symbol < self._separator
            )
            bounds, length = np.where(matched, next_bounds, bounds), length + matched
            lengths[position], rows[position] = length, bounds[0]
            position = position - (matched | (length == 0))
            self._cut_back(
                np.flatnonzero(~matched | (length == self.depth)),
                matched,
                bounds,
                length,
            )
            active = np.flatnonzero(position >= start)
            start, position, length, bounds = (
                array.take(active, -1) for array in (start, position, length, bounds)
            )
        return lengths, rows

    def _cut_back(
        self,
        indices: np.ndarray,
        matched: np.ndarray,
        bounds: np.ndarray,
        length: np.ndarray,
    ) -> None:
        """Truncate matches from the right: by one symbol at maximum depth, otherwise until the interval widens."""
        low, high = bounds.take(indices, axis=1)
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        length[indices] = np.where(
            matched[indices], self.depth - 1, self._common[boundary]
        )
        use_parent = length[indices] == self._common[boundary]
        bounds[:, indices[use_parent]] = self._enclosing.take(
            boundary[use_parent], axis=1
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    Also returns the longest common prefix (LCP) length at each boundary between rows, capped at ``depth``.
    """
    size = len(text)
    padding = np.zeros(4 * depth, np.int32)
    ranks = [np.concatenate([text + 1, padding], dtype=np.int32)]
    for level in range(depth.bit_length()):
        keys = (ranks[-1][:size].astype(np.int64) << 32) | ranks[-1][1 << level :][
            :size
        ]
        suffix_array = np.argsort(keys)
        ranks.append(np.zeros_like(ranks[0]))
        ranks[-1][suffix_array] = (
            segment_ids(np.diff(run_offsets(keys[suffix_array]))) + 1
        )
    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(depth.bit_length())):
        same_rank = ranks[level].take(suffix_array[:-1] + lcp) == ranks[level].take(
            suffix_array[1:] + lcp
        )
        lcp += same_rank * (1 << level)
    return suffix_array, np.pad(np.minimum(lcp, depth), 1).astype(
        np.min_scalar_type(depth)
    )
