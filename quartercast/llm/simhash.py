"""SimHash fingerprints for word windows, and an index for searching them by Hamming distance."""

import numpy as np

from quartercast.llm.arrays import counts_to_offsets, batch_slices, concat_ranges

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PAIRS_PER_BATCH = 1 << 20


class WindowHasher:
    """Stores weighted prefix sums for each of the 64 hash bits, so fingerprinting a window takes one subtraction.

    The counters are just wide enough for a window of ``longest`` words and are summed as packed 64-bit integers.
    Prefix sums overflow into adjacent counters, but the overflow cancels out on subtraction.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, longest: int):
        self._counter = np.min_scalar_type(longest * int(weights.max(initial=1)))
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(self._counter, copy=False)
            .view(np.uint64)
        )
        votes = votes.reshape(len(hashes), 8 * self._counter.itemsize)
        votes *= weights.astype(np.uint64)[:, None]
        self._votes = np.zeros((len(hashes) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes, axis=0, out=self._votes[1:])
        self._weights = counts_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the SimHash of the ``size`` words at each start. A bit is set if it has over half the total weight."""
        votes = self._votes.take(starts + size, axis=0)
        votes -= self._votes.take(starts, axis=0)
        half_weight = (
            (self._weights[starts + size] - self._weights[starts]) >> 1
        ).astype(self._counter)
        return np.packbits(
            (votes.view(self._counter) > half_weight[:, None]).ravel()
        ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with one table per 16-bit block of a 64-bit fingerprint.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in at least one block. Each fingerprint is
    indexed under all block values within that distance of its own, so one lookup per block finds every such pair.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            postings = np.argsort(neighbours, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    postings.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return the distinct (query index, fingerprint index) pairs within the Hamming radius."""
        pairs = [np.empty((0, 2), np.int64)]
        for block, (occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            values = block[hits]
            starts = offsets.take(values)
            counts = offsets[1:].take(values) - starts
            for chunk in batch_slices(counts, _PAIRS_PER_BATCH):
                query_ids = np.repeat(hits[chunk], counts[chunk])
                candidate_ids = postings.take(
                    concat_ranges(starts[chunk], counts[chunk])
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_ids) ^ self._fingerprints.take(candidate_ids)
                    )
                    <= self._radius
                )
                pairs.append(
                    np.column_stack([query_ids[is_match], candidate_ids[is_match]])
                )
        return np.unique(np.concatenate(pairs), axis=0)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
