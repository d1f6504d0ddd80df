"""Per-line text statistics used to distinguish prose from low-quality content."""

import string

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import (
    to_string_array,
    segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
)
from quartercast.llm.words import WHITE_SPACE, Words

REPEAT_WIDTH = 5

# Lead bytes of non-ASCII UTF-8 characters. These characters count as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTER_BYTES = string.ascii_letters.encode() + _UTF8_LEAD_BYTES
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, WHITE_SPACE) + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": _LETTER_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}

COUNT_COLUMNS = (
    "n_lines",
    "n_words",
    *_CHARACTER_CLASSES,
    "n_letterless_words",
    "n_echo_words",
    "n_repeat_words",
    "n_dup_lines",
)


def count_lines(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the ``COUNT_COLUMNS`` values for each non-blank line, and the per-text offsets into those lines.

    ``n_echo_words`` counts words that equal the previous word. ``n_repeat_words`` counts words covered by an n-gram
    of ``REPEAT_WIDTH`` words that occurs at least twice in the text. ``n_dup_lines`` flags lines that equal an
    earlier line in the same text.
    """
    words = Words(texts)
    byte_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    word_offsets = np.searchsorted(words.starts, byte_offsets)
    line_offsets = np.searchsorted(byte_offsets, words.text_offsets)

    counts = {
        name: segment_sums(words.bytes_among(char_class), byte_offsets, np.int32)
        for name, char_class in _CHARACTER_CLASSES.items()
    }
    has_letter = np.logical_or.reduceat(words.bytes_among(_LETTER_BYTES), words.starts)
    counts |= {
        "n_lines": np.ones(len(byte_offsets) - 1, np.int64),
        "n_words": np.diff(word_offsets),
        "n_letterless_words": segment_sums(~has_letter, word_offsets),
        "n_echo_words": segment_sums(
            _flag_consecutive_duplicate_words(words), word_offsets
        ),
        "n_repeat_words": segment_sums(_flag_repeated_ngram_words(words), word_offsets),
        "n_dup_lines": _flag_duplicate_lines(
            to_string_array(words.data, byte_offsets), line_offsets
        ),
    }
    non_blank_lines = np.flatnonzero(counts["n_words"])
    return {
        name: counts[name][non_blank_lines] for name in COUNT_COLUMNS
    }, np.searchsorted(non_blank_lines, line_offsets)


def _flag_consecutive_duplicate_words(words: Words) -> np.ndarray:
    is_duplicate = words.hashes == np.roll(words.hashes, 1)
    is_duplicate[words.offsets[:-1][words.counts > 0]] = False
    return is_duplicate


def _flag_repeated_ngram_words(words: Words) -> np.ndarray:
    shingles, counts = words.shingles(REPEAT_WIDTH)
    keys = shingles + np.repeat(
        splitmix64(np.arange(len(counts), dtype=np.uint64)), counts
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = concat_ranges(words.offsets[:-1], counts)[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WIDTH):
        in_repeated_ngram[starts + offset] = True
    return in_repeated_ngram


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    keys = (
        segment_ids(np.diff(offsets)) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), np.int64)
    is_duplicate[np.unique(keys, return_index=True)[1]] = 0
    return is_duplicate
