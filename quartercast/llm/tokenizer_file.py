"""Broadcast byte-level BPE tokenizer files to executors, and cache encodings to avoid re-encoding repeated words."""

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from quartercast.llm.arrays import to_list_array, to_string_array, from_string_array
from quartercast.llm.words import WHITE_SPACE, span_hashes
from quartercast.sources.filesystem import read_text, get_size_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

ENCODING_BATCH_BYTES = 3 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_TRAILING_PUNCTUATION = b".,"
_WORDS_PER_BATCH = 2_000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the JSON text of a tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    A path without a scheme is local to the driver. Anything other than plain byte-level BPE is rejected.
    The file's truncation and padding settings are never applied.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
        )
    path = path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    if get_size_bytes(spark, uri) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    text = read_text(spark, uri)
    if unsupported := _find_unsupported_features(json.loads(text)):
        raise ValueError(
            f"{path} is not plain byte-level BPE; see its {', '.join(unsupported)}"
        )
    return spark.sparkContext.broadcast(text)


def _find_unsupported_features(spec: dict) -> list[str]:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "normalizer": spec["normalizer"] is None,
        "pre_tokenizer": pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and pre_tokenizer.get("use_regex", True),
        "model": model.get("type", "BPE") == "BPE"
        and not any(map(model.get, unsupported_options)),
        "added_tokens": not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in spec["added_tokens"]
        ),
    }
    return [component for component, is_supported in checks.items() if not is_supported]


class CachedWordEncoder:
    """Encodes texts word by word, caching token IDs for the first ``max_words`` words, which tend to be frequent.

    Byte-level BPE never merges across the boundary before the last whitespace character preceding a word (unless the
    word is an added token), or between a letter and a comma or full stop. Splitting there preserves the token IDs.
    ``encode_words`` must return one list of token IDs per input word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list],
        added_tokens: list[str],
        max_words: int = 1 << 20,
    ):
        def make_byte_mask(members: bytes) -> np.ndarray:
            return np.isin(np.arange(256), list(members))

        self._encode_words = encode_words
        self._max_words = max_words
        self._is_space = make_byte_mask(WHITE_SPACE)
        self._is_letter = make_byte_mask(string.ascii_letters.encode())
        self._opens_word = ~make_byte_mask(
            WHITE_SPACE
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in added_tokens)
        )
        self._closes_word = make_byte_mask(_TRAILING_PUNCTUATION) & ~make_byte_mask(
            "".join(added_tokens).encode()
        )
        # Each word hashes to a single slot that stores its cache row. Row 0 is the empty word and marks a free slot.
        self._slots = np.zeros(4 * max_words, np.int32)
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Null texts produce an empty list."""
        data, text_offsets = from_string_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[:-1] <= max(_TRAILING_PUNCTUATION))
        prev_bytes, current_bytes, next_bytes = (
            data.take(positions + shift) for shift in (-1, 0, 1)
        )
        is_word_start = self._is_space.take(current_bytes) & self._opens_word.take(
            next_bytes
        )
        is_boundary[positions] = is_word_start | (
            self._is_letter.take(prev_bytes) & self._closes_word.take(current_bytes)
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_string_array(data, boundaries, pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        data, bounds = from_string_array(words)
        slots = (
            span_hashes(data, bounds[:-1], bounds[1:]) % np.uint64(len(self._slots))
        ).view(np.int64)
        rows = self._slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)
        )
        is_free = rows[misses] == 0
        uncached = words.take(misses)
        id_arrays = [self._ids]
        for start in range(0, len(uncached), _WORDS_PER_BATCH):
            batch = [
                word.decode(errors="replace")
                for word in uncached[start : start + _WORDS_PER_BATCH].to_numpy(False)
            ]
            id_arrays.append(pa.array(self._encode_words(batch), self._ids.type))
        ids, rows[misses] = pa.concat_arrays(id_arrays), len(self._ids) + np.arange(
            len(uncached)
        )
        if len(self._words) <= self._max_words:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
            self._slots[slots[misses[is_free]]] = rows[misses[is_free]]
        return ids.take(rows)
