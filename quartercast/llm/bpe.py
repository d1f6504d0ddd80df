"""Byte-level BPE encoding and decoding. The encoder uses a priority queue of merges over a linked list of symbols.

Token ids match those of the ``tokenizers`` library for the same file, with special token insertion, truncation and
padding disabled. Added tokens in the text, such as ``<|endoftext|>``, map to their ids. Null text is treated as
empty. Each row is encoded independently, regardless of its ``doc_id``, and no shuffle is required.
"""

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from quartercast.llm.arrays import (
    to_string_array,
    from_list_array,
    from_string_array,
    counts_to_offsets,
    batch_slices,
)
from quartercast.llm.documents import select_id_and_text
from quartercast.llm.tasks import BATCH_BYTES, map_documents, ship_library
from quartercast.llm.tokenizer_file import (
    ENCODING_BATCH_BYTES,
    CachedWordEncoder,
    broadcast_tokenizer,
)

# Merges only apply within a pre-token: a contraction or a run of letters, digits, other symbols or whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_UNICODE_PRETOKENIZER = Split(Regex(_PRETOKENIZE_PATTERN.pattern), "isolated")

_TOMBSTONE = -1


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens. Non-ASCII text uses ``tokenizers``, as letter and digit classes vary by Unicode version."""
    return (
        _PRETOKENIZE_PATTERN.findall(text)
        if text.isascii()
        else [pretoken for pretoken, _ in _UNICODE_PRETOKENIZER.pre_tokenize_str(text)]
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def merge_symbols(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties. ``merges`` maps an id pair to (rank, merged id).

    Each merge unlinks the right symbol and enqueues the two new pairs. Stale entries stay in the heap and are
    skipped when popped (lazy deletion), so n symbols take O(n log n) time.
    """
    symbols = [*symbols, _TOMBSTONE]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    queue = [
        (merge, left)
        for left, merge in enumerate(map(merges.get, zip(symbols, symbols[1:])))
        if merge
    ]
    heapq.heapify(queue)
    while queue:
        merge, left = heapq.heappop(queue)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        before = prev_index[left]
        after = next_index[right]
        merged_id = merge[1]
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_index[left], prev_index[after] = after, left
        if merge := merges.get((symbols[before], merged_id)):
            heapq.heappush(queue, (merge, before))
        if merge := merges.get((merged_id, symbols[after])):
            heapq.heappush(queue, (merge, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BytePairCodec:
    """Encodes and decodes Arrow arrays using the vocabulary and merges of a parsed tokenizer file."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._cache = CachedWordEncoder(
            lambda words: list(map(self._encode_word, words)), list(self._added)
        )

        id_to_bytes = {
            token_id: bytes(char_to_byte.get(char, 0) for char in token)
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        unknown_id = len(self._strings) - 1
        texts = []
        for batch_slice in batch_slices(counts, BATCH_BYTES):
            ids = id_lists[batch_slice].flatten().fill_null(unknown_id).to_numpy()
            data, offsets = from_string_array(
                self._strings.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
            )
            doc_buffers = np.split(
                data, offsets[counts_to_offsets(counts[batch_slice])[1:-1]]
            )
            texts.append(
                pa.array(
                    [
                        buffer.tobytes().decode(errors="replace")
                        for buffer in doc_buffers
                    ],
                    pa.string(),
                )
            )
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pretoken in _pretokenize(part):
                ids += merge_symbols(
                    [self._byte_ids[byte] for byte in pretoken.encode()], self._merges
                )
        return ids


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> BytePairCodec:
    """Return the codec, cached per Python worker so that its word cache is reused across tasks."""
    return BytePairCodec(json.loads(tokenizer_json))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens and token_ids."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode(batch: pa.RecordBatch) -> dict:
        ids = _get_codec(tokenizer.value).encode(batch["text"])
        return dict(
            doc_id=batch["doc_id"],
            n_tokens=ids.value_lengths().cast(pa.int64()),
            token_ids=ids,
        )

    schema = "doc_id long, n_tokens long, token_ids array<int>"
    return map_documents(select_id_and_text(docs), encode, schema, ENCODING_BATCH_BYTES)


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Round-trip each document, returning doc_id, n_tokens, packed_ids (little-endian uint32) and the decoded text.

    Encoding and decoding run in one step, so a task needs only one Python worker and one copy of the tokenizer.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def round_trip(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(tokenizer.value)
        id_lists = codec.encode(batch["text"])
        ids, offsets = from_list_array(id_lists)
        packed = to_string_array(ids.astype("<u4"), 4 * offsets, pa.binary())
        return dict(
            doc_id=batch["doc_id"],
            n_tokens=np.diff(offsets),
            packed_ids=packed,
            text=codec.decode(id_lists),
        )

    schema = "doc_id long, n_tokens long, packed_ids binary, text string"
    return map_documents(
        select_id_and_text(docs), round_trip, schema, ENCODING_BATCH_BYTES
    )


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode (doc_id, token_ids) rows to (doc_id, text). A null list decodes to an empty string."""
    ship_library(encoded.sparkSession)
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(tokenizer.value).decode(ids)

    return encoded.select("doc_id", decode("token_ids").alias("text"))
