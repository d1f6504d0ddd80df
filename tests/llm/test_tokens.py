"""Tests for BPE and token files, using the ``tokenizers`` library on whole texts as the reference."""

import hashlib
import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quartercast.llm import queries
from quartercast.llm.bpe import BytePairCodec, decode_documents, encode_documents
from quartercast.llm.token_files import (
    ParquetLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from quartercast.llm.tokenizer_file import CachedWordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings

FRAGMENTS = [*"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<1٣é漢🙂\x00"]
FRAGMENTS += ["'s", "'ll", "the", "Hello", "<|endoftext|>", "<|end"]
TRICKY_TEXTS = EDGE_CASE_TEXTS + [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 50)) for seed in range(1500)
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_texts_match_reference_encoding_and_round_trip(spark, library):
    rows = [*enumerate(TRICKY_TEXTS), (None, "twice"), (None, "twice")]
    encoded = encode_documents(with_clashing_columns(make_documents_df(spark, rows)))
    assert_same_rows(
        encoded.drop("n_tokens"),
        [(doc_id, encode_token_ids(library, text)) for doc_id, text in rows],
    )
    assert_same_rows(
        decode_documents(encoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_pretokenization_of_recent_unicode_matches_reference(library, tokenizer_file):
    """An apostrophe starts a contraction after a letter or digit, but is grouped with any other preceding symbol."""
    code_points = [*range(0x80, 0x2200), *range(0x10000, 0x34000, 7)]
    texts = [
        " ".join(f"{chr(code_point)}'s" for code_point in code_points[offset::50])
        for offset in range(50)
    ]
    codec = BytePairCodec(json.loads(tokenizer_file.read_text()))
    assert codec.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, library):
    id_lists = [
        random.Random(seed).choices([*range(90, 260), 50_256, 60_000], k=seed % 9)
        for seed in range(400)
    ]
    encoded = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None)], "doc_id long, token_ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_same_rows(decode_documents(encoded), [*enumerate(expected), (-1, "")])


def test_full_cache_does_not_change_token_ids(library):
    encoder = CachedWordEncoder(
        lambda words: [encode_token_ids(library, word) for word in words],
        ["<|endoftext|>"],
        max_words=30,
    )
    for texts in (TRICKY_TEXTS[:300], TRICKY_TEXTS[200:500], []):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            encode_token_ids(library, text) for text in texts
        ]


def test_ignores_truncation_and_rejects_unsupported_tokenizers(
    spark, library, tokenizer_file, tmp_path
):
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "cut.json").write_text(
        json.dumps(json.loads(tokenizer_file.read_text()) | {"truncation": truncation})
    )
    docs = make_documents_df(spark, [(1, "more than two tokens")])
    expected = encode_token_ids(library, "more than two tokens")
    assert (
        encode_documents(docs, str(tmp_path / "cut.json")).first().token_ids == expected
    )
    write_token_files(docs, str(tmp_path / "out"), str(tmp_path / "cut.json"), end_id=7)
    assert read_token_files(spark, str(tmp_path / "out")).first().token_ids == [
        *expected,
        7,
    ]
    with pytest.raises(ValueError, match="not plain byte-level BPE"):
        encode_documents(docs, str(tokenizer_file.with_name("word_bpe_49k.json")))


def test_round_trip_and_index_checksums_match_reference(spark, library, any_corpus):
    expected_round_trips = []
    expected_index = []
    offset = 0
    for doc_id, text in sorted(read_texts(any_corpus).items()):
        ids = np.array([*encode_token_ids(library, text), 0], "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids[:-1], (text or "").encode())
        )
        expected_round_trips.append((doc_id, len(ids) - 1, *digests))
        expected_index.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_round_trip(spark, any_corpus), expected_round_trips)
    assert_same_rows(queries.token_file_index(spark, any_corpus), expected_index)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_requested_layout_and_support_range_reads(
    spark, library, tmp_path, encoding, stored_as
):
    rows = [
        (seed // 2 * 2, " ".join(generate_words(seed // 2, 150))) for seed in range(600)
    ]
    rows += [*enumerate(TRICKY_TEXTS, start=1000), (None, "last")]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs = with_clashing_columns(make_documents_df(spark, rows))
        write_token_files(
            docs,
            str(tmp_path),
            layout=ParquetLayout(encoding, row_group_bytes=30_000, page_bytes=4000),
        )

    files = sorted(tmp_path.glob("tokens/*.parquet"))
    stream = [
        token for _, text in rows for token in [*encode_token_ids(library, text), 0]
    ]
    assert [
        token
        for file in files
        for ids in pq.read_table(file)["token_ids"].to_pylist()
        for token in ids
    ] == stream
    metadata = pq.read_metadata(files[0])
    id_chunk = metadata.row_group(0).column(0)
    token_chunk = metadata.row_group(0).column(4)
    assert len(files) > 1 and metadata.num_row_groups > 1
    assert (
        id_chunk.has_column_index
        and token_chunk.has_offset_index
        and stored_as in " ".join(token_chunk.encodings)
    )

    for start, end in [
        (0, 1),
        (5, 5),
        (1000, 1700),
        (77, len(stream) - 3),
        (len(stream) - 1, len(stream) + 9),
    ]:
        segments = (
            read_token_range(spark, str(tmp_path), start, end)
            .orderBy("start")
            .collect()
        )
        assert [token for segment in segments for token in segment.token_ids] == stream[
            start:end
        ]


def test_metadata_read_pushes_down_filter_and_prunes_token_ids_on_empty_files(
    spark, tmp_path, capsys
):
    write_token_files(make_documents_df(spark, []), str(tmp_path))
    metadata_df = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 3")
        .select("start", "n_tokens")
    )
    metadata_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,3)" in plan and "token_ids" not in plan
    assert (
        metadata_df.collect()
        == encode_documents(make_documents_df(spark, [])).collect()
        == []
    )
