"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pyarrow.compute as pc

import corpus_pipeline
from quartercast.llm.bpe import decode_documents
from quartercast.llm.documents import read_corpus_table
from quartercast.sources.scratch import materialize
from tests.llm.corpus import (
    replace_random_words,
    generate_words,
    table,
    with_clashing_columns,
    words,
    write_corpus,
)

ITEM = generate_words(900, 30)
PASSAGE = generate_words(901, 60)
CLEAN_DOCS = {doc_id: generate_words(doc_id, 150) for doc_id in range(40)} | {
    40: generate_words(40, 150) + PASSAGE,
    41: generate_words(41, 30_000),
}
INJECTED_DOCS = {
    50: [f"{word}### |" for word in generate_words(50, 100)],
    51: CLEAN_DOCS[1],
    52: replace_random_words(CLEAN_DOCS[2], seed=1, edits=2),
    53: ["first", *PASSAGE, *generate_words(53, 150)],
    54: generate_words(54, 80) + ITEM + generate_words(55, 80),
}


def write_input_tables(output_dir, rows) -> str:
    docs = table(rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    return write_corpus(
        output_dir,
        documents=docs,
        benchmark=pa.table({"item_id": [0], "text": [" ".join(ITEM)]}),
    )


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    rows = [
        (doc_id, " ".join(doc_words))
        for doc_id, doc_words in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    tables_dir = write_input_tables(
        tmp_path,
        [
            *rows,
            rows[0],
            (60, None),
            (61, ""),
            (None, " ".join(generate_words(62, 50))),
        ],
    )
    docs_df = with_clashing_columns(read_corpus_table(spark, tables_dir, "documents"))
    input_dtypes = docs_df.dtypes
    remaining_ids = {*CLEAN_DOCS, *INJECTED_DOCS, 60, 61, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [{50, 60, 61}, {51, 52}, set(), {54}, set()],
        strict=True,
    ):
        assert (
            docs_df.dtypes == input_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, tables_dir)),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    expected = CLEAN_DOCS | {
        53: ["first", *generate_words(53, 150)],
        None: generate_words(62, 50),
    }
    assert docs_df.count() == len(expected)
    assert {
        doc_id: words(text) for doc_id, text in decode_documents(docs_df).collect()
    } == expected


def test_cli_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--tables",
            write_input_tables(tmp_path, []),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (output_df.columns, output_df.count()) == (
        ["doc_id", "n_tokens", "token_ids"],
        0,
    )
