"""End-to-end pipeline tests on a corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from linkloom.sources.workspace import materialize
from tests.llm.support import replace_words, create_df, generate_text
from tests.support import rows

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, spans string"
)
# Synthetic benchmark question.
QUESTION = "which of the four rivers runs through the oldest town of all"
PASSAGE = generate_text(50, 60)
TEXTS = {
    **{doc_id: generate_text(doc_id, 100) for doc_id in range(10)},
    **{10: None, 11: "", 12: "404 – 500"},
    **{13: generate_text(0, 100), 14: replace_words(generate_text(1, 100), 30, 60)},
    **{
        15: f"{generate_text(15, 60)}({PASSAGE})",
        16: f"{generate_text(16, 60)}[{PASSAGE}]",
    },
    17: f"{generate_text(17, 60)} {QUESTION}",
    18: generate_text(18, 100_000),
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    input_rows = [
        (doc_id, text, None if doc_id == 5 else "xx", None, len(text or ""), "own")
        for doc_id, text in TEXTS.items()
    ]
    docs_df = create_df(
        spark, [*input_rows, input_rows[3], (None, *input_rows[4][1:])], DOCUMENT_SCHEMA
    )
    expected = {row[0]: row for row in input_rows}
    deduplicated_text = f"{generate_text(16, 60)}[]"
    deduplicated_row = (
        16,
        deduplicated_text,
        "xx",
        None,
        len(deduplicated_text),
        "own",
    )
    expected_changes = [
        dict.fromkeys([10, 11, 12]),
        dict.fromkeys([13, 14]),
        {16: deduplicated_row},
        {17: None},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        expected |= change
        assert docs_df.dtypes == input_dtypes and rows(docs_df) == list(
            filter(None, expected.values())
        )
    packed_lengths_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert [
        (doc_id, doc_tokens == packed_tokens)
        for doc_id, doc_tokens, packed_tokens in rows(packed_lengths_df)
    ] == [(doc_id, True) for doc_id in (*range(10), 15, 16, 18)]


def test_handles_empty_corpus(spark, folder):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert rows(packed_df) == []
