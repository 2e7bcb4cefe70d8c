"""Tests for token counts, token files and packing against full-text encoding with the tokenizers library."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from linkloom.llm import queries
from linkloom.llm.kernels.pretokens import CachingEncoder, split_pretokens
from linkloom.llm.packing import pack_documents
from linkloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import create_edge_case_df, generate_text, read_texts
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u1680\u2003\u205f\u3000\u0301aeΣİ東🙂1.,'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)
TEXTS = {
    7: "Hello  world,\n\nit's 2024 ",
    -2: "".join(EDGE_CASE_FRAGMENTS),
    3: None,
    4: "",
    8: " ",
}
TEXTS |= {5: generate_text(1, 30_000), 9: "=" * 5000}


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def ids_of(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def forgetful_encoder():
    return CachingEncoder(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8"),
        remembered=50,
    )


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=5))
def test_pretoken_encoding_matches_full_text_encoding(forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts), end_id=1)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        [*ids_of(text), 1] for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(edge_case_texts)
def test_normalizing_tokenizer_never_merges_across_pretokens(text):
    pretokens = split_pretokens(pa.array([text]))[0].to_pylist()
    assert list(
        chain(*(ids_of(pretoken, WORD_TOKENIZER) for pretoken in pretokens))
    ) == ids_of(text, WORD_TOKENIZER)


@pytest.mark.parametrize("common", [0, 100])
def test_token_counts_are_independent_of_common_pretoken_limit(spark, common):
    counts_df = count_tokens(
        create_edge_case_df(spark, TEXTS),
        resolve_tokenizer_path(WORD_TOKENIZER),
        common,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text, WORD_TOKENIZER)))
        for doc_id, text in TEXTS.items()
    ]
    assert rows(counts_df) == sorted(expected)


def test_token_lengths_query_matches_reference(spark, small_dir):
    lengths = {
        doc_id: len(ids_of(text, WORD_TOKENIZER))
        for doc_id, text in read_texts(small_dir).items()
    }
    actual = rows(
        queries.token_lengths(spark, small_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted(
        (doc_id, length, length > 2048) for doc_id, length in lengths.items()
    )


def build_expected_token_rows(texts: dict) -> list[tuple]:
    ids_by_doc = {doc_id: [*ids_of(texts[doc_id]), 2] for doc_id in sorted(texts)}
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), serialize_token_ids(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def test_token_files_round_trip_and_reject_corruption_and_overwrite(spark, tmp_path):
    output_dir = tmp_path / "token files [1]"
    texts = TEXTS | {doc_id: generate_text(doc_id, 20) for doc_id in range(10, 90)}
    write_token_files(
        create_edge_case_df(spark, texts),
        str(output_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
        file_tokens=300,
    )
    files = list((output_dir / "data").iterdir())
    # Simulate a partial file left behind by a failed task.
    (output_dir / "data" / "orphan.tok").write_bytes(b"half a file")
    assert rows(read_token_files(spark, str(output_dir))) == build_expected_token_rows(
        texts
    )

    frequencies = Counter(chain(*([*ids_of(text), 2] for text in texts.values())))
    ranking = (
        pq.read_table(output_dir / "ranking").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranking == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    assert (
        len(files) > 12
        and sum(file.stat().st_size for file in files) < 1.3 * frequencies.total()
    )

    # Truncate a file to simulate corruption.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_edge_case_df(spark, texts),
            str(output_dir),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            2,
        )


def test_token_file_index_query_matches_reference(spark, small_dir):
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in build_expected_token_rows(read_texts(small_dir))
    ]
    assert rows(queries.token_file_index(spark, small_dir)) == expected


def build_expected_chunks(texts: dict, max_length: int) -> list[tuple]:
    """Greedily split documents into power-of-two chunks, returned as (length, doc_id, start, ids, doc_tokens)."""
    chunks = []
    for doc_id, text in texts.items():
        ids, start = [*ids_of(text), 1], 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            chunks.append(
                (
                    length,
                    doc_id,
                    start,
                    serialize_token_ids(ids[start : start + length]),
                    len(ids),
                )
            )
            start += length
    return sorted(chunks)


def test_packed_sequences_are_partitioned_by_length(spark, tmp_path):
    pack_documents(
        create_edge_case_df(spark, TEXTS), resolve_tokenizer_path(BYTE_TOKENIZER), 1, 64
    ).write(str(tmp_path / "packed"))
    columns = "sequence_id", "offset", "length", "doc_id", "start", "ids", "doc_tokens"
    actual = rows(spark.read.parquet(str(tmp_path / "packed")), *columns)
    assert actual == [
        (sequence_id, 0, *chunk)
        for sequence_id, chunk in enumerate(build_expected_chunks(TEXTS, 64))
    ]
    assert (tmp_path / "packed" / "length=64").is_dir()


def test_packed_sequences_query_matches_reference(spark, small_dir):
    actual = rows(
        queries.packed_sequences(spark, small_dir),
        "length",
        "doc_id",
        "start",
        "ids_crc32",
        "doc_tokens",
    )
    chunks = build_expected_chunks(read_texts(small_dir), 2048)
    assert actual == [
        (*metadata, zlib.crc32(ids), doc_tokens)
        for *metadata, ids, doc_tokens in chunks
    ]


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path / "tokens"), resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert rows(read_token_files(spark, str(tmp_path / "tokens"))) == []
    assert rows(count_tokens(no_docs, resolve_tokenizer_path(WORD_TOKENIZER))) == []
    assert (
        rows(
            pack_documents(
                no_docs, resolve_tokenizer_path(BYTE_TOKENIZER), 1
            ).sequences()
        )
        == []
    )


def test_pack_documents_rejects_invalid_settings(no_docs):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(no_docs, resolve_tokenizer_path(BYTE_TOKENIZER), 1, 1000)
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(no_docs, resolve_tokenizer_path(WORD_TOKENIZER), 1)
