"""Tests for paragraph deduplication: known cases, an all-pairs reference and the passage removal guarantee."""

from collections import Counter
from textwrap import fill

import pytest

from linkloom.llm.paragraph_dedup import remove_repeated_paragraphs
from linkloom.llm.queries import paragraph_repeats
from tests.llm import plain
from tests.llm.support import (
    create_edge_case_df,
    replace_words,
    create_df,
    generate_text,
    read_texts,
    generate_words,
)
from tests.support import rows

PARAGRAPH = generate_text(1, 100)
PASSAGE = generate_text(2, 50)
FILLER = generate_text(3, 120_000)
# These edits break every 35-word sequence, so exact matching cannot detect the duplicates.
NEAR_DUPLICATE = replace_words(PARAGRAPH, 33, 66)
TRANSITIVE_DUPLICATE = replace_words(NEAR_DUPLICATE, 32, 65)
TEXTS = {
    1: f"title\n{PARAGRAPH}\n{PARAGRAPH}",
    2: f"before\n{NEAR_DUPLICATE}\nafter",
    3: TRANSITIVE_DUPLICATE,
    4: replace_words(PARAGRAPH, 10, 30, 50, 70, 90),
    5: f"{generate_text(4, 40)} {PASSAGE} {generate_text(5, 40)}",
    6: f"{FILLER} {PASSAGE.replace('a ', 'a' + chr(10))} end",
    **{7: "a short line", 8: "a short line", 9: None, 10: ""},
}
# Synthetic originals and their edited, rewrapped or embedded copies (copy ID = original ID + 10).
COPIED_TEXTS = {
    **{1: generate_text(11, 20), 11: f"{generate_text(11, 20)}\nown words"},
    **dict.fromkeys(
        [2, 12],
        f"{generate_text(12, 9)}\n{generate_text(13, 9)}\n\n{generate_text(14, 9)}",
    ),
    **{
        3: fill(PARAGRAPH, 60),
        13: f"{fill(NEAR_DUPLICATE, 75)}\n\n{fill(generate_text(15, 25), 75)}",
    },
    **{
        4: f"{generate_text(16, 70)} {PASSAGE} {generate_text(17, 70)}",
        14: f"{generate_text(18, 33)} {replace_words(PASSAGE, 25)} {generate_text(19, 41)}",
    },
    **{
        5: f"{generate_text(20, 300)}\n{generate_text(21, 300)}",
        15: f"{generate_text(20, 300)}\n{generate_text(22, 12)}\n{generate_text(21, 300)}",
    },
    **{
        6: f"{generate_text(23, 30)} dropped {generate_text(24, 30)}",
        16: f"{generate_text(25, 40)} {generate_text(23, 30)}\n{generate_text(24, 30)} end",
    },
    # Document 7 has only the middle of this passage, so its first and last words in document 27 match only document 17.
    7: f"{generate_text(27, 60)} {' '.join(generate_words(26, 52)[1:-1])} {generate_text(28, 60)}",
    8: f"{generate_text(29, 60)} {generate_text(30, 35)} {generate_text(31, 60)}",
    **{
        doc_id: f"{generate_text(doc_id + 20, 60)} {generate_text(26, 52)} {generate_text(doc_id + 50, 60)}"
        for doc_id in (17, 27)
    },
    18: f"{generate_text(32, 60)} {generate_text(30, 35)} {generate_text(33, 60)}",
}


@pytest.fixture(scope="module")
def pasted(spark):
    return dict(
        rows(
            remove_repeated_paragraphs(create_df(spark, COPIED_TEXTS.items())),
            "doc_id",
            "text",
        )
    )


@pytest.fixture(scope="module")
def cleaned(spark):
    result = remove_repeated_paragraphs(create_edge_case_df(spark, TEXTS)).collect()
    assert len(result) == len(TEXTS)
    return {row.doc_id: row for row in result}


def test_removes_near_duplicate_and_preserves_surrounding_text(cleaned):
    num_bytes = len(NEAR_DUPLICATE.encode())
    assert tuple(cleaned[2])[1:] == (
        num_bytes + 13,
        num_bytes,
        1,
        [(7, 7 + num_bytes)],
        "before\n\nafter",
    )


def test_removes_transitive_duplicates(cleaned):
    assert plain.cluster_by_jaccard(
        {1: plain.shingles(PARAGRAPH), 3: plain.shingles(TRANSITIVE_DUPLICATE)}, 80
    ) == {1: 1, 3: 3}
    assert cleaned[3].text == ""


def test_removes_multiline_passage_at_end_of_long_text(cleaned):
    assert cleaned[6].text.startswith(FILLER) and cleaned[6].text.endswith(" end")
    assert len(cleaned[6].text.split()) <= len(TEXTS[6].split()) - 35


def test_preserves_first_occurrences_and_dissimilar_short_or_null_texts(cleaned):
    for doc_id in (1, 4, 5, 7, 8, 9, 10):
        assert (
            cleaned[doc_id].text,
            cleaned[doc_id].n_removed,
            cleaned[doc_id].spans,
        ) == (TEXTS[doc_id], 0, [])


def test_removes_duplicate_short_paragraphs_and_merged_short_lines(pasted):
    assert (pasted[11], pasted[12]) == ("\nown words", "")


def test_removes_near_duplicate_regardless_of_line_wrapping(pasted):
    assert pasted[13] == f"\n\n{fill(generate_text(15, 25), 75)}"


def test_removes_edited_passage_within_line(pasted):
    assert pasted[14] == f"{generate_text(18, 33)}  {generate_text(19, 41)}"
    assert pasted[16] == f"{generate_text(25, 40)}  end"


def test_removes_entire_exact_duplicate_passage(pasted):
    assert pasted[27] == f"{generate_text(47, 60)}  {generate_text(77, 60)}"
    assert pasted[18] == f"{generate_text(32, 60)}  {generate_text(33, 60)}"


def test_preserves_originals_and_unique_text_between_duplicates(pasted):
    assert all(
        pasted[doc_id] == text for doc_id, text in COPIED_TEXTS.items() if doc_id < 10
    )
    assert pasted[15] == f"\n{generate_text(22, 12)}\n"


def test_handles_empty_input(no_docs):
    assert rows(remove_repeated_paragraphs(no_docs)) == []


def test_removes_only_duplicates_from_sample_corpus(spark, small_dir):
    texts = read_texts(small_dir)
    cleaned_texts = dict(rows(paragraph_repeats(spark, small_dir), "doc_id", "text"))
    paragraphs = [
        (doc_id, paragraph)
        for doc_id, text in texts.items()
        for paragraph in plain.split_paragraphs(text)
    ]
    groups = plain.cluster_by_jaccard(
        {entry: plain.shingles(entry[1]) for entry in paragraphs}, 80
    )
    duplicates = [
        entry for entry, canonical in groups.items() if canonical[0] < entry[0]
    ]
    assert duplicates and not any(
        paragraph in cleaned_texts[doc_id] for doc_id, paragraph in duplicates
    )

    retained_shingles = (
        plain.shingles(text, 50) & plain.shingles(texts[doc_id], 50)
        for doc_id, text in cleaned_texts.items()
    )
    assert (
        max(
            Counter(
                shingle
                for doc_shingles in retained_shingles
                for shingle in doc_shingles
                if len(shingle) == 50
            ).values()
        )
        == 1
    )

    ids_with_duplicates, seen = {doc_id for doc_id, _ in duplicates}, set()
    for doc_id, text in sorted(texts.items()):
        doc_shingles = plain.shingles(text, 35)
        assert not any(
            len(shingle) == 35
            for shingle in seen
            & doc_shingles
            & plain.shingles(cleaned_texts[doc_id], 35)
        )
        if (
            cleaned_texts[doc_id] != text
            and doc_id not in ids_with_duplicates
            and not seen & doc_shingles
        ):
            sources = (texts[source_id] for source_id in texts if source_id < doc_id)
            matched_positions = {
                i
                for source in sources
                for i in plain.find_similar_passage_positions(text, source)
            }
            assert matched_positions and cleaned_texts[doc_id].split() == [
                word
                for i, word in enumerate(text.split())
                if i not in matched_positions
            ]
        seen |= doc_shingles
