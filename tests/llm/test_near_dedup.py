"""Tests for near-duplicate document detection, checked against all-pairs Jaccard similarity."""

import random

from linkloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from linkloom.llm.queries import near_duplicates
from tests.llm import plain
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_edge_case_df,
    replace_words,
    create_df,
    generate_text,
    read_texts,
)
from tests.support import rows


def test_groups_match_expected_values(spark):
    long_text = generate_text(2, 120_000)
    texts = {
        # Jaccard 17/20 equals the threshold and 14/17 is below it. The 23- and 17-shingle texts link only via the 20-shingle text.
        **{
            1: generate_text(1, 27),
            2: generate_text(1, 24),
            3: generate_text(1, 21),
            4: generate_text(1, 18),
        },
        **{5: "Two  WORDS", 6: "two\twords\n", 7: "É", 8: "é"},
        **{9: None, 10: "", 11: " \n", 12: ""},
        **{
            13: long_text,
            -14: replace_words(long_text, 7, 119_999),
            15: long_text[: len(long_text) // 2],
        },
    }
    groups = {
        row[0]: row[1:3]
        for row in rows(near_duplicate_groups(create_edge_case_df(spark, texts)))
    }
    assert [groups[doc_id] for doc_id in range(1, 5)] == [
        (23, 1),
        (20, 1),
        (17, 1),
        (14, 4),
    ]
    assert [groups[doc_id] for doc_id in range(5, 9)] == [
        (1, 5),
        (1, 5),
        (1, 7),
        (1, 8),
    ]
    assert [groups[doc_id] for doc_id in range(9, 13)] == [
        (0, 9),
        (0, 10),
        (0, 11),
        (0, 12),
    ]
    assert (groups[13], groups[-14], groups[15][1], len(groups)) == (
        (119_996, -14),
        (119_996, -14),
        15,
        15,
    )


def test_finds_all_duplicates_among_many_loosely_similar_texts(spark):
    rng = random.Random(3)
    base_text = generate_text(3, 120)
    texts = {
        doc_id: replace_words(
            base_text, *rng.sample(range(0, 120, 6), rng.randint(1, 4))
        )
        for doc_id in range(150)
    }
    texts |= {
        doc_id: f"{base_text} {generate_text(doc_id, 30)}" for doc_id in range(150, 200)
    }
    texts |= dict.fromkeys(range(200, 300), texts[7])
    expected = plain.find_near_duplicates(texts)
    assert 60 < sum(is_canonical for *_, is_canonical in expected) < 190
    assert (
        rows(near_duplicate_groups(create_df(spark, texts.items()), slice_bytes=16_000))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 100)
    deduplicated_df = drop_near_duplicates(
        create_edge_case_df(
            spark, {3: text, 2: replace_words(text, 50), 5: None, 6: None}
        )
    )
    assert rows(deduplicated_df) == [
        (2, replace_words(text, 50), *CONFLICTING_COLUMNS),
        (5, None, *CONFLICTING_COLUMNS),
        (6, None, *CONFLICTING_COLUMNS),
    ]


def test_handles_empty_input(no_docs):
    assert rows(near_duplicate_groups(no_docs)) == []


def test_matches_reference_on_sample_corpus(spark, usual_dir):
    assert rows(near_duplicates(spark, usual_dir)) == plain.find_near_duplicates(
        read_texts(usual_dir)
    )
