"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

from pyspark.sql.functions import length

from linkloom.llm.kernels.spill import SpillManager
from linkloom.llm.queries import substring_repeats
from linkloom.llm.suffix_dedup import (
    PartitionSizes,
    remove_repeated_substrings,
    repeated_substrings,
)
from tests.llm import plain
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_edge_case_df,
    create_df,
    generate_text,
    collect_spans_by_id,
    read_texts,
)
from tests.support import rows

FIFTY_BYTE_TEXT = "".join(map(chr, range(48, 98)))


def test_duplicate_spans_match_hand_computed_values(spark):
    long_text = generate_text(1, 100_000)
    texts = {
        **{
            1: f"<{FIFTY_BYTE_TEXT}>{FIFTY_BYTE_TEXT}",
            2: f"..{FIFTY_BYTE_TEXT}..",
            3: f"..{FIFTY_BYTE_TEXT[:49]}..",
            4: FIFTY_BYTE_TEXT * 2,
        },
        # A match that spans a document boundary does not count as a duplicate.
        **{5: "u" * 30, 6: "v" * 30, 7: "u" * 30 + "v" * 30},
        **{-8: "z" * 50, 9: "z" * 9000, 10: None, 11: "", 12: long_text, 13: long_text},
    }
    expected = {
        2: [(2, 52)],
        4: [(0, 100)],
        3: [(0, 51)],
        9: [(0, 9000)],
        13: [(0, len(long_text.encode()))],
    }
    assert (
        collect_spans_by_id(repeated_substrings(create_edge_case_df(spark, texts)))
        == expected
    )


def test_spans_match_reference_when_small_shards_spill_and_overflow(spark, tmp_path):
    rng = random.Random(2)
    shared_text = generate_text(2, 4)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(400))) for doc_id in range(40)
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 3)}{shared_text}{generate_text(-doc_id - 1, 3)}"
        for doc_id in range(40, 140)
    }
    spans_df = repeated_substrings(
        create_df(spark, texts.items()),
        17,
        PartitionSizes(100, 2000, 3000),
        SpillManager(str(tmp_path), 512, 256),
    )
    assert collect_spans_by_id(spans_df) == {
        doc_id: spans
        for doc_id, spans in plain.find_duplicate_byte_spans(texts, 17).items()
        if spans
    }


def test_substring_removal_preserves_character_boundaries_and_other_columns(spark):
    # In UTF-8, ä and Ĥ share their last byte, and é and è share their first byte.
    docs_df = create_edge_case_df(
        spark,
        {
            1: f"ä{FIFTY_BYTE_TEXT}é",
            2: f"Ĥ{FIFTY_BYTE_TEXT}è",
            3: FIFTY_BYTE_TEXT,
            4: None,
            5: "",
        },
    )
    assert rows(
        remove_repeated_substrings(docs_df.withColumn("n_chars", length("text")))
    ) == [
        (1, f"ä{FIFTY_BYTE_TEXT}é", *CONFLICTING_COLUMNS, 52),
        (2, "Ĥè", *CONFLICTING_COLUMNS, 2),
        (4, None, *CONFLICTING_COLUMNS, None),
        (5, "", *CONFLICTING_COLUMNS, 0),
    ]


def test_returns_no_spans_for_unique_or_empty_input(spark, no_docs):
    assert rows(repeated_substrings(create_df(spark, [(1, FIFTY_BYTE_TEXT)]))) == []
    assert rows(repeated_substrings(no_docs)) == []


def test_substring_repeats_query_matches_reference(spark, usual_dir):
    texts, expected = read_texts(usual_dir), []
    for doc_id, spans in plain.find_duplicate_byte_spans(texts).items():
        size = len(texts[doc_id].encode())
        remaining_bytes = plain.remove_spans(texts[doc_id], spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert rows(substring_repeats(spark, usual_dir)) == expected
