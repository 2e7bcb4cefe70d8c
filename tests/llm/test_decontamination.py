"""Tests for benchmark decontamination, checked against an exhaustive n-gram lookup."""

import random
from hashlib import sha256

import pytest

from linkloom.llm.decontamination import benchmark_overlap, drop_contaminated
from linkloom.llm.queries import benchmark_contamination
from tests.llm import plain
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_edge_case_df,
    create_df,
    generate_text,
    read_texts,
)
from tests.support import rows

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark questions.
LONG_ITEM_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [
    (10, LONG_ITEM_TEXT),
    (9, LONG_ITEM_TEXT),
    (9, LONG_ITEM_TEXT),
    (3, "Café, s'il"),
    (None, "nameless item"),
    (4, None),
    (5, " ?! "),
]


def collect_overlap(spark, docs_df, items, **options) -> dict[int, tuple]:
    result = benchmark_overlap(
        docs_df, create_df(spark, items, BENCHMARK_SCHEMA), **options
    ).collect()
    return {
        doc_id: (num_words, num_matched, list(map(tuple, spans)), item_ids)
        for doc_id, num_words, num_matched, spans, item_ids in result
    }


def test_overlap_matches_expected_values(spark):
    texts = {
        1: "So: ONE, two; three four five six seven eight nine ten - no more",
        2: "two three four five six seven eight nine ten",
        3: "le café s il CAFÉ s il",
        4: "a nameless item",
        5: f"{generate_text(1, 150_000)} {LONG_ITEM_TEXT}",
        6: None,
        7: "",
    }
    assert collect_overlap(spark, create_edge_case_df(spark, texts), BENCHMARK) == {
        1: (13, 10, [(1, 11)], ["10", "9"]),
        2: (9, 0, [], []),
        3: (7, 3, [(1, 4)], ["3"]),
        4: (3, 2, [(1, 3)], []),
        5: (150_012, 12, [(150_000, 150_012)], ["10", "9"]),
        6: (0, 0, [], []),
        7: (0, 0, [], []),
    }


@pytest.mark.parametrize("gram_words", [1, 5])
def test_finds_all_matches_with_frequent_hash_ties(spark, gram_words):
    rng = random.Random(gram_words)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60))) for doc_id in range(80)
    }
    items = [
        (item_id, " ".join(rng.choices("ab", k=6 + item_id))) for item_id in range(12)
    ]
    expected = plain.compute_benchmark_overlap(texts, items)
    assert collect_overlap(
        spark, create_df(spark, texts.items()), items, gram_words=gram_words
    ) == {
        doc_id: (
            num_words,
            len(positions),
            plain.find_contiguous_ranges(positions),
            item_ids,
        )
        for doc_id, (num_words, positions, item_ids) in expected.items()
    }


def test_common_phrase_causes_no_false_positives(spark):
    phrase = "which one of the following statements is most true"
    items = [(item_id, f"q{item_id} {phrase} a{item_id}") for item_id in range(5000)]
    texts = {
        doc_id: f"d{doc_id} {phrase} {'e' if doc_id % 1000 else 'a'}{doc_id}"
        for doc_id in range(5000)
    }
    assert collect_overlap(spark, create_df(spark, texts.items()), items) == {
        doc_id: (11, 0, [], []) if doc_id % 1000 else (11, 10, [(1, 11)], [str(doc_id)])
        for doc_id in texts
    }


def test_drops_only_contaminated_documents(spark):
    docs_df = create_edge_case_df(spark, {1: LONG_ITEM_TEXT, 2: "clean", 3: None})
    clean_df = drop_contaminated(docs_df, create_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert rows(clean_df) == [
        (2, "clean", *CONFLICTING_COLUMNS),
        (3, None, *CONFLICTING_COLUMNS),
    ]


def test_handles_empty_corpus_or_benchmark(spark, no_docs):
    assert collect_overlap(spark, no_docs, BENCHMARK) == {}
    assert collect_overlap(spark, create_df(spark, [(1, LONG_ITEM_TEXT)]), []) == {
        1: (12, 0, [], [])
    }


def test_matches_reference_on_sample_corpus(spark, usual_dir):
    expected = plain.compute_benchmark_overlap(
        read_texts(usual_dir), read_texts(usual_dir, "benchmark").items()
    )
    assert any(positions for _, positions, _ in expected.values())
    assert rows(benchmark_contamination(spark, usual_dir)) == [
        (
            doc_id,
            num_words,
            len(positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (num_words, positions, item_ids) in sorted(expected.items())
    ]
