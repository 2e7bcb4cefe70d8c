"""Tests for Hilbert curve sharding: shard balance, slot assignment and locality for data skipping."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from linkloom.llm.corpus import text_size
from linkloom.llm.queries import curve_shards
from linkloom.llm.sharding import assign_shards, write_shards
from tests.llm.support import create_edge_case_df, create_df, read_texts
from tests.support import rows


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_grid_shards_are_square_regardless_of_value_spacing(spark, tmp_path):
    grid = [
        (8 * x + y, "text", "abcdefgh"[x], 10**y if y else None)
        for x, y in product(range(8), repeat=2)
    ]
    docs_df = create_df(
        spark, grid, "doc_id long, text string, size string, count long"
    )
    write_shards(
        docs_df, assign_shards(docs_df, ["size", "count"], 16), str(tmp_path / "shards")
    )
    tiles_by_shard = defaultdict(set)
    for shard, doc_id in rows(
        spark.read.parquet(str(tmp_path / "shards")), "shard", "doc_id"
    ):
        tiles_by_shard[shard].add((doc_id // 16, doc_id % 8 // 2))
    assert {
        shard: len(tiles) for shard, tiles in tiles_by_shard.items()
    } == dict.fromkeys(range(16), 1)


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_with_ties_nulls_and_long_text(spark, balance):
    texts = dict.fromkeys(range(100), "the same") | {
        doc_id: "é" * doc_id for doc_id in range(100, 160)
    }
    docs_df = create_edge_case_df(
        spark, texts | {200: None, 201: "", 202: "long " * 300}
    )
    assignments = rows(
        assign_shards(docs_df, ["shard", text_size()], 7, balance),
        "doc_id",
        "size",
        "shard",
        "slot",
    )
    assert [row[:2] for row in assignments[-4:]] == [
        (159, 319),
        (200, 1),
        (201, 1),
        (202, 1501),
    ] and len(assignments) == 163
    assert_contiguous_slots([row[2:] for row in assignments])
    weights = [
        (shard, size if balance == "bytes" else 1) for _, size, shard, _ in assignments
    ]
    loads = [
        sum(weight for assigned_shard, weight in weights if assigned_shard == shard)
        for shard in range(7)
    ]
    assert all(
        abs(load - sum(loads) / 7) < max(weight for _, weight in weights)
        for load in loads
    )


def test_handles_empty_input_and_fewer_documents_than_shards(spark, no_docs):
    assert rows(assign_shards(no_docs, ["source", "lang"], 4)) == []
    assert rows(
        assign_shards(create_df(spark, [(2, "b"), (1, "b")]), ["text"], 4),
        "doc_id",
        "shard",
    ) == [(1, 0), (2, 2)]


def test_shards_sample_corpus_evenly(spark, usual_dir):
    assignments = rows(curve_shards(spark, usual_dir))
    texts = sorted(
        (doc_id, text.encode()) for doc_id, text in read_texts(usual_dir).items()
    )
    assert [row[:4] for row in assignments] == [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in texts
    ]
    assert_contiguous_slots([row[4:6] for row in assignments])
    counts = Counter(row[4] for row in assignments)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
