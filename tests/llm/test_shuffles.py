"""Tests for the operators that distribute work across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from linkloom.llm.corpus import deduplicate_by_id, exclude_documents
from linkloom.llm.shuffles import running_total, salted_join, smallest_reachable
from linkloom.operators import skew
from linkloom.session import settings
from tests.llm import plain
from tests.llm.support import create_df
from tests.support import rows


def test_salted_join_distributes_skewed_key_without_aqe(spark):
    skewed_df = spark.range(120_000).withColumn(
        "key", greatest(col("id") - 60_000, lit(0))
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": "16"}):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), "key", "count"
        )
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 20_000


def test_running_total_accumulates_across_partitions_and_batches(spark):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        totals = rows(
            running_total(spark.range(300).repartition(5), ["id"], col("id"), "before")
        )
    assert totals == list(zip(range(300), accumulate(range(300), initial=0)))


@pytest.mark.parametrize("block_edges", [10, 1000])
def test_connected_components_are_independent_of_block_size(spark, block_edges):
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-150, 150), 2)) for _ in range(170)]
    actual = rows(
        smallest_reachable(create_df(spark, edges, "a long, b long"), block_edges)
    )
    assert actual == sorted(
        plain.label_components(
            {vertex for edge in edges for vertex in edge}, edges
        ).items()
    )


def test_exclude_documents_keeps_false_positives_of_saturated_prefilter(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "SIEVE_CELLS", 2)
    docs_df = spark.range(500).selectExpr("'text' AS text", "int(id) AS doc_id")
    remaining_df = exclude_documents(docs_df, spark.range(0, 500, 5).toDF("doc_id"))
    assert rows(remaining_df) == [
        ("text", doc_id) for doc_id in range(500) if doc_id % 5
    ]


@pytest.mark.parametrize("cells", [1, skew.SIEVE_CELLS])
def test_deduplicate_by_id_avoids_shuffling_most_rows_when_duplicates_are_rare(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(skew, "SIEVE_CELLS", cells)
    docs_df = spark.range(0, 1003, 1, 5).selectExpr(
        "id % 1000 AS doc_id", "id AS text", "spark_partition_id() AS home"
    )
    actual = rows(
        deduplicate_by_id(docs_df).select(
            "doc_id", "text", spark_partition_id() == col("home")
        )
    )
    assert [row[:2] for row in actual] == [
        (key, key + 1000 * (key < 3)) for key in range(1000)
    ]
    assert sum(same_partition for *_, same_partition in actual) > 900
