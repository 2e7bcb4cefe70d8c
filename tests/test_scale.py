"""Scalability tests for query plans: shuffle counts, scan pruning and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from linkloom.operators import graph
from linkloom.operators.skew import skew_join, salted_join, build_key_prefilter
from linkloom.operators.snapshots import get_snapshot_rows
from linkloom.plans.catch_up import run_deliveries
from linkloom.plans.nightly import NightlyJob
from linkloom.queries import derivation, feed, links, optouts
from linkloom.schema import EDGES_SCHEMA
from linkloom.session import settings
from linkloom.sources import filesystem, workspace
from linkloom.sources.edge_store import EdgeStore, Partition, partition_filter
from linkloom.sources.tables import read_table
from tests.support import day, write_feed_file, create_edge_df, rows

# These settings make Spark plan a few megabytes of data as it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (feed.feed_novelty, 1, 9),
        (links.stale_links, 2, 6),
        (optouts.optout_attribution, 2, 6),
    ],
)
def test_edge_history_is_aggregated_once(
    spark, usual_dir, plan_of, written, query, scans, shuffles
):
    with settings(spark, LARGE_SCALE_CONF):
        plans = "".join(map(plan_of, [query(spark, usual_dir), *written]))
    assert (
        plans.count("stored_edges.parquet"),
        len(re.findall(r"\bExchange", plans)),
    ) == (scans, shuffles)


def test_key_prefilter_keeps_batch_keys_with_few_false_positives_and_no_history_shuffle(
    spark, plan_of
):
    history_df = spark.range(200_000)
    batch_df = spark.range(0, 200_000, 100)
    with settings(spark, LARGE_SCALE_CONF):
        filtered_df = history_df.transform(build_key_prefilter(batch_df, ["id"]))
        # The only shuffle builds the batch's bitmap.
        assert len(re.findall(r"\bExchange", plan_of(filtered_df))) == 1
        filtered_rows = set(rows(filtered_df))
    assert set(rows(batch_df)) <= filtered_rows and len(filtered_rows) < 2020


def test_key_prefilter_handles_internal_column_name_collisions(spark):
    history_df = spark.range(4).selectExpr("id", "'own' AS _cell", "0 AS _bits")
    assert rows(
        history_df.transform(build_key_prefilter(history_df.filter("id = 2"), ["id"]))
    ) == [(2, "own", 0)]


def test_deliveries_are_loaded_in_two_batched_reads(spark, tmp_path, monkeypatch):
    path_counts = []
    original_load = DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda reader, paths: path_counts.append(len(paths))
        or original_load(reader, paths),
    )
    for i in range(9):
        write_feed_file(
            tmp_path / f"staging/{i}/m_Incr_Cookie_20240301_1.tsv",
            "c\tXY1\t" if i % 3 else "cut",
        )
    run_deliveries(NightlyJob.at(spark, str(tmp_path)), day(25))
    assert path_counts == [9, 6]


def test_giant_component_search_materializes_frontiers_and_cleans_up_edges(
    spark, written, tmp_path, monkeypatch
):
    chain_df = spark.range(10).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    reached_df = graph.find_nearest_seeds(
        chain_df,
        spark.sql("SELECT '0' AS vertex, 'a' AS origin"),
        graph.BlockSize(2, 2),
    )
    assert rows(reached_df, "distance") == [(hops,) for hops in range(11)]
    # The eleven iterations run in two phases, each of which materializes its giant component once.
    assert [df.columns for df in written].count(["src", "dst"]) == 2
    remaining_tables = filesystem.list_names(spark, str(tmp_path))
    assert remaining_tables and not any(
        "src" in spark.read.parquet(f"{tmp_path}/{name}").columns
        for name in remaining_tables
    )


def test_edge_derivation_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, usual_dir, plan_of
):
    plan = plan_of(derivation.link_distinct(spark, usual_dir))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("HashAggregate"),
    ) == (1, 1, 2)
    assert plan.count("regexp_extract") == 1 and "Python" not in plan


def test_live_links_prunes_columns_and_pushes_down_edge_type_filter(
    spark, usual_dir, plan_of
):
    plan = plan_of(links.live_links(spark, usual_dir))
    assert "EqualTo(edge_type,merge)" in plan and "EqualTo(edge_type,detach)" in plan
    assert "provider" not in plan and "id_type" not in plan


def test_snapshot_filter_is_pushed_down_to_scan(spark, usual_dir, plan_of):
    plan = plan_of(
        get_snapshot_rows(read_table(spark, usual_dir, "refresh_rows"), day(10))
    )
    assert "StringContains(file_path,20240310)" in plan


def test_partition_filter_prunes_edge_store_partitions(spark, tmp_path):
    store = EdgeStore(spark, str(tmp_path))
    store.append(create_edge_df(spark, [("LVa", "NMa", 1), ("LV0", "NMa", 2)]))
    for partition_dir in ("date=2024-03-01/type=detach", "date=2024-03-02/type=merge"):
        # Add a corrupt file so that any scan of this partition fails.
        write_feed_file(tmp_path / partition_dir / "damaged.csv.gz")
    assert (
        len(
            rows(
                store.read().filter(
                    partition_filter(
                        [Partition(day(1), "merge"), Partition(day(2), "detach")]
                    )
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_skew_join_distributes_hot_key_across_tasks(spark, how):
    join_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    facts_df = spark.range(120_000, numPartitions=16).select(
        join_key.alias("key"), md5(F.hex("id")).alias("payload")
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), "key", how)
        partition_ids = (
            joined_df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == 120_000
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_skew_join_matches_int_and_long_keys(spark):
    int_df = spark.range(3).select(col("id").cast("int"))
    long_df = spark.range(1, 2**33, 2**32)
    assert (
        rows(skew_join(int_df, long_df, "id", "semi"))
        == rows(skew_join(long_df, int_df, "id", "semi"))
        == [(1,)]
    )


def test_salted_join_distributes_identical_hot_key_rows_and_matches_each_once(spark):
    # All hot-key rows come from the first partition, and one key is null.
    join_key = when(col("id") < 10_000, -1).when(col("id") > 10_000, col("id"))
    facts_df = spark.range(30_000, numPartitions=3).select(join_key.alias("key"))
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(facts_df, facts_df.groupBy("key").count(), "key")
        result_pdf = (
            joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    assert len(result_pdf) == 30_000 and result_pdf[
        "count"
    ].value_counts().to_dict() == {1: 19_999, 10_000: 10_000}
    assert result_pdf.task.value_counts(normalize=True).max() < 0.1


def test_duplicate_edges_are_distributed_across_partition_files(spark, tmp_path):
    (edge,) = rows(create_edge_df(spark, [("LVa", "NMa", 1)]))
    duplicates_df = (
        spark.range(6400, numPartitions=64)
        .select(*map(lit, edge))
        .toDF(*EDGES_SCHEMA.names)
    )
    EdgeStore(spark, str(tmp_path), target_file_bytes=60_000).append(duplicates_df)
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.csv")]
    assert len(file_sizes) == 4 and max(file_sizes) < sum(file_sizes) / 2
