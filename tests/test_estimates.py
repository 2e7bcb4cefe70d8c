"""Tests that validate approximate queries, sampling and bucketing against exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import concat, lit

from linkloom.operators import sketches
from linkloom.operators.individuals import sample_by_individual
from linkloom.queries import estimates, feed, individuals
from linkloom.queries.common import (
    EDGE_KEY_SQL,
    PERSON_SQL,
    active_links_sql,
    provenance_sql,
)
from linkloom.schema import ID_FIELDS, INDIVIDUAL, NODE
from linkloom.sources.result_tables import publish
from tests.support import create_edge_df, rows, fetch_sql_rows


@pytest.fixture(params=["large", "odd", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_rolling_reach(spark, tables):
    columns = "node_y_id_type, edge_date, node_x_id_val, node_y_id_val"
    merge_edges = fetch_sql_rows(
        tables, f"SELECT {columns} FROM stored_edges WHERE edge_type = 'merge'"
    )
    links_by_window = defaultdict(list)
    for id_type, day, *link in merge_edges:
        for offset in range(7):
            links_by_window[id_type, day + timedelta(offset)].append(link)
    days = sorted(day for _, day, _, _ in merge_edges)
    date_range = (
        [days[0] + timedelta(n) for n in range((days[-1] - days[0]).days + 1)]
        if days
        else []
    )

    result = rows(estimates.approx_rolling_reach(spark, tables))
    assert [row[:2] for row in result] == list(
        product(sorted({row[0] for row in merge_edges}), date_range)
    )
    for id_type, day, individual_count, node_count in result:
        window_links = links_by_window[id_type, day]
        assert is_within_tolerance(
            individual_count, len({x for x, _ in window_links})
        ) and is_within_tolerance(node_count, len({y for _, y in window_links}))
        assert window_links or individual_count == node_count == 0


def test_dataset_overlap(spark, tables):
    individuals_by_dataset = defaultdict(set)
    sql = f"SELECT coalesce(dataset, ''), individual_id FROM {provenance_sql('feed_rows')} WHERE {PERSON_SQL}"
    for dataset, individual in fetch_sql_rows(tables, sql):
        individuals_by_dataset[dataset].add(individual)
    result = rows(estimates.approx_dataset_overlap(spark, tables))
    assert [row[:2] for row in result] == list(
        combinations(sorted(individuals_by_dataset), 2)
    )
    for (
        dataset_a,
        dataset_b,
        count_a,
        count_b,
        union_count,
        intersection_count,
    ) in result:
        a = individuals_by_dataset[dataset_a]
        b = individuals_by_dataset[dataset_b]
        assert (
            is_within_tolerance(count_a, len(a))
            and is_within_tolerance(count_b, len(b))
            and is_within_tolerance(union_count, len(a | b))
        )
        assert intersection_count >= 0 and is_within_tolerance(
            intersection_count, len(a & b), scale=len(a | b)
        )


def test_hot_ids(spark, tables):
    feed_rows = fetch_sql_rows(tables, f"SELECT {', '.join(ID_FIELDS)} FROM feed_rows")
    exact_counts = Counter(
        item for row in feed_rows for item in zip(ID_FIELDS, row) if item[1] is not None
    )
    estimated_counts = {
        (field, value): estimate
        for field, value, estimate in rows(estimates.approx_hot_ids(spark, tables))
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.005 * len(feed_rows)
    } <= estimated_counts.keys()
    for item, estimate in estimated_counts.items():
        assert (
            abs(estimate - exact_counts[item])
            <= 0.0025 * len(feed_rows)
            <= exact_counts[item]
        )


def test_optout_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    opted_out_by_node = dict(
        fetch_sql_rows(
            tables,
            "SELECT node_y_id_val, bool_or(edge_type = 'detach') FROM stored_edges GROUP BY 1",
        )
    )
    result = rows(estimates.approx_optout_filter(spark, tables))
    assert [node for node, _ in result] == sorted(opted_out_by_node)
    assert all(
        maybe_opted_out for node, maybe_opted_out in result if opted_out_by_node[node]
    )
    false_positive_flags = [
        maybe_opted_out
        for node, maybe_opted_out in result
        if not opted_out_by_node[node]
    ]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def test_large_bloom_filter_stays_compact_and_accurate(spark, tmp_path):
    def create_node_df(prefix: str):
        return spark.range(400_000).select(concat(lit(prefix), "id").alias(NODE))

    bloom_filter_df = publish(
        sketches.build_bloom_filter(create_node_df("NM")), str(tmp_path)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 3 * 400_000
    )
    assert (
        sketches.probe_bloom_filter(bloom_filter_df, create_node_df("NM"))
        .filter("maybe_opted_out")
        .count()
        == 400_000
    )
    assert (
        sketches.probe_bloom_filter(bloom_filter_df, create_node_df("MB"))
        .filter("maybe_opted_out")
        .count()
        < 0.005 * 400_000
    )


def test_sample_selects_ten_percent_of_individuals_with_full_history(spark, tables):
    edges = fetch_sql_rows(tables, f"SELECT DISTINCT {EDGE_KEY_SQL} FROM stored_edges")
    sample = rows(individuals.individual_sample(spark, tables))
    population, sampled_ids = (
        {row[0] for row in edge_rows if row[3] == "merge"}
        for edge_rows in (edges, sample)
    )
    assert abs(len(sampled_ids) - len(population) / 10) <= 1 + 1.5 * math.sqrt(
        len(population)
    )
    history = [edge for edge in edges if edge[3] == "merge" and edge[0] in sampled_ids]
    nodes = {edge[1] for edge in history}
    assert sample == sorted(
        history + [edge for edge in edges if edge[3] == "detach" and edge[1] in nodes]
    )


def test_sample_membership_is_stable_when_edges_are_added(spark):
    initial_edges = [(f"LV{n}x", "NMa", 1) for n in range(300)]
    extended_edges = initial_edges * 3 + [(f"LV{n}x", f"MB{n}", 2) for n in range(600)]
    before, after = (
        set(rows(sample_by_individual(create_edge_df(spark, edges), 0.1), INDIVIDUAL))
        for edges in (initial_edges, extended_edges)
    )
    assert before and before == after & {edge[:1] for edge in initial_edges}


def test_all_rows_of_an_individual_share_one_bucket(spark, tables):
    result = rows(feed.individual_colocation(spark, tables))
    expected_counts = fetch_sql_rows(
        tables, "SELECT coalesce(individual_id, ''), count(*) FROM feed_rows GROUP BY 1"
    )
    assert [(individual, count) for individual, _, count in result] == sorted(
        expected_counts
    )
    bucket_sizes = Counter(bucket for _, bucket, _ in result)
    assert bucket_sizes.keys() <= set(range(100))
    if len(result) > 5000:
        assert all(
            len(result) / 200 <= bucket_sizes[bucket] <= len(result) / 50
            for bucket in range(100)
        )


def test_profile_pages_are_bounded_and_contain_each_active_link_once(spark, tables):
    pages = rows(individuals.individual_profile_pages(spark, tables, page_nodes=4))
    links = fetch_sql_rows(
        tables, f"SELECT node_x_id_val, node_y_id_val FROM {active_links_sql()}"
    )
    assert sorted(
        (individual, node) for individual, _, _, nodes in pages for node in nodes
    ) == sorted(links)
    degree = Counter(individual for individual, _ in links)
    for individual, page, page_count, nodes in pages:
        assert 0 <= page < page_count == math.ceil(degree[individual] / 4)
        assert len(nodes) <= 16
