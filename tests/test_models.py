"""Tests for the models on held-out data and on inputs too small or degenerate to train on."""

import hashlib
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from linkloom.models import (
    anomalies,
    classifier,
    dataset_type,
    link_survival,
    optout_risk,
    segments,
)
from linkloom.queries import models
from linkloom.queries.common import PERSON_SQL, provenance_sql
from linkloom.schema import EDGE_DATE, NODE
from linkloom.sources.result_tables import read_published
from linkloom.sources.tables import read_table
from tests.support import create_edge_df, create_feed_df, rows, fetch_sql_rows

CUTOFF = models.RISK_CUTOFF


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_scores_cover(
    result: list[tuple], expected: list[tuple], score_at: int
) -> None:
    assert [row[:score_at] for row in result] == sorted(expected)
    assert all(0 <= row[score_at] <= 1 for row in result)


def test_link_survival_scores_exactly_the_held_out_links(spark, data_dir):
    sql = f"""
    SELECT device_id, individual_id, bool_or(age = 1)
    FROM (SELECT *, dense_rank() OVER (ORDER BY file_date DESC) AS age
          FROM {provenance_sql("refresh_rows")} WHERE file_date IS NOT NULL)
    WHERE device_id <> '' AND {PERSON_SQL} AND md5(individual_id)[1] IN ('0', '1', '2', '3')
    GROUP BY 1, 2 HAVING bool_or(age = 2)"""
    assert_scores_cover(
        rows(models.link_survival_model(spark, data_dir)),
        fetch_sql_rows(data_dir, sql),
        score_at=3,
    )


def test_link_survival_is_accurate_calibrated_and_saved(spark, large_dir, tmp_path):
    snapshots_df = read_table(spark, large_dir, "refresh_rows")
    scored_pdf = link_survival.train_and_validate(
        snapshots_df, str(tmp_path)
    ).toPandas()
    auc = area_under_roc(scored_pdf.survived, scored_pdf.score)
    assert auc >= 0.65
    assert abs(scored_pdf.score.mean() - scored_pdf.survived.mean()) <= 0.05
    assert read_published(
        spark, str(tmp_path / "metrics")
    ).first().area_under_roc == pytest.approx(auc)

    latest_pdf = link_survival.score_latest_snapshot(
        snapshots_df, str(tmp_path)
    ).toPandas()
    assert len(latest_pdf) > len(scored_pdf) and latest_pdf.score.between(0, 1).all()


def test_optout_risk_scores_exactly_the_candidates(spark, data_dir):
    sql = f"""
    SELECT node_y_id_val, bool_or(edge_type = 'detach' AND edge_date <= DATE '{CUTOFF + timedelta(14)}')
    FROM (SELECT *, edge_date <= DATE '{CUTOFF}' AS known FROM stored_edges) GROUP BY 1
    HAVING bool_or(known AND edge_type = 'merge') AND NOT bool_or(known AND edge_type = 'detach')"""
    assert_scores_cover(
        rows(models.optout_risk_model(spark, data_dir)),
        fetch_sql_rows(data_dir, sql),
        score_at=2,
    )


def test_optout_risk_is_accurate_without_future_data_leakage(
    spark, large_dir, tmp_path
):
    edges_df = read_table(spark, large_dir, "stored_edges")
    scored_df = optout_risk.train_and_validate(edges_df, CUTOFF, str(tmp_path / "all"))
    scored_pdf = scored_df.toPandas()
    assert area_under_roc(scored_pdf.opted_out, scored_pdf.score) >= 0.68
    scored_at_cutoff_df = optout_risk.train_and_validate(
        edges_df.filter(col(EDGE_DATE) <= CUTOFF), CUTOFF, str(tmp_path / "past")
    )
    assert rows(scored_at_cutoff_df, NODE, "score") == rows(scored_df, NODE, "score")


def test_dataset_type_scores_exactly_the_held_out_ids(spark, data_dir):
    sql = f"""
    SELECT device_id, count(*) FILTER (dataset = 'Cookie') * 2 > count(*) FROM {provenance_sql("feed_rows")}
    WHERE device_id <> '' AND md5(device_id)[1] IN ('0', '1', '2', '3') GROUP BY 1"""
    result = rows(models.dataset_type_model(spark, data_dir))
    assert_scores_cover(result, fetch_sql_rows(data_dir, sql), score_at=2)
    assert all(predicted == (score >= 0.5) for _, _, score, predicted in result)


def test_dataset_type_is_accurate(spark, large_dir):
    scored_pdf = models.dataset_type_model(spark, large_dir).toPandas()
    assert (scored_pdf.predicted_cookie == scored_pdf.named_cookie).mean() >= 0.88


def test_cookie_file_with_mobile_ids_is_reported_as_misnamed(spark, tmp_path):
    # Synthetic IDs: cookie IDs are plain hexadecimal, and mobile IDs contain a hyphen.
    def make_file_rows(
        file_name: str, start: int, count: int, hyphenated: bool
    ) -> list[tuple]:
        digests = (
            hashlib.md5(str(n).encode()).hexdigest()
            for n in range(start, start + count)
        )
        return [
            (
                file_name,
                f"{digest[:8]}-{digest[8:]}" if hyphenated else digest,
                "XY1",
                None,
            )
            for digest in digests
        ]

    feed_rows = make_file_rows(
        "m_Incr_Cookie_20240301_1", 0, 200, False
    ) + make_file_rows("m_Incr_Mobile_20240301_1", 200, 200, True)
    feed_rows += make_file_rows("m_Incr_Cookie_20240301_2", 400, 30, True)
    dataset_type.train_and_validate(create_feed_df(spark, feed_rows), str(tmp_path))
    assert rows(read_published(spark, str(tmp_path / "misnamed_files"))) == [
        ("m_Incr_Cookie_20240301_2", 30, 30)
    ]


def test_classifier_handles_single_class_training_data(spark):
    training_df = spark.range(20).select(
        lit("a").alias("kind"), lit(True).alias("outcome")
    )
    scored_df = classifier.score(
        classifier.fit(training_df, ["kind"], "outcome"), training_df
    )
    assert all(0.9 < score < 1 for (score,) in rows(scored_df, "score"))


def test_segments_cover_every_merged_individual(spark, data_dir):
    sql = """
    SELECT node_x_id_val, count(DISTINCT node_y_id_val) FILTER (starts_with(node_y_id_val, 'NM')),
           count(DISTINCT node_y_id_val) FILTER (NOT starts_with(node_y_id_val, 'NM')), count(DISTINCT edge_date)
    FROM stored_edges WHERE edge_type = 'merge' GROUP BY 1"""
    result = rows(models.individual_segments(spark, data_dir))
    assert [row[:4] for row in result] == sorted(fetch_sql_rows(data_dir, sql))
    assert {row[4] for row in result} <= set(range(5))
    assert len({row[1:] for row in result}) == len({row[1:4] for row in result})


@pytest.mark.parametrize("footprints", [1, 2, 4])
def test_distinct_feature_vectors_get_separate_segments_when_fewer_than_k(
    spark, tmp_path, footprints
):
    edges = [
        (f"LV{prefix}{n}", f"NM{node}", 1)
        for prefix in "ab"
        for n in range(footprints)
        for node in range(n + 1)
    ]
    assignments = rows(
        segments.segment_individuals(create_edge_df(spark, edges), str(tmp_path)),
        "cookies",
        "segment",
    )
    assert (
        len(set(assignments))
        == len({segment for _, segment in assignments})
        == footprints
    )


def test_segments_are_compact_and_centroids_are_saved(spark, large_dir, tmp_path):
    individuals_pdf = segments.segment_individuals(
        read_table(spark, large_dir, "stored_edges"), str(tmp_path)
    ).toPandas()
    features = np.log1p(individuals_pdf[segments.MEASURES])
    centroids = features.groupby(individuals_pdf.segment).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(individuals_pdf)), individuals_pdf.segment
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )

    saved_pdf = read_published(spark, str(tmp_path)).toPandas().sort_values("segment")
    assert (
        saved_pdf.individuals.tolist()
        == individuals_pdf.groupby("segment").size().tolist()
    )
    assert saved_pdf[segments.FEATURES].to_numpy() == pytest.approx(centroids)


def test_injected_bots_terminals_and_device_farms_score_higher_than_normal_users(
    spark, tmp_path
):
    normal_links = [
        (n, f"{prefix}own{n}")
        for n in range(3000)
        for prefix in ("NM", "MB")[: 1 + n % 2]
    ]
    edges = [(f"LV{n}x", node, day) for n, node in normal_links for day in {1, n % 4}]
    edges += [("LVbot", f"NMbot{n}", 2) for n in range(80)]
    edges += [(f"LV{n}x", "NMlibrary", n % 9) for n in range(60)]
    edges += [
        (f"LVfarm{a}", f"MBfarm{b}", day)
        for a in range(6)
        for b in range(6)
        for day in (1, 2)
    ]
    scored_pdf = (
        anomalies.score_vertices(create_edge_df(spark, edges), str(tmp_path))
        .toPandas()
        .set_index("vertex_id")
    )

    expected_anomalies = {"LVbot": "bot", "NMlibrary": "public_terminal"}
    expected_anomalies |= {
        f"{prefix}farm{n}": "device_farm" for prefix in ("LV", "MB") for n in range(6)
    }
    assert scored_pdf.suspected.dropna().to_dict() == expected_anomalies
    assert (
        set(scored_pdf.score.nlargest(len(expected_anomalies)).index)
        == expected_anomalies.keys()
    )


def test_flags_placeholder_id_but_not_shared_family_devices(spark, tmp_path):
    edges = [(f"LV{n}x", f"NMown{n}", 1) for n in range(1000)]
    edges += [
        (f"LV{n}x", node, 2)
        for n in range(3)
        for node in ("NMlaptop", "NMtablet", "NMtelevision", "NMnull")
    ]
    scored_df = anomalies.score_vertices(create_edge_df(spark, edges), str(tmp_path))
    assert rows(scored_df.dropna(), "vertex_id", "suspected") == [
        ("NMnull", "placeholder")
    ]


def test_anomaly_scores_are_defined_for_every_vertex(spark, data_dir):
    scored_pdf = models.abnormal_identity_scores(spark, data_dir).toPandas()
    stored_links = fetch_sql_rows(
        data_dir,
        "SELECT node_x_id_val, node_y_id_val FROM stored_edges WHERE edge_type = 'merge'",
    )
    assert {vertex for link in stored_links for vertex in link} <= set(
        scored_pdf.vertex_id
    )
    assert (
        not scored_pdf.duplicated(anomalies.VERTEX_KEY).any()
        and (scored_pdf.score >= 0).all()
    )
