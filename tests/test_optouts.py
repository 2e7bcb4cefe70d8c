"""Tests for unmatched opt-outs and link lifetimes, using synthetic IDs."""

from linkloom.operators.graph_stats import compute_survival_curve, find_stale_links
from linkloom.operators.optouts import find_malformed_markers, find_near_misses
from linkloom.schema import INDIVIDUAL
from tests.support import day, create_edge_df, rows


def test_near_misses_detect_spelling_or_provider_mismatch_and_ignore_later_links(spark):
    links = [
        ("LVa", "NMabc", 1),
        ("LVb", "MBdef", 2),
        ("LVlater", "NMabc", 3),
        ("LVnobody", "MBnull", 1),
    ]
    optouts = [("LV0", "NM ABC", 2), ("LV0", "NMdef", 2), ("LV0", "NMnull", 2)]
    near_misses_df = find_near_misses(create_edge_df(spark, links + optouts))
    assert rows(near_misses_df, INDIVIDUAL, "cause") == [
        ("LVa", "other_spelling"),
        ("LVb", "other_provider"),
    ]


def test_malformed_markers_count_prior_links_not_detached_by_valid_optout(spark):
    markers = [
        ("LV00", "NMa", 2),
        ("LV0.0", "NMa", 3),
        ("LV 0", "NMb", 2),
        ("LV01", "NMc", 2),
    ]
    links = [
        ("LVearly", "NMa", 3),
        ("LVlate", "NMa", 4),
        ("LVcut", "NMb", 1),
        ("LV0", "NMb", 1),
        ("LVc", "NMc", 1),
    ]
    assert rows(find_malformed_markers(create_edge_df(spark, markers + links))) == [
        ("NMa", day(3), 1),
        ("NMb", day(2), 0),
    ]


def test_link_is_stale_when_inactivity_exceeds_gap_percentile(spark):
    recurring_links = [("LVa", "NMregular", day_number) for day_number in (1, 4, 7, 10)]
    edges_df = create_edge_df(
        spark, [*recurring_links, ("LVa", "NMdue", 7), ("LVa", "NMgone", 6)]
    )
    assert rows(find_stale_links(edges_df, percentage=99)) == [
        ("LVa", "NMgone", day(6), 4, 3)
    ]


def test_survival_curve_right_censors_recent_links(spark):
    links = [
        ("LVa", "NMcut", 1),
        ("LV0", "NMcut", 3),
        ("LVa", "NMold", 1),
        ("LVa", "NMyoung", 5),
    ]
    curve_df = compute_survival_curve(create_edge_df(spark, links))
    assert rows(curve_df, "age_days", "at_risk", "cut", "survival") == [
        (0, 3, 0, 1.0),
        (2, 2, 1, 0.5),
        (4, 1, 0, 0.5),
    ]
