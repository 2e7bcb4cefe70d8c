"""Tests for parsing file path metadata and deriving edges from feed rows. All ids are synthetic."""

from datetime import date

import pytest

from linkloom.operators.edges import (
    derive_clean_edges,
    filter_dated_rows,
    derive_edges,
    find_invalid_rows,
    to_store_schema,
    with_provenance,
)
from linkloom.schema import EDGE_TYPE, LINK_KEY
from tests.odd_tables import make_household_id
from tests.support import day, create_feed_df, rows

COOKIE_FEED_PATH = "staging/m_Incr_Cookie_20240311_1.tsv"
MOBILE_FEED_PATH = "staging/m_Incr_MobileDevice_20240311_1.tsv"
HOUSEHOLD_ID = make_household_id("a")


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        (COOKIE_FEED_PATH, ("Incr", "Cookie", day(11))),
        (COOKIE_FEED_PATH + "__", ("Incr", "Cookie", day(11))),
        ("a_Full_TV_20240229_set/chunk-1.tsv", ("Full", "TV", date(2024, 2, 29))),
        ("m_Incr_Mobile_Device_20240311_1.tsv", ("Mobile", "Device", day(11))),
        ("m_Incr__20240311_1.tsv", ("Incr", "", day(11))),
        ("__20240311_1.tsv", ("", "", day(11))),
        ("20240311_1.tsv", (None, None, day(11))),
        ("m_Incr_Cookie_20240311.tsv", ("m", "Incr", None)),
        ("m_Incr_Cookie_20230229_1.tsv", ("Incr", "Cookie", None)),
        ("m_Incr_Cookie_20241301_1.tsv", ("Incr", "Cookie", None)),
        ("m_Incr_Cookie_2024311_1.tsv", ("Incr", "Cookie", None)),
        ("m_Incr_Cookie_20240311\n_1.tsv", ("Incr", "Cookie", None)),
        ("export.tsv", (None, None, None)),
        ("", (None, None, None)),
    ],
)
def test_path_tokens_are_parsed_from_the_end(spark, path, expected):
    parsed_df = with_provenance(create_feed_df(spark, [(path, None, None, None)]))
    assert rows(parsed_df, "file_type", "dataset", "file_date") == [expected]


@pytest.mark.parametrize(
    ("row", "expected"),
    [
        pytest.param(
            (COOKIE_FEED_PATH, "d", "XY1", HOUSEHOLD_ID),
            [("LVXY1", "NMd", "merge")],
            id="household is dropped",
        ),
        pytest.param(
            (MOBILE_FEED_PATH, "d", "XY1", "UNMATCHED"),
            [("LVXY1", "MBd", "merge")],
            id="no household",
        ),
        pytest.param(
            (COOKIE_FEED_PATH.lower(), "d", "XY1", HOUSEHOLD_ID),
            [("LVXY1", "MBd", "merge")],
            id="dataset case matters",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d", "0", "UNMATCHED"),
            [("LV0", "NMd", "detach")],
            id="opt-out",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d", "00", "UNMATCHED"),
            [("LV00", "NMd", "merge")],
            id="near miss of opt-out",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d", "XY1", "hYshort"),
            [("LVXY1", "NMd", "merge"), ("LVXY1", "NMhYshort", "merge")],
            id="malformed household becomes a node",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d", "XY1", None),
            [("LVXY1", "NMd", "merge"), ("LVXY1", "NMnull", "merge")],
            id="missing household becomes a placeholder",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "a::b::", "XY1", "UNMATCHED"),
            [
                ("LVXY1", "NM", "merge"),
                ("LVXY1", "NMa", "merge"),
                ("LVXY1", "NMb", "merge"),
            ],
            id="joined devices are split",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d:", "XY1", HOUSEHOLD_ID),
            [("LVXY1", f"NM:{HOUSEHOLD_ID}", "merge"), ("LVXY1", "NMd", "merge")],
            id="stray colon moves to the household",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "", "XY1", HOUSEHOLD_ID),
            [("LVXY1", "NMnull", "merge")],
            id="missing device beside household",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, None, "XY1", "UNMATCHED"), [], id="missing device alone"
        ),
        pytest.param(
            (COOKIE_FEED_PATH, HOUSEHOLD_ID, "XY1", "UNMATCHED"),
            [],
            id="device shaped like a household",
        ),
        pytest.param(
            (COOKIE_FEED_PATH, "d", None, "UNMATCHED"), [], id="missing individual"
        ),
    ],
)
def test_derives_edges_from_single_row(spark, row, expected):
    assert (
        rows(
            derive_edges(filter_dated_rows(create_feed_df(spark, [row]))),
            *LINK_KEY,
            EDGE_TYPE,
        )
        == expected
    )


def test_deduplicates_edges_only_within_same_date(spark):
    paths = [
        COOKIE_FEED_PATH,
        COOKIE_FEED_PATH,
        COOKIE_FEED_PATH.replace("_1.", "_2."),
        COOKIE_FEED_PATH.replace("0311", "0312"),
    ]
    edges_df = to_store_schema(
        derive_edges(
            filter_dated_rows(
                create_feed_df(
                    spark, [(path, "d", "Xi1", HOUSEHOLD_ID) for path in paths]
                )
            )
        )
    )
    common_fields = ("LV", "LVXi1", "INDL", "LV", "DT", "Xi", "NM", "NMd", "COOKIE")
    assert rows(edges_df) == [
        (*common_fields, day(11), "merge"),
        (*common_fields, day(12), "merge"),
    ]


def test_clean_derivation_excludes_invalid_nodes_and_reports_rejection_reasons(spark):
    feed_rows = [
        (COOKIE_FEED_PATH, "a::null::", "XY1", None),
        (COOKIE_FEED_PATH, "b", "XY1", "hYshort"),
        ("export.tsv", "c", "XY1", HOUSEHOLD_ID),
        (COOKIE_FEED_PATH, "d", "", HOUSEHOLD_ID),
        (COOKIE_FEED_PATH, None, "XY1", HOUSEHOLD_ID),
        (COOKIE_FEED_PATH, HOUSEHOLD_ID, "XY1", HOUSEHOLD_ID),
    ]
    feed_df = create_feed_df(spark, feed_rows)
    edges_df = derive_clean_edges(filter_dated_rows(feed_df))
    rejected_df = find_invalid_rows(with_provenance(feed_df))
    assert rows(edges_df, *LINK_KEY) == [("LVXY1", "NMa"), ("LVXY1", "NMb")]
    expected_reasons = [
        (None, "no_node"),
        ("c", "undated_file"),
        ("d", "no_individual"),
        (HOUSEHOLD_ID, "no_node"),
    ]
    assert rows(rejected_df, "device_id", "reason") == expected_reasons
