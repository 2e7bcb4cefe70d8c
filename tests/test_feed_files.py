"""Tests for listing and reading feed files. All content, including malformed lines, is synthetic."""

import gzip
import os
from datetime import UTC, datetime

import pytest

from linkloom.functions.lines import HEADER
from linkloom.session import settings
from linkloom.sources.staging import StagingArea
from tests.support import day, write_feed_file, rows


def test_manifest_lists_files_recursively_and_ignores_root_name(spark, tmp_path):
    root = tmp_path / "drop_20240325 [1]+%20"
    names = ["a b+%41[1].tsv", "k=v/deep/x_20240325.tsv"]
    for name in names:
        write_feed_file(root / name, "é\tb\tc")
    (root / "empty").touch()
    (root / ".uploading").write_text("half")
    size = len(HEADER) + 8
    expected = [
        (".uploading", 4, True),
        (names[0], size, True),
        ("empty", 0, True),
        (names[1], size, False),
    ]
    assert rows(StagingArea(spark, str(root)).manifest(day(25))) == expected


@pytest.mark.parametrize("prefix", ["", "absent"])
def test_manifest_is_empty_for_empty_or_missing_directory(spark, tmp_path, prefix):
    assert rows(StagingArea(spark, str(tmp_path), prefix).manifest(day(25))) == []


def test_modification_times_are_utc_regardless_of_session_time_zone(spark, tmp_path):
    modified_at = datetime(2024, 3, 10, 2, 30)
    write_feed_file(tmp_path / "filled")
    (tmp_path / "empty").touch()
    for name in ("filled", "empty"):
        os.utime(tmp_path / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert rows(StagingArea(spark, str(tmp_path)).listing(), "modified_at") == [
            (modified_at,),
            (modified_at,),
        ]
