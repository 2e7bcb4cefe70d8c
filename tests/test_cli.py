"""End-to-end CLI tests covering a bucket's lifecycle. All input files are synthetic."""

import pytest

from linkloom.cli.main import main
from linkloom.plans.graph_load import ClusterTable, LinkTable
from linkloom.plans.refresh import read_refreshed_edges
from linkloom.queries.links import NODE_CURRENT_OWNER_SQL
from linkloom.schema import LINK_KEY, NODE
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.result_tables import read_published, read_appended
from tests.support import (
    assert_matches_sql,
    day,
    write_feed_file,
    rows,
    list_visible_files,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, *options: str) -> str:
        assert main([command, str(tmp_path / "bucket"), *options]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def stage(tmp_path):
    def stage_file(day_of_month: int, *lines: str) -> None:
        write_feed_file(
            tmp_path / f"bucket/staging/m_Incr_Cookie_2024030{day_of_month}_1.tsv",
            *lines,
        )

    return stage_file


def test_ingest_maintain_export_and_query(spark, tmp_path, run, stage):
    bucket = tmp_path / "bucket"
    stage(1, "a\tXY1\tUNMATCHED", "b\tXY1\tUNMATCHED")
    assert "success, 1 files taken, 2 edges appended" in run(
        "nightly", "--run-date", "2024-03-02"
    )
    stage(2, "a\t0\tUNMATCHED")
    run("stream", "--state", str(tmp_path / "stream"))
    stage(3, "wrong\tXY2\tUNMATCHED")
    assert "staging: success" in run("deliveries")
    stage(3, "c\tXY2\tUNMATCHED")
    assert "2024-03-03" in run("backfill")
    assert list_visible_files(bucket / "staging") == []
    assert "nothing_to_do" in run("backlog")
    run("compact")
    assert "2024-03-01" in run("erase", "--output", str(tmp_path / "receipts"))
    assert len(list_visible_files(bucket / "archive/erased")) == 1
    assert "2024-03-01" not in run("counts", "--since", "2024-03-02")
    active_links = [("LVXY1", "NMb"), ("LVXY2", "NMc")]
    assert rows(EdgeStore(spark, str(bucket / "sor/LV/incr")).read(), *LINK_KEY) == [
        ("LV0", "NMa"),
        *active_links,
    ]

    write_feed_file(
        bucket / "refresh/m_Full_Cookie_20240204_1.tsv",
        "an older snapshot is never opened",
    )
    write_feed_file(
        bucket / "refresh/m_Full_Cookie_20240304_1.tsv", "b\tXY1\tUNMATCHED"
    )
    run("refresh")
    assert run("repair") == "0 edges appended\n"
    assert (
        rows(read_refreshed_edges(spark, str(bucket / "sor")), *LINK_KEY)
        == active_links[:1]
    )
    run("load-graph", "--state", str(tmp_path / "links"))
    assert (
        rows(LinkTable(spark, str(tmp_path / "links")).read(), *LINK_KEY)
        == active_links
    )
    run("rebase", "--state", str(tmp_path / "links"))
    assert (
        rows(LinkTable(spark, str(tmp_path / "links")).read(), *LINK_KEY)
        == active_links[:1]
    )
    run("export-graph", "--output", str(tmp_path / "graph"))
    assert {path.split("/")[1] for path in list_visible_files(tmp_path / "graph")} == {
        "relationships",
        "vertices",
    }

    write_feed_file(
        bucket / "refresh/m_Full_Cookie_20240204_1.tsv", "mended\tXY1\tUNMATCHED"
    )
    run("export-tables", "--output", str(tmp_path / "tables"))
    assert (
        main(
            [
                "query",
                "refresh_store_drift",
                str(tmp_path / "tables"),
                "--output",
                str(tmp_path / "drift"),
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "drift"))) == [
        (*active_links[1], "stale_in_store")
    ]


def test_inspect_repair_and_publish(spark, tmp_path, run, stage):
    stage(1, "a\tXY1\t", "a\tXY2\tUNMATCHED")
    stage(2, "a\tXY1\tUNMATCHED")
    assert run("manifest", "--run-date", "2024-03-02").split()[5::3] == [
        "True",
        "False",
    ]
    run("nightly")
    assert run("runs").endswith("success\n")
    assert len(run("close-abandoned").splitlines()) == 1
    assert run("purge", "--output", str(tmp_path / "purged")) == "1 edges purged\n"
    assert "2024-03-01\tmerge\t2\t1" in run("retain", "--keep-from", "2024-03-03")
    run("load-clusters", "--state", str(tmp_path / "clusters"))
    assert (
        rows(
            ClusterTable(spark, str(tmp_path / "clusters")).assignment.read(),
            "cluster_id",
        )
        == [("LVXY1",)] * 2
    )

    published_path = str(tmp_path / "suppressed")
    run("suppress", "--output", published_path)
    stage(3, "a\t0\tUNMATCHED")
    run("suppress", "--output", published_path)
    run("shelve", "--table", published_path)
    assert rows(read_published(spark, published_path), NODE, "pending") == [
        ("NMa", True)
    ]
    assert len(list((tmp_path / "suppressed").iterdir())) == 1


def test_streams_consume_staged_files_and_stored_edges(spark, tmp_path, run, stage):
    run("relink-alerts", "--state", str(tmp_path / "relinks"))
    stage(1, "gone\t0\tUNMATCHED", "known\tXY1\tUNMATCHED")
    run("nightly")
    feed_path = "staging/m_Incr_Cookie_20240302_a b+%41é.tsv"
    write_feed_file(
        tmp_path / f"bucket/{feed_path}.part-00000",
        "gone\tXY2\tUNMATCHED",
        "known\tXY1\tUNMATCHED",
    )
    assert run("screen", "--state", str(tmp_path / "screen"), "--join-parts").endswith(
        f"\n{feed_path}\t0\t1\t1\n"
    )
    run("new-links", "--state", str(tmp_path / "new"))
    assert rows(read_appended(spark, str(tmp_path / "new/new_links"))) == [
        ("LVXY2", "NMgone", "COOKIE")
    ]
    run("nightly")
    run("relink-alerts", "--state", str(tmp_path / "relinks"))
    assert rows(read_appended(spark, str(tmp_path / "relinks/alerts"))) == [
        ("NMgone", day(1), "LVXY2", day(2), 1)
    ]


def test_query_publishes_to_given_folder(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            main(["query", "node_current_owner", odd_dir, "--folder", str(tmp_path)])
            == 0
        )
    assert_matches_sql(
        read_published(spark, str(tmp_path)), odd_dir, NODE_CURRENT_OWNER_SQL
    )


def test_rejected_run_exits_with_status_one_and_reports_cause(tmp_path, run, stage):
    stage(1, "a\tXY1\tUNMATCHED", "cut")
    assert main(["nightly", str(tmp_path / "bucket")]) == 1
    assert "1 file(s) with rows without exactly three fields" in run("failures")
    assert (
        dict(zip(*map(str.split, run("validate").splitlines())))["first_malformed_line"]
        == "3"
    )


@pytest.mark.parametrize("command", ["suppress", "export-tables"])
def test_malformed_input_publishes_no_partial_output(tmp_path, run, stage, command):
    stage(1, "a\t0\tUNMATCHED", "cut")
    with pytest.raises(ValueError, match="20240301"):
        run(command, "--output", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_date_dependent_query_requires_run_date(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "eligible_files", odd_dir])
    assert "required: --run-date" in capsys.readouterr().err


def test_query_reads_parameters_from_options_or_file(spark, odd_dir, tmp_path):
    (tmp_path / "options").write_text("--run-date=2024-03-11\n")
    assert (
        main(
            [
                "query",
                "eligible_files",
                odd_dir,
                f"@{tmp_path / 'options'}",
                f"--output={tmp_path / 'out'}",
            ]
        )
        == 0
    )
    eligible_paths = "".join(
        path for (path,) in rows(spark.read.parquet(str(tmp_path / "out")), "file_path")
    )
    assert "20240325" in eligible_paths and "20240311" not in eligible_paths


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "live_links: The links that hold now" in capsys.readouterr().out
