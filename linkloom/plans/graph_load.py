"""Load the identity graph from the edge store, as a full file export or incrementally into stored tables."""

from datetime import date, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, to_date

from linkloom.functions.columns import timestamp_ntz_literal
from linkloom.operators.audit import (
    ENTRY_ID_COL,
    find_entries_pending_load,
    is_last_load_incomplete,
)
from linkloom.operators.clusters import (
    assign_clusters,
    carry_over_person_ids,
    cluster_changes,
    generate_person_id,
    build_assignment_updates,
)
from linkloom.operators.graph_stats import build_vertices
from linkloom.operators.links import (
    get_latest_detaches,
    compute_link_changes,
    get_active_links,
    apply_link_changes,
)
from linkloom.operators.skew import skew_join, build_key_prefilter
from linkloom.operators.snapshots import rebase_links
from linkloom.plans.nightly import NightlyJob, Outcome, RunReport
from linkloom.schema import (
    DATE,
    EDGE_DATE,
    EDGE_KEY,
    INDIVIDUAL,
    LINK_KEY,
    LONG,
    NODE,
    TEXT,
    Process,
    layout,
)
from linkloom.sources import filesystem
from linkloom.sources.audit_trail import AuditTrail, build_single_input, utc_now
from linkloom.sources.csv_files import csv_writer, read_csv
from linkloom.sources.edge_store import EdgeStore
from linkloom.sources.result_tables import (
    DELETED,
    Commits,
    KeyedTable,
    publish,
    append_rows,
)
from linkloom.sources.tables import create_metadata_df
from linkloom.sources.workspace import materialize, scratch_scope

VERTICES_SCHEMA = layout(side=TEXT, vertex_id=TEXT, vertex_type=TEXT, degree=LONG)
LINKS_SCHEMA = layout(node_x_id_val=TEXT, node_y_id_val=TEXT, last_seen=DATE)
CUTOFFS_SCHEMA = layout(node_y_id_val=TEXT, last_detach=DATE)
ASSIGNMENT_SCHEMA = layout(node_x_id_val=TEXT, cluster_id=TEXT, person_id=TEXT)
STORE_FILES_SCHEMA = layout(file=TEXT)


def _build_source_input(spark: SparkSession, source: str) -> DataFrame:
    now = utc_now()
    return build_single_input(spark, source, now.date(), now)


@scratch_scope()
def export_graph(
    edges: DataFrame, source: str, destination: str, trail: AuditTrail
) -> DataFrame:
    """Export the active graph as ``vertices`` and ``relationships`` CSV folders, and return the exported vertices.

    The export replaces the previous one only after its files are read back and both endpoints of every
    relationship are validated. ``source`` is the location of the edges as recorded in the audit trail.
    """
    spark = edges.sparkSession
    with (
        trail.logged(
            Process.FULL_GRAPH_LOAD, _build_source_input(spark, source), destination
        ),
        Commits(spark, destination).create() as folder,
    ):
        links = materialize(get_active_links(edges).select(*LINKS_SCHEMA.names))
        for name, df in (
            ("relationships", links),
            ("vertices", build_vertices(links, edges)),
        ):
            csv_writer(df.hint("rebalance")).save(filesystem.join(folder, name))
        exported_vertices = read_csv(
            spark, filesystem.join(folder, "vertices"), VERTICES_SCHEMA
        )
        validate_endpoints(
            read_csv(spark, filesystem.join(folder, "relationships"), LINKS_SCHEMA),
            exported_vertices,
        )
    return exported_vertices


def validate_endpoints(relationships: DataFrame, vertices: DataFrame) -> None:
    """Raise ``ValueError`` if any relationship endpoint is missing from the exported vertices."""
    endpoints = relationships.select(
        stack(lit(2), lit("X"), INDIVIDUAL, lit("Y"), NODE).alias("side", "vertex_id")
    )
    if (
        missing_count := endpoints.distinct()
        .join(vertices, ["side", "vertex_id"], "anti")
        .count()
    ):
        raise ValueError(
            f"{missing_count} relationship ends are missing from the exported vertices"
        )


class LinkTable:
    """Active links with their latest merge date, maintained incrementally from new edges.

    Each node's latest detach is also stored, so that a late-arriving merge can't reactivate a link.
    ``loaded_files`` tracks the edge store files that have already been loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = filesystem.qualify_path(spark, root)
        self.links = KeyedTable(
            spark, filesystem.join(root, "links"), LINKS_SCHEMA, LINK_KEY
        )
        self.cutoffs = KeyedTable(
            spark, filesystem.join(root, "detaches"), CUTOFFS_SCHEMA, [NODE]
        )
        self.loaded_files = KeyedTable(
            spark, filesystem.join(root, "loaded_files"), STORE_FILES_SCHEMA, ["file"]
        )

    def read(self) -> DataFrame:
        """Return the active links with ``last_seen`` and their node's ``last_detach``."""
        return skew_join(self.links.read(), self.cutoffs.read(), NODE)

    def rebuild(self, edges: DataFrame) -> None:
        """Rebuild the table from the full edge history."""
        self.cutoffs.replace(get_latest_detaches(edges))
        self.links.replace(get_active_links(edges))

    def rebase(
        self, snapshot: DataFrame, snapshot_date: date | None, increments: DataFrame
    ) -> DataFrame:
        """Rebuild the table from a snapshot and the increments, and return the stored links."""
        self.cutoffs.replace(
            get_latest_detaches(
                increments.select(*EDGE_KEY).union(snapshot.select(*EDGE_KEY))
            )
        )
        return publish(
            rebase_links(snapshot, snapshot_date, increments, self.cutoffs.read()),
            self.links.commits.root,
        )

    def apply(self, edges: DataFrame) -> DataFrame:
        """Apply edges of any date and return the resulting inserts, updates and deletes.

        Idempotent: reapplying the same edges has no effect other than completing an interrupted attempt.
        """
        changes = self.begin(edges)
        self.finish(changes)
        return changes

    def begin(self, edges: DataFrame) -> DataFrame:
        """Upsert the detaches in ``edges`` and compute the link changes without applying them."""
        node_prefilter = build_key_prefilter(edges, [NODE])
        existing_cutoffs = self.cutoffs.read(node_prefilter).withColumnRenamed(
            "last_detach", "known_detach"
        )
        is_stale = col("known_detach") >= col("last_detach")
        self.cutoffs.merge(
            skew_join(
                get_latest_detaches(edges),
                existing_cutoffs,
                NODE,
                "anti",
                where=is_stale,
            )
        )
        return materialize(
            compute_link_changes(
                self.links.read(node_prefilter),
                self.cutoffs.read(node_prefilter),
                edges,
            )
        )

    def finish(self, changes: DataFrame) -> None:
        """Apply the changes returned by :meth:`begin`."""
        last_seen = col("new_last_seen")
        self.links.merge(
            changes.withColumns({"last_seen": last_seen, DELETED: last_seen.isNull()})
        )


class ClusterTable:
    """Each individual's identity cluster, maintained incrementally without rereading the history.

    Each cluster's ``person_id`` is stored with it and preserved across updates and rebuilds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = filesystem.qualify_path(spark, root)
        self.graph = LinkTable(spark, root)
        self.assignment = KeyedTable(
            spark, filesystem.join(root, "clusters"), ASSIGNMENT_SCHEMA, [INDIVIDUAL]
        )
        self.loaded_files = self.graph.loaded_files
        self.change_log = filesystem.join(root, "cluster_changes")

    @scratch_scope()
    def rebuild(self, edges: DataFrame) -> None:
        """Rebuild the table from the full edge history."""
        self.graph.rebuild(edges)
        clusters = assign_clusters(self.graph.links.read())
        if self.assignment.commits.latest():
            self.assignment.replace(
                carry_over_person_ids(self.assignment.read(), clusters, self._edition())
            )
        else:
            new_person_id = generate_person_id(col("cluster_id"), self._edition())
            self.assignment.replace(clusters.withColumn("person_id", new_person_id))

    @scratch_scope()
    def apply(self, edges: DataFrame) -> DataFrame:
        """Apply new edges, append the changed assignments to the table at ``change_log``, and return them.

        Links are updated last, so after an interruption the same edges still look new and a retry completes the update.
        """
        link_changes = self.graph.begin(edges)
        links = apply_link_changes(self.graph.links.read(), link_changes)
        previous_assignments = self.assignment.read()
        reassignments = append_rows(
            cluster_changes(previous_assignments, links, link_changes), self.change_log
        )
        assignment_updates = build_assignment_updates(
            previous_assignments, reassignments, self._edition()
        )
        self.assignment.merge(
            assignment_updates.withColumn(DELETED, col("cluster_id").isNull())
        )
        self.graph.finish(link_changes)
        return reassignments

    def _edition(self) -> str:
        return str(self.assignment.commits.next_number())


def load_increment(
    table: LinkTable | ClusterTable, edges: DataFrame, source: str, trail: AuditTrail
) -> DataFrame:
    """Apply new edges to the table as an audited load, and return the changes."""
    with trail.logged(
        Process.INCREMENTAL_GRAPH_LOAD,
        _build_source_input(edges.sparkSession, source),
        table.root,
    ):
        return table.apply(edges)


def load_store(table: LinkTable | ClusterTable, store: EdgeStore) -> None:
    """Build the table from the whole store."""
    files = _list_store_files(store)
    table.rebuild(store.read())
    table.loaded_files.replace(files)


@scratch_scope()
def load_ingested(
    table: LinkTable | ClusterTable, store: EdgeStore, source: str, trail: AuditTrail
) -> None:
    """Apply the edges appended since the table's last load, and log a child audit entry for each ingestion entry.

    The dates to check come from the audit trail, so a file that arrived weeks late is not missed. Only new store files
    for those dates are read. A new table, or one whose last load was interrupted, is built from the whole store.
    A backfill or purge deletes edges, which an incremental load can't capture: load into a new table after either.
    """
    entries = trail.entries()
    pending_entries = materialize(
        find_entries_pending_load(entries, table.root, Process.INCREMENTAL)
    )
    pending_dates = [
        day
        for (day,) in pending_entries.select(to_date("effective_date_utc"))
        .dropna()
        .distinct()
        .collect()
    ]
    needs_rebuild = (
        table.loaded_files.commits.latest() is None
        or is_last_load_incomplete(entries, table.root)
    )
    if not pending_dates and not needs_rebuild:
        return
    with trail.logged(
        Process.INCREMENTAL_GRAPH_LOAD,
        _build_load_inputs(pending_entries, source),
        table.root,
    ):
        if needs_rebuild:
            load_store(table, store)
        else:
            new_files = materialize(
                _list_store_files(store, pending_dates).join(
                    table.loaded_files.read(), "file", "anti"
                )
            )
            table.apply(store.read_files([name for (name,) in new_files.collect()]))
            table.loaded_files.merge(new_files)


def ingest_and_load(
    job: NightlyJob,
    table: LinkTable | ClusterTable,
    run_date: date,
    started_at: datetime | None = None,
) -> RunReport:
    """Run the nightly job and, unless it failed, load the ingested edges into the table."""
    report = job.run(run_date, started_at)
    if report.outcome in (Outcome.SUCCESS, Outcome.NOTHING_TO_DO):
        load_ingested(table, job.store, job.destination, job.trail)
    return report


def load_rebased(
    table: LinkTable,
    snapshot: DataFrame,
    snapshot_date: date | None,
    increments: DataFrame,
    source: str,
    trail: AuditTrail,
) -> DataFrame:
    """Run :meth:`LinkTable.rebase` as an audited full load, logged as a child of every ingestion not yet loaded."""
    pending_entries = find_entries_pending_load(
        trail.entries(), table.root, Process.FULL_REFRESH, Process.INCREMENTAL
    )
    with trail.logged(
        Process.FULL_GRAPH_LOAD, _build_load_inputs(pending_entries, source), table.root
    ):
        return table.rebase(snapshot, snapshot_date, increments)


def rebase_on_store(
    table: LinkTable,
    snapshot: DataFrame,
    store: EdgeStore,
    source: str,
    trail: AuditTrail,
) -> None:
    """Rebase the table on the edges of a full refresh and the store. Later loads resume from that state."""
    files, (snapshot_date,) = (
        _list_store_files(store),
        snapshot.agg(F.max(EDGE_DATE)).first(),
    )
    load_rebased(table, snapshot, snapshot_date, store.read(), source, trail)
    table.loaded_files.replace(files)


def _list_store_files(store: EdgeStore, days: list[date] | None = None) -> DataFrame:
    return create_metadata_df(
        store.spark, zip(chain(*store.files(days).values())), STORE_FILES_SCHEMA
    )


def _build_load_inputs(ingestions: DataFrame, source: str) -> DataFrame:
    """Build a load's audit inputs: one per parent ingestion entry, or a single one for ``source`` if there are none."""
    if ingestions.isEmpty():
        return _build_source_input(ingestions.sparkSession, source)
    return ingestions.select(
        col("source_location").alias("file_path"),
        to_date("effective_date_utc").alias("file_date"),
        timestamp_ntz_literal(utc_now()).alias("started_at"),
        col(ENTRY_ID_COL).alias("parent_process_log_id"),
    )
