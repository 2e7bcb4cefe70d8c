"""Lineage tracing for audit entries through their parent references."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, struct, when

from linkloom.operators.audit import ENTRY_ID_COL, START_TIME_COL, STATUS_COL
from linkloom.operators.skew import skew_join
from linkloom.schema import Process, Status
from linkloom.sources.workspace import materialize

JUMP_COLUMNS = ["ancestor", "depth", "failures", "at_root"]


def trace_lineage(entries: DataFrame) -> DataFrame:
    """Return each entry's root, depth, root source location and number of failed ancestors.

    An entry without a known parent is a root. All four values are null if the parent chain contains a cycle.

    Uses pointer jumping: each iteration replaces an entry's ancestor pointer with that ancestor's own
    pointer, doubling the distance covered, so the number of iterations is logarithmic in the depth.
    An entry is resolved once it reaches a root. Because depths are contiguous, an iteration that resolves
    no entries means that all remaining entries lead to cycles.
    """
    pointers = materialize(_init_ancestor_pointers(entries))
    resolved_dfs = [pointers.filter("at_root")]
    pending = pointers.filter(~col("at_root"))
    previous_count = None
    pending_count = pending.count()
    while pending_count not in (0, previous_count):
        pointers = materialize(
            _jump_pointers(
                pending, reduce(DataFrame.unionByName, resolved_dfs, pending)
            )
        )
        resolved_dfs.append(pointers.filter("at_root"))
        pending = pointers.filter(~col("at_root"))
        previous_count = pending_count
        pending_count = pending.count()
    sources = entries.select(
        col(ENTRY_ID_COL).alias("ancestor"), col("source_location").alias("root_source")
    )
    lineage = skew_join(
        reduce(DataFrame.unionByName, resolved_dfs), sources, "ancestor", "inner"
    ).select(
        ENTRY_ID_COL,
        col("ancestor").alias("root_log_id"),
        col("depth").cast("int"),
        "root_source",
        col("failures").cast("int").alias("failed_ancestors"),
    )
    return lineage.unionByName(pending.select(ENTRY_ID_COL), allowMissingColumns=True)


def find_unloaded_files(entries: DataFrame) -> DataFrame:
    """Find successfully ingested files with no successful downstream graph load, including retries.

    ``load_attempts`` counts the graph loads attempted for the file, and is 0 if it was never picked up.
    """
    is_load = col("process_id").isin(
        Process.FULL_GRAPH_LOAD, Process.INCREMENTAL_GRAPH_LOAD
    )
    is_ingestion = col("process_id").isin(Process.FULL_REFRESH, Process.INCREMENTAL)
    succeeded = col(STATUS_COL) == Status.SUCCESS
    return (
        entries.join(trace_lineage(entries), ENTRY_ID_COL)
        .filter(col("root_source") != "")
        .groupBy(col("root_source").alias("source_location"))
        .agg(
            F.min(when(is_ingestion & succeeded, col(START_TIME_COL))).alias(
                "ingested_at"
            ),
            count_if(is_load).alias("load_attempts"),
            bool_or(is_load & succeeded).alias("loaded"),
        )
        .filter(col("ingested_at").isNotNull() & ~col("loaded"))
        .drop("loaded")
    )


def _init_ancestor_pointers(entries: DataFrame) -> DataFrame:
    failed = (col(STATUS_COL) == Status.FAILURE).cast("long")
    parents = entries.filter(col(ENTRY_ID_COL) != 0).select(
        col(ENTRY_ID_COL).alias("parent"), failed.alias("failed")
    )
    is_root = col("failed").isNull()
    return skew_join(
        entries.select(ENTRY_ID_COL, col("parent_process_log_id").alias("parent")),
        parents,
        "parent",
    ).select(
        ENTRY_ID_COL,
        when(is_root, col(ENTRY_ID_COL)).otherwise(col("parent")).alias("ancestor"),
        (~is_root).cast("long").alias("depth"),
        coalesce("failed", lit(0)).alias("failures"),
        is_root.alias("at_root"),
    )


def _jump_pointers(pending: DataFrame, all_pointers: DataFrame) -> DataFrame:
    ancestor_pointers = all_pointers.select(
        col(ENTRY_ID_COL).alias("ancestor"), struct(*JUMP_COLUMNS).alias("onward")
    )
    return skew_join(pending, ancestor_pointers, "ancestor", "inner").select(
        ENTRY_ID_COL,
        "onward.ancestor",
        (col("depth") + col("onward.depth")).alias("depth"),
        (col("failures") + col("onward.failures")).alias("failures"),
        "onward.at_root",
    )
