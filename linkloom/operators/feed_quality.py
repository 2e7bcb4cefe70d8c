"""Data quality metrics for pending files and the edges that ingesting them would produce."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from linkloom.functions import ids, paths
from linkloom.functions.columns import first_matching_label
from linkloom.operators.edges import (
    filter_dated_rows,
    derive_edges,
    extract_device_links,
    filter_merges,
)
from linkloom.operators.skew import skew_join, build_key_prefilter
from linkloom.schema import (
    DETACH,
    EDGE_DATE,
    ID_FIELDS,
    ID_SEPARATOR,
    INDIVIDUAL,
    LINK_KEY,
    NO_HOUSEHOLD,
    NODE,
    OPTED_OUT,
)
from linkloom.sources.workspace import materialize


def compute_ingest_funnel(feed_rows: DataFrame) -> DataFrame:
    """Count each file's records at every ingestion stage, from source rows to edges, in a single scan.

    Every node is a household, an orphan (no individual), a duplicate or an edge, so those four counts sum
    to ``node_count``.
    """
    node = col("node")
    individual = ids.empty_to_null(col("individual_id"))
    is_household = ids.is_household(node)
    is_link = ~is_household & individual.isNotNull()
    nodes = posexplode_outer(
        ids.extract_node_ids(col("device_id"), col("household_id"))
    ).alias("position", "node")
    count_conditions = {
        "source_rows": coalesce("position", lit(0)) == 0,
        "rows_without_node": node.isNull(),
        "node_count": node.isNotNull(),
        "household_nodes": is_household,
        "orphan_nodes": ~is_household & individual.isNull(),
    }
    # Null out the ids of dropped nodes so partial aggregation reduces them to one row per file before the shuffle.
    link_counts = (
        feed_rows.select("file_path", "individual_id", nodes)
        .groupBy(
            "file_path",
            when(is_link, individual).alias("individual"),
            when(is_link, node).alias("kept_node"),
        )
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return link_counts.groupBy("file_path").agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        F.sum(
            when(col("kept_node").isNotNull(), col("node_count") - 1).otherwise(0)
        ).alias("repeated_nodes"),
        count("kept_node").alias("edge_count"),
        count_if(col("individual") == OPTED_OUT).alias("detach_edges"),
    )


def profile_id_formats(feed_rows: DataFrame) -> DataFrame:
    """Profile the frequency of each value format per dataset and id field, to detect vendor format drift."""
    field, value = col("field_name"), col("value")
    sentinel = when(field == "individual_id", OPTED_OUT).when(
        field == "household_id", NO_HOUSEHOLD
    )
    id_format = first_matching_label(
        {
            "missing": value.isNull(),
            "sentinel": value == sentinel,
            "joined": value.contains(ID_SEPARATOR),
            "household": ids.is_household(value),
            "odd_characters": ~value.rlike(r"\A[\w-]*+\z"),
        },
        "plain",
    )
    fields = [ids.empty_to_null(col(name)).alias(name) for name in ID_FIELDS]
    format_stats = (
        feed_rows.select(
            paths.dataset_or_blank(col("file_path")).alias("dataset"), *fields
        )
        .unpivot("dataset", ID_FIELDS, "field_name", "value")
        .groupBy("dataset", field, value)
        .agg(count("*").alias("rows"))
        .groupBy("dataset", field, id_format.alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
        .fillna(0)
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("dataset", field)
    )
    return format_stats.select(
        "dataset",
        field,
        "shape",
        "row_count",
        share.alias("share"),
        "distinct_values",
        "min_length",
        "max_length",
    )


def find_redelivered_files(feed_rows: DataFrame) -> DataFrame:
    """Find file pairs where the distinct rows of ``file_path`` are a subset of those in ``contained_in``.

    Rows that occur in exactly the same files form an equivalence class, so the feed is first reduced to
    classes and their sizes; duplicate files then cost one class regardless of row count. Any superset of
    a file must contain its rarest class, so only those files are checked, and a file with a row found
    nowhere else has no candidates. The only collected array is bounded by the number of files.
    """
    file_classes = materialize(
        feed_rows.groupBy(*ID_FIELDS)
        .agg(sort_array(collect_set("file_path")).alias("files"))
        .groupBy("files")
        .agg(count("*").alias("rows"))
        .withColumns({"class": sha2(to_json("files"), 256), "spread": size("files")})
        .select("class", "spread", "rows", explode("files").alias("file_path"))
    )
    file_stats = file_classes.groupBy("file_path").agg(
        F.sum("rows").alias("size"),
        F.min(struct("spread", "class"))["class"].alias("class"),
    )
    containing_files = file_classes.select(
        "class", col("file_path").alias("contained_in")
    )
    candidates = (
        skew_join(containing_files, file_stats, "class", "inner")
        .filter(col("file_path") != col("contained_in"))
        .select("file_path", "contained_in", "size")
    )
    subset_pairs = (
        skew_join(file_classes, candidates, "file_path", "inner")
        .join(containing_files, ["class", "contained_in"], "semi")
        .groupBy("file_path", "contained_in", "size")
        .agg(F.sum("rows").alias("shared_rows"))
        .filter(col("shared_rows") == col("size"))
    )
    extra_rows = col("outer_size") - col("shared_rows")
    return subset_pairs.join(
        file_stats.select("file_path", "size").toDF("contained_in", "outer_size"),
        "contained_in",
    ).select(
        "file_path",
        "contained_in",
        "shared_rows",
        extra_rows.alias("extra_rows"),
        (extra_rows == 0).alias("identical"),
    )


def compute_file_contribution(feed_rows: DataFrame) -> DataFrame:
    """Count each dated file's edges, and the merges and detaches unique to that file.

    The store loses the unique edges if the file is withdrawn. The only collected array is bounded by the
    number of files per date.
    """
    is_unique = size("files") == 1
    is_detach = ids.edge_type(col(INDIVIDUAL)) == DETACH
    return (
        extract_device_links(filter_dated_rows(feed_rows))
        .groupBy(*LINK_KEY, "file_date")
        .agg(collect_set("file_path").alias("files"))
        .select(
            explode("files").alias("file_path"),
            is_unique.alias("sole"),
            is_detach.alias("detach"),
        )
        .groupBy("file_path")
        .agg(
            count("*").alias("edge_count"),
            count_if(col("sole") & ~col("detach")).alias("sole_merges"),
            count_if(col("sole") & col("detach")).alias("sole_detaches"),
        )
    )


def compute_edge_novelty(feed_rows: DataFrame, stored_edges: DataFrame) -> DataFrame:
    """Count pending merge edges per file date: known links, new links to known nodes, and links to new nodes."""
    pending_edges = materialize(
        filter_merges(derive_edges(filter_dated_rows(feed_rows)))
    )
    # Scan the store once, prefiltering on the pending nodes so that few unrelated links are shuffled.
    candidate_links = (
        filter_merges(stored_edges)
        .select(*LINK_KEY)
        .transform(build_key_prefilter(pending_edges, [NODE]))
    )
    known_links = materialize(candidate_links.distinct()).withColumn(
        "known_link", lit(True)
    )
    known_nodes = known_links.select(NODE, lit(True).alias("known_node")).distinct()
    return (
        skew_join(pending_edges.join(known_links, LINK_KEY, "left"), known_nodes, NODE)
        .groupBy(EDGE_DATE)
        .agg(
            count("*").alias("link_count"),
            count("known_link").alias("known_links"),
            (count("known_node") - count("known_link")).alias("new_links"),
            (count("*") - count("known_node")).alias("new_nodes"),
        )
    )
