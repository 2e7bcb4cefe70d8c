"""Approximate queries using small, mergeable sketches, for cases that don't justify shuffling every id."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from linkloom.functions import ids, paths
from linkloom.functions.columns import explode_pairs
from linkloom.operators.calendar import build_date_spine
from linkloom.operators.edges import filter_merges
from linkloom.operators.skew import get_shuffle_partitions
from linkloom.schema import EDGE_DATE, ID_FIELDS, INDIVIDUAL, NODE, NODE_TYPE
from linkloom.sources.workspace import materialize

# 2**15 registers: a standard error of 0.6% in at most 32 KiB.
HLL_LG_CONFIG_K = 15

# A Bloom filter block is four 64-bit words sized for 16 ids. Each id sets two bits in every word of its block.
BLOOM_WORD_COLUMNS = ["word_0", "word_1", "word_2", "word_3"]
BLOOM_IDS_PER_BLOCK = 16
BLOOM_MIN_BLOCKS = 1024


def _hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K)


def _sketch_merge_salt(df: DataFrame) -> Column:
    """Return a salt column that distributes the merging of per-partition sketches across many tasks."""
    return (spark_partition_id() % get_shuffle_partitions(df.sparkSession)).alias(
        "lane"
    )


def build_daily_reach_sketches(edges: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the merged ``individuals`` and ``nodes`` per node type and day."""
    return (
        filter_merges(edges)
        .groupBy(NODE_TYPE, EDGE_DATE)
        .agg(
            _hll_sketch(INDIVIDUAL).alias("individuals"),
            _hll_sketch(NODE).alias("nodes"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate each day's distinct individuals and nodes over the trailing ``window_days``, from daily sketches."""
    window_end_date = explode(sequence(EDGE_DATE, date_add(EDGE_DATE, window_days - 1)))
    estimates = (
        sketches.withColumn(EDGE_DATE, window_end_date)
        .groupBy(NODE_TYPE, EDGE_DATE)
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("individuals", "nodes")
            ]
        )
    )
    date_spine = build_date_spine(sketches, EDGE_DATE, [NODE_TYPE])
    return (
        date_spine.join(estimates, [NODE_TYPE, EDGE_DATE], "left")
        .fillna(0)
        .withColumnRenamed(EDGE_DATE, "as_of_date")
    )


def estimate_dataset_overlap(feed_rows: DataFrame) -> DataFrame:
    """For each pair of datasets, estimate the distinct individuals in each, in their union and in their intersection.

    The feed is aggregated to one sketch per dataset in a single pass; only those sketches are paired.
    """
    dataset_sketches = materialize(
        feed_rows.filter(ids.is_person(col("individual_id")))
        .groupBy(
            paths.dataset_or_blank(col("file_path")).alias("dataset"),
            _sketch_merge_salt(feed_rows),
        )
        .agg(_hll_sketch("individual_id").alias("sketch"))
        .groupBy("dataset")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    dataset_names = dataset_sketches.agg(
        sort_array(collect_list("dataset")).alias("names")
    )
    pairs = dataset_names.select(explode_pairs(col("names"), "dataset_a", "dataset_b"))
    for side in "ab":
        pairs = pairs.join(
            dataset_sketches.toDF(f"dataset_{side}", f"sketch_{side}"),
            f"dataset_{side}",
        )
    count_a = hll_sketch_estimate("sketch_a")
    count_b = hll_sketch_estimate("sketch_b")
    # Clamp the union between the larger count and the sum of both, which also keeps the intersection in range.
    union_count = least(
        greatest(
            hll_sketch_estimate(hll_union("sketch_a", "sketch_b")), count_a, count_b
        ),
        count_a + count_b,
    )
    return pairs.select(
        "dataset_a",
        "dataset_b",
        count_a.alias("individuals_a"),
        count_b.alias("individuals_b"),
        union_count.alias("individuals_either"),
        (count_a + count_b - union_count).alias("individuals_both"),
    )


def find_hot_ids(feed_rows: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find the heavy hitters of each id field: values that appear in at least ``min_fraction`` of the rows.

    Values below half of ``min_fraction`` are never reported. Frequent-items sketches are built in one pass
    and their counts summed. They track enough items to keep the error under a quarter of ``min_fraction``,
    and the threshold is midway between the two bounds, so both guarantees are deterministic.
    """
    max_items_tracked = lit(math.ceil(24 / min_fraction))
    total_rows = feed_rows.agg(count("*")).scalar()
    return (
        feed_rows.groupBy(_sketch_merge_salt(feed_rows))
        .agg(
            *[
                call_function(
                    "approx_top_k", col(name), max_items_tracked, max_items_tracked
                ).alias(name)
                for name in ID_FIELDS
            ]
        )
        .unpivot([], ID_FIELDS, "field_name", "leaders")
        .select("field_name", inline("leaders").alias("id_value", "rows"))
        .groupBy("field_name", "id_value")
        .agg(F.sum("rows").alias("row_estimate"))
        .filter(
            col("id_value").isNotNull()
            & (col("row_estimate") >= total_rows * min_fraction * 0.75)
        )
    )


def _bloom_block_index(node: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(node), lit(num_blocks))


def _bloom_bit_masks(node: Column) -> list[Column]:
    hash_bits = xxhash64(lit("bits"), node)
    one = lit(1).cast("long")
    bit_masks = [
        call_function(
            "shiftleft", one, shiftright(hash_bits, 6 * n).bitwiseAND(63).cast("int")
        )
        for n in range(8)
    ]
    return [
        first.bitwiseOR(second)
        for first, second in zip(bit_masks[::2], bit_masks[1::2])
    ]


def build_bloom_filter(nodes: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter from distinct, materialized nodes, as a table that contains no ids.

    It uses about 2.5 bytes per node and has a false positive rate of about 0.2%. The table is built with
    an aggregation and probed with a join, so it never has to fit on one machine.
    """
    num_blocks = max(math.ceil(nodes.count() / BLOOM_IDS_PER_BLOCK), BLOOM_MIN_BLOCKS)
    word_aggs = [
        bit_or(mask).alias(word)
        for word, mask in zip(BLOOM_WORD_COLUMNS, _bloom_bit_masks(col(NODE)))
    ]
    bloom_filter = nodes.groupBy(
        _bloom_block_index(col(NODE), num_blocks).alias("block")
    ).agg(*word_aggs)
    return bloom_filter.withColumn("blocks", lit(num_blocks).cast("long"))


def probe_bloom_filter(bloom_filter: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``maybe_opted_out`` to distinct nodes: true for every node in the filter, with rare false positives."""
    num_blocks = bloom_filter.agg(F.max("blocks")).first()[0] or BLOOM_MIN_BLOCKS
    word_matches = [
        col(word).bitwiseAND(mask) == mask
        for word, mask in zip(BLOOM_WORD_COLUMNS, _bloom_bit_masks(col(NODE)))
    ]
    return (
        nodes.withColumn("block", _bloom_block_index(col(NODE), num_blocks))
        .join(bloom_filter, "block", "left")
        .select(
            *nodes.columns,
            coalesce(least(*word_matches), lit(False)).alias("maybe_opted_out"),
        )
    )
