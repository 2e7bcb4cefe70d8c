"""Hilbert curve sharding over several metadata columns, so that a filter on any of them can skip files."""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from linkloom.llm.corpus import deduplicate_by_id, text_size
from linkloom.llm.kernels.hilbert import hilbert_index
from linkloom.llm.shuffles import running_total
from linkloom.sources.workspace import keeping_only_result, materialize

# These limits bound the broadcast (one row per shard) and the collect (one row per cell per dimension).
MAX_SHARDS = 1_000_000
MAX_BITS = 12


@keeping_only_result
def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Return each document's ``size``, ``curve`` index, ``shard`` and ``slot`` (0-based row number in the shard).

    Each dimension is quantized into ``2 ** bits`` cells by exact rank, which preserves order and reduces skew;
    nulls sort first. Documents are sorted by Hilbert index, then ``doc_id``, and split into contiguous ranges, so a
    dominant value simply spans several shards. When balancing by ``rows``, shard row counts differ by at most one.
    When balancing by ``bytes``, shard sizes differ from the mean by at most the size of the largest document.

    ``size`` is the UTF-8 byte length of the text plus 1, so null or empty text has size 1. Some shards are empty
    if there are fewer documents than shards. Long texts are not truncated, rows are deduplicated by id, rows with
    a null id are dropped, other columns are ignored, and empty input gives an empty result.
    """
    if balance not in ("bytes", "rows") or not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"balance 1 to {MAX_SHARDS} shards by bytes or by rows")
    if not 0 < bits <= MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"a dimension takes 1 to {MAX_BITS} bits, and all together 1 to 63"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text_size() + 1, *dimensions
    )
    df = materialize(df.toDF("doc_id", "size", *axes))
    weight = col("size") if balance == "bytes" else lit(1)
    row_count, total_weight = df.agg(count("*"), F.sum(weight)).fillna(1).first()

    @arrow_udf("long")
    def hilbert_udf(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.stack([cell.to_numpy() for cell in cells]), bits)
        )

    indexed = df.select(
        "doc_id",
        "size",
        hilbert_udf(*_quantize_axes(df, axes, row_count, bits)).alias("curve"),
    )
    ordered = running_total(materialize(indexed), ["curve", "doc_id"], weight, "before")
    if balance == "bytes":
        ordered = running_total(ordered, ["before"], lit(1), "rank")
    else:
        ordered = ordered.withColumn("rank", col("before"))
    sharded = ordered.withColumn(
        "shard", _position_to_bucket(col("before"), shards, total_weight)
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    slot = (col("rank") - col("first_rank")).alias("slot")
    return sharded.join(broadcast(first_ranks), "shard").select(
        "doc_id", "size", "curve", "shard", slot
    )


def write_shards(docs: DataFrame, assignments: DataFrame, folder: str) -> None:
    """Write the documents as Parquet, partitioned by shard and in the order given by :func:`assign_shards`.

    A large shard is written by several tasks. Existing ``shard`` and ``slot`` columns are replaced.
    """
    sharded = (
        deduplicate_by_id(docs)
        .drop("shard", "slot")
        .join(assignments.select("doc_id", "shard", "slot"), "doc_id")
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _position_to_bucket(position: Column, num_buckets: int, total: int) -> Column:
    """Map a position in ``[0, total)`` to an equal-width bucket, using decimals to avoid rounding and overflow."""
    return call_function(
        "div", position.cast("decimal(20)") * num_buckets, lit(max(total, 1))
    ).cast("int")


def _quantize_axes(
    df: DataFrame, axes: list[str], row_count: int, bits: int
) -> list[Column]:
    """Return one expression per axis that maps a value to the cell containing its midrank."""
    axis_structs = [
        struct(
            lit(index).alias("axis"),
            *[when(lit(name == axis), col(name)).alias(name) for name in axes],
        )
        for index, axis in enumerate(axes)
    ]
    value_counts = (
        df.select(inline(array(*axis_structs))).groupBy("axis", *axes).count()
    )
    ranked = running_total(value_counts, ["axis", *axes], col("count"), "before")
    twice_midrank = 2 * (col("before") - col("axis").cast("long") * row_count) + col(
        "count"
    )
    by_cell = ranked.groupBy(
        "axis",
        _position_to_bucket(twice_midrank, 1 << bits, 2 * row_count).alias("cell"),
    )
    cell_mins = sorted(
        by_cell.agg(*[F.min(axis).alias(axis) for axis in axes]).collect(),
        key=lambda row: row["cell"],
    )
    bounds = {
        axis: [(row[axis], row["cell"]) for row in cell_mins if row[axis] is not None]
        for axis in axes
    }
    return [_binary_search_cell(col(axis), [(None, 0), *bounds[axis]]) for axis in axes]


def _binary_search_cell(value: Column, bounds: list[tuple]) -> Column:
    """Build a binary search for the last cell whose lower bound is at most ``value``. Null maps to the first cell."""
    if len(bounds) == 1:
        return lit(bounds[0][1])
    mid = len(bounds) // 2
    return when(
        value >= lit(bounds[mid][0]), _binary_search_cell(value, bounds[mid:])
    ).otherwise(_binary_search_cell(value, bounds[:mid]))
