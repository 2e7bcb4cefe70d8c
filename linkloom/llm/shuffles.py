"""Skew-resistant distributed operations: salted joins, running totals and connected components."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from linkloom.functions.blocks import label_components
from linkloom.llm.kernels.arrays import lengths_to_offsets
from linkloom.operators.graph import connected_components
from linkloom.operators.skew import skew_join
from linkloom.sources.workspace import keeping_only_result, materialize

ROWS_PER_SALT = 2_000
# Keys beyond this limit each hold less than 0.1% of the rows and are left to adaptive query execution.
MAX_SALTED_KEYS = 1_000
MAX_SALTS = 10_000
BLOCK_EDGES = 1_000_000


def salted_join(df: DataFrame, lookup: DataFrame, on: str, count_col: str) -> DataFrame:
    """Inner-join ``df`` to ``lookup``, which has one row per key and that key's row count in ``count_col``.

    Hot keys are salted in proportion to their row count. Only a bounded list of hot key hashes is broadcast.
    """
    frequent = lookup.filter(col(count_col) > ROWS_PER_SALT).select(
        xxhash64(on).alias("_hot"), count_col
    )
    salts_needed = least(ceil(F.max(count_col) / ROWS_PER_SALT), lit(MAX_SALTS)).alias(
        "_salts"
    )
    hot_keys = broadcast(
        frequent.orderBy(desc(count_col), "_hot")
        .limit(MAX_SALTED_KEYS)
        .groupBy("_hot")
        .agg(salts_needed)
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, xxhash64(on) == col("_hot"), "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return skew_join(salted, replicated, [on, "_salt"], "inner").drop("_salt")


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight`` as ``output_col``. The ``order_by`` columns must have no ties.

    Each range partition is summed in its own task. Only one total per partition is collected and broadcast.
    """
    partitioned = (
        df.withColumn("_weight", weight.cast("long"))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    partitioned = partitioned.withColumn("_range", spark_partition_id())
    local_sums = materialize(
        partitioned.mapInArrow(
            _accumulate_weights,
            partitioned.withColumn("_before", col("_weight")).schema,
        )
    )
    totals = (
        local_sums.groupBy("_range")
        .agg(F.sum("_weight").alias("total"))
        .toArrow()
        .sort_by("_range")
    )
    offsets = pa.table(
        {
            "_range": totals["_range"],
            "_base": lengths_to_offsets(totals["total"].to_numpy())[:-1],
        }
    )
    with_offsets = local_sums.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return with_offsets.select(
        *df.columns, (col("_base") + col("_before")).alias(output_col)
    )


def _accumulate_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        prefix_sums = total + lengths_to_offsets(batch["_weight"].to_numpy())
        total = prefix_sums[-1]
        yield batch.append_column("_before", pa.array(prefix_sums[:-1]))


@keeping_only_result
def smallest_reachable(links: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each linked ``vertex`` with the minimum id in its connected component, as ``component``.

    ``links`` is an edge list with two columns of long ids. Union-find runs on blocks of edges, and the roots are
    contracted until convergence. Up to ``block_edges`` edges fit in a single block, which needs no contraction.
    """
    edges = materialize(links.toDF("src", "dst").filter(col("src") != col("dst")))
    if edges.count() <= block_edges:
        return edges.coalesce(1).mapInArrow(_union_find, "vertex long, component long")
    labels = connected_components(
        edges.select(col("src").cast("string"), col("dst").cast("string"))
    )
    labels = labels.select(col("vertex").cast("long"), col("component").alias("label"))
    components = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return salted_join(labels, components, "label", "size").select(
        "vertex", "component"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        vertices, vertex_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = label_components(*vertex_indices.reshape(2, -1), len(vertices))
        yield pa.record_batch({"vertex": vertices, "component": vertices[roots]})
