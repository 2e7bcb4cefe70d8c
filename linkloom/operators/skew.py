"""Skew-tolerant joins that stay parallel when one key accounts for a large share of the rows.

The feed is inherently skewed: the opt-out marker, placeholder devices and public terminals each occur in
a sizeable fraction of all rows. Map-side partial aggregation handles this for aggregates; joins need :func:`skew_join`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

# A key with this share of the rows is hot, so there are at most 100. Each is spread over a bounded number of tasks.
HOT_SHARE = 0.01
MAX_SALTS = 256
# Maximum rows (two longs each) in the prefilter bitmap. At 20 million keys the false positive rate is about 1 in 7.
SIEVE_CELLS = 1 << 21


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``table`` that has a bounded number of rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come
    directly from a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the
    join key, before or after the join, prevents this, and the hot key silently runs in a single task. Also
    joining on a hash of the key forces dedicated shuffles, so the split always applies. No join hints are
    used: a side is broadcast only when Spark finds it under the broadcast threshold.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``; ``where`` is an additional join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {name: f"_table_{name}" for name in ("_route", *keys)}
    # Equal numbers of different widths hash differently, so cast both sides to the same type before hashing.
    key_hash = F.hash(*[col(name).try_cast(df.schema[name].dataType) for name in keys])
    left, right = (side.withColumn("_route", key_hash) for side in (df, table))
    conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        "_route", *right_aliases.values()
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a salted :func:`skew_join`, for data such as events whose rows are nearly identical within a hot key.

    Such rows compress so well that AQE, which measures partitions in bytes, doesn't detect the skew. An extra
    pass over ``df`` finds the hot keys, and only their rows in ``table`` are replicated for each salt.
    Salts depend on row position, so ``df`` must be materialized for a retried task to read it in the same order.
    """
    (hot_keys,) = df.freqItems([on], HOT_SHARE).first()
    num_salts = when(
        col(on).isin(hot_keys), min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salted = df.withColumn("_salt", monotonically_increasing_id() % num_salts)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return skew_join(salted, replicated, [on, "_salt"], how, where).drop("_salt")


def build_key_prefilter(
    df: DataFrame, on: Sequence[str], how: str = "semi"
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom-style filter that keeps every row whose key occurs in ``df``, plus a few false positives.

    The keys are broadcast as a bitmap of bounded size, regardless of their number. A large history is therefore scanned
    without a shuffle, and the downstream join scales with the batch. With ``anti`` the filter keeps the complement.
    """
    key_hash = xxhash64(*on)
    cell_index = pmod(shiftright(key_hash, 6), lit(SIEVE_CELLS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        df.groupBy(cell_index.alias("_cell")).agg(bit_or(bit_mask).alias("_bits"))
    ).alias("_sieve")
    is_set = (cell_index == col("_sieve._cell")) & (
        bit_mask.bitwiseAND(col("_sieve._bits")) != 0
    )
    return lambda history: history.join(bitmap, is_set, how)


def anti_join_history(
    df: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of the deduplicated ``df`` whose key is not in ``history``, which may be much larger."""
    keys = list(on)
    return df.join(
        history.select(*keys).transform(build_key_prefilter(df, keys)).distinct(),
        keys,
        "anti",
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that expand their input and must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
