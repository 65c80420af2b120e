"""Partitioning and join strategy helpers for cases where Spark's size estimates are misleading."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 40
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_tasks_for_table(materialized_df: DataFrame) -> int:
    """Return a task count that uses every core and is at least the table's partition count."""
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        materialized_df.rdd.getNumPartitions(),
    )


def num_tasks_for_items(spark: SparkSession, n_items: int, items_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to about ``items_per_task`` items.

    AQE sizes partitions by compressed bytes, which poorly predict the memory use of a step that expands its rows.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_items / items_per_task)
    )


def repartition_across_cores(materialized_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is much more expensive than its input size suggests."""
    return materialized_df.repartition(num_tasks_for_table(materialized_df), *keys)


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so AQE cannot coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def join_with_fixed_partitions(
    df: DataFrame, per_key: DataFrame, key: str, n_tasks: int, how: str = "inner"
) -> DataFrame:
    """Run a shuffle hash join in exactly ``n_tasks`` tasks, each holding its partition of ``per_key`` in memory.

    The planner resizes two shuffles that feed a join directly. Renaming the key after one of them preserves both.
    """
    build_side = (
        per_key.withColumnRenamed(key, "_key")
        .repartition(n_tasks, "_key")
        .withColumnRenamed("_key", key)
    )
    return df.repartition(n_tasks, key).join(build_side.hint("shuffle_hash"), key, how)


def splittable(per_key: DataFrame) -> DataFrame:
    """Make a join with this aggregate eligible for AQE skew handling.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate on the join key would
    feed the join without one, pinning each key to a single task. Repacking its columns hides its output partitioning
    from the planner, so the join adds the required shuffle.
    """
    return per_key.selectExpr("inline(array(struct(*)))")


def hint_shuffle_join(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded rows, whose size the planner underestimates from the pre-explode input."""
    return exploded_df.hint("merge")


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Scan a table to estimate its size and return whether it is small enough to broadcast."""
    return (
        materialized_df.select(F.sum(_estimate_row_bytes(materialized_df))).first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_row_bytes(df: DataFrame) -> Column:
    return ROW_OVERHEAD_BYTES + sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        payload_bytes = 8 * array_size(value)
    elif isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        return lit(8)
    return 8 + coalesce(payload_bytes, lit(0))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table is small enough, and a shuffle join otherwise.

    AQE would make this choice too, but only after shuffling the large side of the join.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else hint_shuffle_join(materialized_df)
    )


def tiered_join(df: DataFrame, per_key: DataFrame, key: str, tier: Column) -> DataFrame:
    """Join with a materialized table whose keys fall into a few tiers, with higher tiers more frequent in ``df``.

    The top tiers are broadcast up to the size limit, so only rows with rare keys are shuffled. If not all tiers fit,
    ``df`` is read twice.
    """
    tier_sizes = sorted(
        per_key.groupBy(tier).agg(F.sum(_estimate_row_bytes(per_key))).collect(),
        reverse=True,
    )
    n_broadcast_tiers = sum(
        total <= MAX_BROADCAST_BYTES
        for total in accumulate(size for _, size in tier_sizes)
    )
    if n_broadcast_tiers == len(tier_sizes):
        return df.join(broadcast(per_key), key)
    is_frequent = tier > tier_sizes[n_broadcast_tiers][0]
    frequent_lookup = per_key.filter(is_frequent)
    rare_key_rows = df.join(broadcast(frequent_lookup.select(key)), key, "left_anti")
    return df.join(broadcast(frequent_lookup), key).union(
        rare_key_rows.join(per_key.filter(~is_frequent), key)
    )


def salted_join(
    df: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` with a materialized table that has few rows per key.

    The ``n_rows`` column of ``per_key`` estimates each key's row count in ``df`` and must depend only on the key. The
    hottest keys are salted across multiple tasks, and their ``per_key`` rows are replicated for each salt.
    """
    max_salts = lit(get_shuffle_partitions(df.sparkSession))
    n_salts = least(
        greatest(ceil(col("n_rows") / ROWS_PER_SALT), lit(1)), max_salts
    ).cast("int")
    hot_keys = (
        per_key.filter(n_salts > 1).orderBy(desc("n_rows"), *keys).limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys.select(*keys, n_salts.alias("_n_salts")).distinct()
    salt = spark_partition_id() % coalesce("_n_salts", lit(1))
    salted = (
        df.join(broadcast(hot_keys), list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_n_salts")
    )
    replicated = per_key.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(hint_shuffle_join(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    df: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``per_key`` if it fits, avoiding a shuffle of ``df``; otherwise fall back to ``salted_join``."""
    if fits_broadcast(per_key):
        return df.join(broadcast(per_key), list(keys), how)
    return salted_join(df, per_key, keys, how)
