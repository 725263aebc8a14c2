"""Aggregation on high-cardinality keys with bounded task size.

A plain ``groupBy`` holds every key of an input split in memory during map-side aggregation, and a
split of compressed files can contain many millions. This module repartitions first, deriving the
partition count from the data size, so more data results in more tasks rather than larger ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, when, xxhash64

from carbontally.functions.names import unique_column_name
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.sizing import row_bytes

TASK_BYTES_SETTING = "spark.carbontally.groupingTaskBytes"
DEFAULT_TASK_BYTES = 64 * 1024 * 1024

# Sampling only affects partitioning; every row is aggregated.
_SAMPLE_FRACTION = 0.01
_CHUNKS_PER_TASK = 4
_SAMPLED_ROWS_THRESHOLD = 10


@dataclass(frozen=True)
class GroupingPlan:
    """Task count and hot key hashes (at most a few per task) for an aggregation."""

    keys: tuple[str, ...]
    tasks: int
    hot_hashes: list[int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "GroupingPlan":
        """Sample ``df`` to plan for it, or for derived data that is costlier to recompute."""
        spark = df.sparkSession
        sample = df.sample(_SAMPLE_FRACTION, seed=0).select(
            xxhash64(*keys).alias("hash"), row_bytes(df).alias("bytes")
        )
        key_sizes = checkpoint(
            sample.groupBy("hash").agg(
                expr("sum(bytes) AS bytes"), expr("count(*) AS rows")
            )
        )
        sampled_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
        tasks = estimate_task_count(spark, sampled_bytes / _SAMPLE_FRACTION)
        num_chunks = _CHUNKS_PER_TASK * max(
            tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        hot_keys = key_sizes.filter(
            f"bytes > {sampled_bytes // num_chunks} AND rows > {_SAMPLED_ROWS_THRESHOLD}"
        )
        return cls(tuple(keys), tasks, [row.hash for row in hot_keys.collect()])

    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(self.hot_hashes)

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by ``keys``, which must functionally determine the plan's keys."""
        if not self.hot_hashes:
            return df.repartition(self.tasks, *keys).groupBy(*keys).agg(*aggregates)
        # There are few hot keys, so they benefit from map-side aggregation before the shuffle.
        hot_df = df.filter(self.is_hot())
        non_hot_df = df.filter(~self.is_hot()).repartition(self.tasks, *keys)
        return (
            non_hot_df.groupBy(*keys)
            .agg(*aggregates)
            .union(hot_df.groupBy(*keys).agg(*aggregates))
        )


def estimate_task_count(spark: SparkSession, size_bytes: float) -> int:
    """Return the task count for the given in-memory size, with at least one task per core."""
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return max(ceil(size_bytes / task_bytes), spark.sparkContext.defaultParallelism)


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return the result of ``df.groupBy(*keys).agg(*aggregates)``. Reads ``df`` more than once."""
    return GroupingPlan.measure(df, keys).aggregate(df, keys, *aggregates)


def partial_aggregate_by(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like :func:`aggregate_by`, but return one row per input partition for each hot key.

    Use this for aggregates that grow with group size, such as lists. Adds an ``is_whole`` column,
    which is true for all other keys, as they are fully aggregated into a single row.
    """
    plan = GroupingPlan.measure(df, keys)
    salt_col = unique_column_name("_piece", df)
    if plan.hot_hashes:
        df = df.withColumn(salt_col, when(plan.is_hot(), spark_partition_id()))
        keys = [*keys, salt_col]
    partial_aggs = df.repartition(plan.tasks, *keys).groupBy(*keys).agg(*aggregates)
    return partial_aggs.drop(salt_col).withColumn("is_whole", ~plan.is_hot())
