"""Helpers for submitting independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carbontally.operators.checkpoints import checkpoint


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently to use cores that would otherwise be idle.

    Actions inherit the caller's job group. All of them finish before any exception is raised.
    """
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable(action)) for action in actions
        ]
    return [future.result() for future in futures]


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpoint, df) for df in dfs]
    )
