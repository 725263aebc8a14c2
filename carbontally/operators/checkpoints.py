"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from carbontally.filesystem import ScratchFolder

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

    Unlike an RDD checkpoint, the result supports column pruning and has a known size, which is
    used to plan downstream joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint ``df`` bucketed by ``keys`` so repeated joins on those keys don't shuffle it."""
    spark = df.sparkSession
    table_name = f"checkpoint_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark)}/rows"
    )
    bucketed = spark.table(table_name)
    # The DataFrame retains the bucket spec, and dropping an external table leaves its files intact.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a numeric surrogate for a wide key, checkpointing the result to keep the IDs stable."""
    return checkpoint(df.selectExpr("*", f"monotonically_increasing_id() AS {key_col}"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that by default lasts for the application's lifetime."""
    folder = ScratchFolder(spark, get_checkpoint_root(spark))
    scoped_folders = _scoped_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.uri


@contextmanager
def short_lived_checkpoints() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this context's checkpoints on exit, so long-running jobs don't accumulate them.

    Yields a function for checkpointing results that must outlive the context.
    """
    folders: list[ScratchFolder] = []
    outer_context = copy_context()
    token = _scoped_folders.set(folders)
    try:
        yield lambda df: outer_context.copy().run(checkpoint, df)
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def get_checkpoint_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or else Spark's warehouse, which executors share just as well."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )
