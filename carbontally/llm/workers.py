"""Helpers for running this package's Python code on executors using Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carbontally.filesystem import Location, ScratchFolder
from carbontally.functions.names import unique_column_name
from carbontally.operators.checkpoints import get_checkpoint_root

# Maximum number of rows converted to Python objects at a time.
_ROW_BATCH_SIZE = 256
# Workers hold several copies of each batch, and Spark's default is too large for full-text rows.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_initialized_contexts: set[SparkContext] = set()


def with_computed_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` from the tuple that ``func(*input_cols)`` returns per row.

    Existing columns with the same names are replaced. Only ``input_cols`` are serialized to Python.
    """
    return with_computed_columns_batched(df, partial(map, func), schema, *input_cols)


def with_computed_columns_batched(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but ``func`` takes a list of values per input column."""
    _prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
            values = [
                column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns
            ]
            results.append(pa.array(list(func(*values)), arrow_type))
        _release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark doesn't inline it into later filters and run it twice.
    batch_udf = arrow_udf(process_batch, output_schema).asNondeterministic()
    result_col = unique_column_name("_computed", df)
    return (
        df.withColumn(result_col, batch_udf(*input_cols))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``transform``."""
    _prepare_workers(df.sparkSession)

    def iter_with_cleanup(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            _release_memory()

    return df.mapInArrow(lambda batches: transform(iter_with_cleanup(batches)), schema)


def _release_memory() -> None:
    """Release unused memory so allocators don't retain their peak usage in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship the package once per SparkContext."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        folder = ScratchFolder(spark, get_checkpoint_root(spark))
        archive = Location(spark, f"{folder.uri}/{folder.uri.rpartition('/')[2]}.zip")
        archive.create(_build_library_archive())
        spark.sparkContext.addPyFile(archive.absolute())
        _initialized_contexts.add(spark.sparkContext)


@cache
def _build_library_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
