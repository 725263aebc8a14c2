"""DataFrame size estimation, used to choose between broadcast and shuffle joins."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Per-row and per-field overhead in a hash table, excluding variable-length data.
_ROW_BYTES = 48
_FIELD_BYTES = 16

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def measure_size_bytes(df: DataFrame) -> int:
    """Return the in-memory size of ``df``. The first call scans it and caches the result."""
    if df not in _size_cache:
        scan_df = df.coalesce(1) if has_small_files(df) else df
        _size_cache[df] = scan_df.select(F.sum(row_bytes(df))).first()[0] or 0
    return _size_cache[df]


def row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size in bytes."""
    sizes = [_size_sql(f"`{field.name}`", field.dataType) for field in df.schema]
    return F.expr(f"{_ROW_BYTES}L + {' + '.join(sizes)}")


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, which every broadcast passes through."""
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


def has_small_files(df: DataFrame) -> bool:
    """Whether the rows have one input, whose files are within ``autoBroadcastJoinThreshold``.

    Such rows are cheap to compute twice. They need not be small, as files are compressed.
    """
    first_size, *other_sizes = _estimate_input_sizes(df)
    return not other_sizes and first_size <= _sql_conf(df).autoBroadcastJoinThreshold()


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan with only projections and filters, and so cheap to reread."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all cores if the input has too few file splits to use them.

    Intended for expensive per-row work. Large inputs are unchanged, so the shuffle is always small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if max(_estimate_input_sizes(df)) >= cores * _sql_conf(df).filesMaxPartitionBytes():
        return df
    return df.repartition(cores, *keys)


def _estimate_input_sizes(df: DataFrame) -> list[int]:
    """Return the input sizes shown by ``explain("cost")``. Uses file sizes and runs no job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        element_size = _size_sql("element", data_type.elementType)
        total_size = (
            f"aggregate({expr}, 0L, (total, element) -> total + {element_size})"
        )
        return f"{_FIELD_BYTES} + coalesce({total_size}, 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_FIELD_BYTES} + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, AtomicType):
        return str(_FIELD_BYTES)
    raise TypeError(f"Cannot measure {expr} of type {data_type.simpleString()}")
