"""Shared helpers for reading corpus tables and text columns.

Null text is treated as empty. A *word* is a run of characters other than ASCII whitespace,
matching the behaviour of ``bytes.split()``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from carbontally.filesystem import Location

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(_table_path(data_dir, name))


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when any of the tables is overwritten or appended to."""
    return " ".join(
        Location(spark, _table_path(data_dir, name)).fingerprint() for name in names
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, for Python code that does not need to decode it."""
    return text_or_empty(column).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace malformed UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(text_or_empty(column))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
