"""Parse delivered CSV exports into typed rows.

Each file has its own column order, and every invalid line must be traceable to its file and line
number. Spark's CSV reader supports neither, so files are split and parsed with column expressions.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    when,
)

from carbontally.filesystem import Location
from carbontally.functions.records import (
    split_csv_fields,
    get_csv_value,
    parse_finite_decimal,
    has_valid_quoting,
    split_lines,
)
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import lookup_join
from carbontally.operators.sizing import repartition_if_small
from carbontally.sources.schemas import (
    EXPORT_FILES,
    RAW_PROJECT_USAGE,
    RAW_SKU_BILLS,
    SourceTable,
)
from carbontally.sources.warehouse import Warehouse

_HEADER_LINE_PATTERN = r"\A\x{FEFF}?+([^\n]*?)(?:\r?\n|\z)"
_FILE_NAME_PATTERN = r"\A(\w+?)_(\d{4}-\d{2})"
_FILE_COLUMNS = ("file_id", "file_name", "export_kind", "billing_month", "delivered_at")
_TEXT_FIELD_COUNT = 4


@dataclass(frozen=True)
class Export:
    """A CSV export type. ``source.headers`` lists four text fields, then one numeric field."""

    kind: str
    source: SourceTable

    @property
    def quarantine_table(self) -> str:
        return f"rejected_{self.kind}_lines"

    def matches(self) -> Column:
        return expr(f"export_kind = '{self.kind}'")

    def accepted_rows(self, lines: DataFrame) -> DataFrame:
        """Map this export's valid :func:`parse_lines` rows to raw rows with file and line info."""
        *text_columns, numeric_column = self.source.headers
        return lines.filter(self.matches() & isnull("reason")).selectExpr(
            "file_id",
            "line_no",
            "billing_month",
            *[f"text_{index} AS {name}" for index, name in enumerate(text_columns)],
            f"figure AS {numeric_column}",
            "delivered_at AS loaded_at",
            "file_name",
        )

    def rejected_lines(self, lines: DataFrame) -> DataFrame:
        """Return this export's invalid :func:`parse_lines` rows with their original text."""
        rejected = lines.filter(self.matches() & isnotnull("reason"))
        return rejected.select("file_id", "file_name", "line_no", "reason", "line")


BILL_EXPORT = Export("sku_bills", RAW_SKU_BILLS)
USAGE_EXPORT = Export("project_usage", RAW_PROJECT_USAGE)
EXPORTS = (BILL_EXPORT, USAGE_EXPORT)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``export_files`` from ``data_dir``, falling back to its ``exports`` subdirectory."""
    table_path = EXPORT_FILES.locate(spark, data_dir)
    if Location(spark, table_path).exists():
        return EXPORT_FILES.read_location(spark, table_path)
    return read_export_folder(spark, f"{data_dir}/exports")


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recursively read files named ``<kind>_<yyyy-MM>*.csv`` as ``export_files`` rows."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    files = reader.load(export_dir, pathGlobFilter="*.csv").selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS delivered_at",
        "CAST(content AS STRING) AS csv_text",
    )
    file_name_fields = {
        "export_kind": regexp_extract("file_name", _FILE_NAME_PATTERN, 1),
        "billing_month": regexp_extract("file_name", _FILE_NAME_PATTERN, 2).try_cast(
            "date"
        ),
    }
    return EXPORT_FILES.conform(files.withColumns(file_name_fields))


def mark_superseded(files: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag for files with a later delivery of the same kind and name.

    The latest delivery is selected from file metadata alone, and only duplicate keys are joined.
    """
    dedup_key = ["export_kind", "file_name"]
    redelivered = (
        files.groupBy(*dedup_key)
        .agg(
            expr("max_by(file_id, struct(delivered_at, file_id)) AS latest_id"),
            expr("count(*) AS deliveries"),
        )
        .filter("deliveries > 1")
        .drop("deliveries")
    )
    joined = lookup_join(files, redelivered, dedup_key, "left")
    is_superseded = expr("coalesce(file_id <> latest_id, false)")
    return joined.withColumn("superseded", is_superseded).drop("latest_id")


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into a row. Invalid rows include the raw ``line`` and a ``reason``."""
    lines = _split_lines(_parse_header(files)).filter("is_data")
    return _validate_lines(lines).selectExpr(
        *_FILE_COLUMNS,
        "line_no",
        *[f"text_{index}" for index in range(_TEXT_FIELD_COUNT)],
        "figure",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
    )


def load_exports(files: DataFrame, warehouse: Warehouse, *exports: Export) -> None:
    """Overwrite each export's raw and quarantine tables from its latest deliveries."""
    selected_files = files.filter(
        col("export_kind").isin([export.kind for export in exports])
    )
    lines = checkpoint(
        parse_lines(mark_superseded(selected_files).filter("NOT superseded"))
    )
    tables = {export.source.name: export.accepted_rows(lines) for export in exports}
    tables |= {
        export.quarantine_table: export.rejected_lines(lines) for export in exports
    }
    writes = [partial(warehouse.table(name).replace, df) for name, df in tables.items()]
    run_concurrently(warehouse.spark, *writes)


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Return each delivered file's load status and its data, accepted and rejected line counts."""
    status = expr("""CASE WHEN required_names IS NULL THEN 'unknown_kind'
                WHEN superseded THEN 'superseded'
                WHEN coalesce(csv_text, '') = '' THEN 'empty'
                WHEN NOT header_is_good THEN 'bad_header'
                ELSE 'loaded' END""")
    files_with_status = _parse_header(mark_superseded(files)).withColumn(
        "status", status
    )
    is_rejected = "status IN ('loaded', 'bad_header') AND reason IS NOT NULL"
    return (
        _validate_lines(_split_lines(files_with_status))
        .groupBy("file_id", "file_name", "export_kind", "status")
        .agg(
            expr("count_if(is_data) AS data_lines"),
            expr(
                "count_if(is_data AND status = 'loaded' AND reason IS NULL) AS accepted_lines"
            ),
            expr(f"count_if(is_data AND {is_rejected}) AS rejected_lines"),
        )
    )


def _parse_header(files: DataFrame) -> DataFrame:
    """Parse each file's header once, adding its ``width`` and required field ``positions``."""
    required = [
        when(e.matches(), lit(list(e.source.headers.values()))) for e in EXPORTS
    ]
    has_required_once = (
        "forall(required_names, name -> size(filter(names, n -> n = name)) = 1)"
    )
    positions = (
        "transform(required_names, name -> int(nullif(array_position(names, name), 0)))"
    )
    names = split_csv_fields(regexp_extract("csv_text", _HEADER_LINE_PATTERN, 1))
    return files.withColumns(
        {"required_names": coalesce(*required), "names": names}
    ).withColumns(
        {
            "width": size("names"),
            "positions": expr(positions),
            "header_is_good": has_valid_quoting("names") & expr(has_required_once),
        }
    )


def _split_lines(files: DataFrame) -> DataFrame:
    indexed_lines = posexplode_outer(split_lines("csv_text")).alias("index", "line")
    chunk_id = expr("index div 1000")
    lines = repartition_if_small(files.select("*", indexed_lines), "file_id", chunk_id)
    return lines.selectExpr(
        "*", "index + 1L AS line_no", "index > 0 AND line <> '' AS is_data"
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parsed fields and a rejection ``reason``, which is null for valid lines."""
    names = [*(f"text_{index}" for index in range(_TEXT_FIELD_COUNT)), "figure_text"]
    values = {
        name: get_csv_value("fields", f"positions[{i}]") for i, name in enumerate(names)
    }
    reason = expr(
        """CASE WHEN NOT header_is_good THEN 'bad_header'
                WHEN NOT is_intact THEN 'broken_quoting'
                WHEN size(fields) <> width THEN 'wrong_field_count'
                WHEN figure IS NULL AND figure_text IS NOT NULL THEN 'bad_number' END"""
    )
    return (
        lines.withColumn("fields", split_csv_fields("line"))
        .withColumns({**values, "is_intact": has_valid_quoting("fields")})
        .withColumn("figure", parse_finite_decimal("figure_text"))
        .withColumn("reason", reason)
    )
