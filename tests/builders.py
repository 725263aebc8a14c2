"""Builders for small test input tables. All values are synthetic."""

import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carbontally import Ledger
from carbontally.sources import schemas
from carbontally.sources.warehouse import Table

MONTH = date(2025, 1, 1)
LOADED_AT = datetime(2025, 2, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
SCHEMAS = {
    source.name: source.ddl
    for source in (
        schemas.RAW_SKU_BILLS,
        schemas.RAW_PROJECT_USAGE,
        schemas.DIM_REGIONS,
        schemas.EXPORT_FILES,
        schemas.REGION_UPDATES,
        schemas.USAGE_QUANTITIES,
        schemas.SKU_PAIR_REVIEWS,
    )
}

BILL_HEADER = (
    "provider,SKU Description,Usage category,Product category,Total emissions kgCO2"
)
USAGE_HEADER = (
    "provider,SKU Description,Product,Region,Emissions kgCO2 % of total emissions"
)


def bill(
    sku,
    kg,
    category="Compute",
    variant="grid",
    provider="AWS",
    month=MONTH,
    loaded=LOADED_AT,
):
    return (provider, sku, category, variant, kg, month, loaded)


def usage_row(
    project,
    sku,
    pct,
    host="eu.paas.example",
    provider="AWS",
    month=MONTH,
    loaded=LOADED_AT,
):
    return (provider, sku, project, host, pct, month, loaded)


def quantity_row(
    project, sku, quantity, unit="hour", load=None, provider="AWS", month=MONTH
):
    return (provider, sku, project, "eu.paas.example", month, quantity, unit, load)


def region(region_id, zone="Europe", timezone="Europe/Dublin"):
    return (region_id, "AWS", zone, timezone)


def export_file_row(
    file_id, text, kind="sku_bills", name=None, month=MONTH, delivered=LOADED_AT
):
    return (file_id, name or f"file-{file_id}.csv", kind, month, delivered, text)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, ddl_or_table: str, rows) -> DataFrame:
    """Create a DataFrame using a DDL schema string or the schema of a named input table."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS.get(ddl_or_table, ddl_or_table), rows)
    )


def make_ledger(spark: SparkSession, bills, usage, regions=(region("eu"),)) -> Ledger:
    return Ledger.of(
        make_df(spark, "raw_sku_bills", bills),
        make_df(spark, "raw_project_usage", usage),
        make_df(spark, "dim_regions", regions),
    )


def data_files(table: Table) -> set[Path]:
    """Return all part files under the table's directory."""
    return set(Path(table.path).rglob("part-*"))


def write_tables(data_dir: Path, **tables) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Stage and then rename so that a running stream never sees a partially written file.
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), data_dir / "incoming")
        (data_dir / "incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
