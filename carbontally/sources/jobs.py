"""Jobs that load deliveries from ``data_dir`` into tables under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.operators.joins import union_all
from carbontally.sources import exports, regions
from carbontally.sources.schemas import DIM_REGIONS, REGION_UPDATES
from carbontally.sources.warehouse import Warehouse


def load_sku_bill_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the billing CSV exports into the raw bills table and quarantine invalid lines."""
    return _load(exports.BILL_EXPORT, data_dir, Warehouse(spark, output_dir))


def load_project_usage_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the usage CSV exports into the raw usage table and quarantine invalid lines."""
    return _load(exports.USAGE_EXPORT, data_dir, Warehouse(spark, output_dir))


def load_all_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both CSV export types in one pass and return row counts by table and month."""
    warehouse = Warehouse(spark, output_dir)
    exports.load_exports(
        exports.read_deliveries(spark, data_dir), warehouse, *exports.EXPORTS
    )
    table_names = [export.source.name for export in exports.EXPORTS]
    loaded_df = union_all(
        warehouse.table(name)
        .read()
        .selectExpr(f"'{name}' AS raw_table", "billing_month")
        for name in table_names
    )
    return loaded_df.groupBy(loaded_df.columns).count()


def export_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an audit table with each delivered file's load status and line counts."""
    audit = exports.audit_deliveries(exports.read_deliveries(spark, data_dir))
    return Warehouse(spark, output_dir).publish("export_load_audit", audit)


def refresh_region_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert records from the regions API into the region dimension."""
    seed = DIM_REGIONS.read(spark, data_dir)
    updates = REGION_UPDATES.read(spark, data_dir)
    return regions.refresh_dimension(Warehouse(spark, output_dir), seed, updates)


def _load(export: exports.Export, data_dir: str, warehouse: Warehouse) -> DataFrame:
    exports.load_exports(
        exports.read_deliveries(warehouse.spark, data_dir), warehouse, export
    )
    return warehouse.table(export.source.name).read().drop("loaded_at", "file_name")
