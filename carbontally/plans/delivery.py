"""Ingest CSV exports, either as a standalone snapshot or by upserting into the bills table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.text import null_safe_isin
from carbontally.models.build import MERGED_BILLS_TABLE, ModelBuild
from carbontally.models.catalog import REGION_MART
from carbontally.models.staging import BILL_GRAIN
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import null_safe_join, union_all
from carbontally.quality.checks import run_checks
from carbontally.quality.suite import CHECKS, REPORT_TABLE
from carbontally.sources.exports import (
    BILL_EXPORT,
    EXPORTS,
    load_exports,
    read_deliveries,
)
from carbontally.sources.regions import refresh_dimension
from carbontally.sources.schemas import DIM_REGIONS, RAW_SKU_BILLS, REGION_UPDATES
from carbontally.sources.warehouse import Table, Warehouse

BILL_KEY = (*BILL_GRAIN, "product_category", "billing_month")


def run_delivery(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the exports, build all models, then publish and return the data quality report.

    Failed checks are reported but do not block publishing.
    """
    load_exports(read_deliveries(warehouse.spark, data_dir), warehouse, *EXPORTS)
    raw_tables = {
        export.source.name: warehouse.table(export.source.name) for export in EXPORTS
    }
    build = ModelBuild.from_folder(warehouse, data_dir, **raw_tables)
    build.run()
    return warehouse.publish(REPORT_TABLE, run_checks(build.read(), CHECKS))


def run_periodic_update(data_dir: str, warehouse: Warehouse) -> DataFrame:
    """Refresh the region dimension, upsert the exported bills, and rebuild the marts.

    A new warehouse is first seeded with the regions and bills in ``data_dir``, and its marts are
    built from those. Returns the region mart with the pre-update total per region and provider.
    """
    spark = warehouse.spark
    regions_table = warehouse.table(DIM_REGIONS.name)
    bills_table = _bills_table(warehouse)
    seed_df = DIM_REGIONS.read(spark, data_dir)
    region_mart = warehouse.table(REGION_MART)
    run_concurrently(
        spark,
        lambda: _initialize_if_missing(regions_table, seed_df),
        lambda: _initialize_if_missing(
            bills_table, RAW_SKU_BILLS.read(spark, data_dir)
        ),
    )
    if not region_mart.exists():
        ModelBuild.from_folder(warehouse, data_dir).run()
    join_keys = ["region", "provider"]
    previous_total = expr("sum(total_co2_kg) AS previous_total_co2_kg")

    def upsert_bills() -> None:
        exported_df = _load_exported_bills(read_deliveries(spark, data_dir), warehouse)
        bills_table.upsert(exported_df, BILL_KEY, replacing=exported_df)

    previous_df, *_ = run_concurrently(
        spark,
        lambda: checkpoint(region_mart.read().groupBy(*join_keys).agg(previous_total)),
        lambda: refresh_dimension(
            warehouse, seed_df, REGION_UPDATES.read(spark, data_dir)
        ),
        upsert_bills,
    )
    ModelBuild.from_folder(warehouse, data_dir).run()
    return null_safe_join(region_mart.read(), previous_df, join_keys, "left")


def merge_bills(
    files_df: DataFrame, history_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the exported bills into the bills table and return the outcome for every key.

    A missing table is initialized from ``history_df``. Only month partitions with new rows are
    rewritten, and they are committed atomically, so an interrupted merge is safe to rerun.
    """
    table = _bills_table(warehouse)
    _, exported_df = run_concurrently(
        warehouse.spark,
        lambda: _initialize_if_missing(table, history_df),
        lambda: _load_exported_bills(files_df, warehouse),
    )
    is_affected = null_safe_isin("billing_month", table.partitions_of(exported_df))
    snapshot_df = checkpoint(table.read().filter(is_affected))
    table.upsert(exported_df, BILL_KEY, replacing=exported_df)
    after_df = table.read()
    return _build_merge_report(
        snapshot_df.unionByName(after_df.filter(~is_affected)), exported_df, after_df
    )


def _bills_table(warehouse: Warehouse) -> Table:
    return warehouse.table(MERGED_BILLS_TABLE, partition_by="billing_month")


def _initialize_if_missing(table: Table, df: DataFrame) -> None:
    if not table.exists():
        table.replace(df)


def _load_exported_bills(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    load_exports(files_df, warehouse, BILL_EXPORT)
    return RAW_SKU_BILLS.conform(warehouse.table(RAW_SKU_BILLS.name).read())


def _build_merge_report(
    before_df: DataFrame, exported_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Compare pre-merge, exported and post-merge bills with one aggregation instead of joins."""
    sides = {"before": before_df, "exported": exported_df, "after": after_df}
    combined_df = union_all(
        bills_df.selectExpr(
            *BILL_KEY, f"'{side}' AS side", "total_emissions_kgco2 AS kg"
        )
        for side, bills_df in sides.items()
    )
    return combined_df.groupBy(*BILL_KEY).agg(
        expr("count_if(side = 'after') AS row_count"),
        expr("sum(kg) FILTER (WHERE side = 'after') AS total_kg"),
        expr("sum(kg) FILTER (WHERE side = 'before') AS previous_kg"),
        expr("""CASE WHEN NOT bool_or(side = 'exported') THEN 'kept'
                    WHEN bool_or(side = 'before') THEN 'replaced'
                    ELSE 'inserted' END AS outcome"""),
    )
