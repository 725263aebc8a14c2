"""Multi-step pipeline jobs that read from ``data_dir`` and write to ``output_dir``."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from carbontally.models.build import ModelBuild
from carbontally.models.catalog import (
    PROJECT_MART,
    sort_by_greenness,
    sort_by_emissions_desc,
)
from carbontally.models.ledger import Ledger
from carbontally.plans.backfill import HISTORY_TABLE, backfill
from carbontally.plans.delivery import merge_bills, run_delivery, run_periodic_update
from carbontally.plans.incremental import IncrementalProjectMart
from carbontally.plans.release import release_marts
from carbontally.sources.exports import read_deliveries
from carbontally.sources.schemas import RAW_SKU_BILLS
from carbontally.sources.warehouse import Warehouse

# Default cutoffs at which the project mart is restated.
YEAR_END_CUTOFFS = (datetime(2025, 12, 1, tzinfo=UTC), datetime(2026, 1, 1, tzinfo=UTC))


def build_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the region dimension, the three views and the three marts, and summarize each."""
    build = ModelBuild.from_folder(Warehouse(spark, output_dir), data_dir)
    build.run()
    return build.describe()


def build_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register only the three views for SQL queries in this session, and summarize each."""
    build = ModelBuild.from_folder(Warehouse(spark, output_dir), data_dir)
    return build.describe(build.run(["staging", "intermediate"]))


def exports_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into raw tables, build and check the marts, and return ranked projects."""
    warehouse = Warehouse(spark, output_dir)
    run_delivery(data_dir, warehouse)
    return sort_by_emissions_desc(warehouse.table(PROJECT_MART).read())


def publish_marts_if_checks_pass(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each mart only if its checks pass, and quarantine failing rows for inspection."""
    return release_marts(data_dir, Warehouse(spark, output_dir))


def merge_bill_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated billing exports into the bills table, and report the changes."""
    files_df = read_deliveries(spark, data_dir)
    history_df = RAW_SKU_BILLS.read(spark, data_dir)
    return merge_bills(files_df, history_df, Warehouse(spark, output_dir))


def rebuild_from_stored_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored regions and bills, rebuild the marts, and return old and new region totals."""
    return sort_by_greenness(
        run_periodic_update(data_dir, Warehouse(spark, output_dir))
    )


def incremental_project_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = YEAR_END_CUTOFFS,
) -> DataFrame:
    """Incrementally update the project mart and return it with its previous totals and ranks.

    Rows from new files are applied up to each cutoff in order, followed by the remaining rows.
    """
    incremental = IncrementalProjectMart(Warehouse(spark, output_dir), data_dir)
    incremental.catch_up(cutoffs)
    return incremental.mart.read()


def monthly_allocation_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill allocations per billing month, skipping completed months not listed in ``redo``."""
    warehouse = Warehouse(spark, output_dir)
    backfill(Ledger.read(spark, data_dir), warehouse, redo)
    return warehouse.table(HISTORY_TABLE).read()
