"""Jobs that stream data added to ``data_dir`` since their last run into ``output_dir``.

Each job stops once it has caught up. To run one continuously, call ``start(..., every=...)`` on
an instance of its class.
"""

from pyspark.sql import DataFrame, SparkSession

from carbontally.models.ledger import Ledger
from carbontally.sources.schemas import EXPORT_FILES, RAW_PROJECT_USAGE, RAW_SKU_BILLS
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.bills import BillArrivalMatch, SkuTotals
from carbontally.streaming.emissions import RegionRanking, TargetAlerts, UsageAllocator
from carbontally.streaming.intake import (
    LoadQualityMonitor,
    UsageDeduplicator,
    UsageExportLoader,
)


def stream_usage_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new usage exports, replacing the existing rows of any redelivered file."""
    job = UsageExportLoader(Warehouse(spark, output_dir))
    return job.catch_up(EXPORT_FILES.read_stream(spark, data_dir))


def stream_drop_resent_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming usage rows."""
    job = UsageDeduplicator(Warehouse(spark, output_dir))
    return job.catch_up(RAW_PROJECT_USAGE.read_stream(spark, data_dir))


def stream_load_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily counts of incomplete, unbilled and late-arriving usage rows."""
    job = LoadQualityMonitor(
        Warehouse(spark, output_dir), RAW_SKU_BILLS.read(spark, data_dir)
    )
    return job.catch_up(RAW_PROJECT_USAGE.read_stream(spark, data_dir))


def stream_sku_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each SKU's staged total as bills arrive."""
    job = SkuTotals(Warehouse(spark, output_dir))
    return job.catch_up(RAW_SKU_BILLS.read_stream(spark, data_dir))


def stream_bill_arrival_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether the bill is on time, late or missing for each SKU and month with usage."""
    usage, bills = (
        s.read_stream(spark, data_dir) for s in (RAW_PROJECT_USAGE, RAW_SKU_BILLS)
    )
    return BillArrivalMatch(Warehouse(spark, output_dir)).catch_up(usage, bills)


def stream_allocate_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate emissions to incoming usage and update running project totals."""
    job = UsageAllocator(Warehouse(spark, output_dir), Ledger.read(spark, data_dir))
    return job.catch_up(RAW_PROJECT_USAGE.read_stream(spark, data_dir))


def stream_region_intensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly greenness ranking of regions as usage arrives."""
    job = RegionRanking(Warehouse(spark, output_dir), Ledger.read(spark, data_dir))
    return job.catch_up(RAW_PROJECT_USAGE.read_stream(spark, data_dir))


def stream_target_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Raise an alert when a project's annual emissions exceed the prior year's by more than 20%."""
    job = TargetAlerts(Warehouse(spark, output_dir), Ledger.read(spark, data_dir), year)
    return job.catch_up(RAW_PROJECT_USAGE.read_stream(spark, data_dir))
