"""Jobs that each build a single model from the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from carbontally.models import catalog, forecast, reports
from carbontally.models.allocation import to_published_allocation
from carbontally.models.ledger import Ledger
from carbontally.sources.warehouse import Warehouse, publish_view


def stg_sku_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one emissions total per SKU and usage category as a view."""
    return _publish_view(catalog.STAGED_BILLS, Ledger.read(spark, data_dir))


def stg_project_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete usage rows, with normalized regions and an admin flag, as a view."""
    return _publish_view(catalog.STAGED_USAGE, Ledger.read(spark, data_dir))


def int_co2_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the emissions (kg) allocated to each usage row from its SKU's bills as a view."""
    return _publish_view(catalog.ALLOCATION, Ledger.read(spark, data_dir))


def store_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the allocation to a table for consumers that cannot access this session's views."""
    df = to_published_allocation(Ledger.read(spark, data_dir).allocated)
    return Warehouse(spark, output_dir).publish("stored_allocation", df)


def mart_co2_by_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranking of projects by emissions, used to prioritize reductions."""
    report = reports.build_project_report(Ledger.read(spark, data_dir).allocated)
    published = Warehouse(spark, output_dir).publish(catalog.PROJECT_MART, report)
    return catalog.sort_by_emissions_desc(published)


def mart_co2_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranking of regions by emissions per project, used to choose hosting regions."""
    report = reports.build_region_report(Ledger.read(spark, data_dir).regional)
    return catalog.sort_by_greenness(
        Warehouse(spark, output_dir).publish(catalog.REGION_MART, report)
    )


def mart_co2_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current baseline and the emission targets for 20% project growth."""
    report = forecast.build_growth_forecast(Ledger.read(spark, data_dir).customer)
    return Warehouse(spark, output_dir).publish(catalog.FORECAST_MART, report)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all allocated emissions by usage category."""
    return reports.category_share(Ledger.read(spark, data_dir).allocated)


def region_intensity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regions with the lowest and highest emissions per project."""
    return reports.compute_intensity_gap(
        reports.build_region_report(Ledger.read(spark, data_dir).regional)
    )


def _publish_view(name: str, ledger: Ledger) -> DataFrame:
    return publish_view(name, catalog.VIEWS[name].define(ledger))
