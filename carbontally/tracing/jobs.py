"""Jobs that each show one intermediate step of the models, in pipeline order.

They contain no business logic: each calls the same function as the models and selects the columns
relevant to that step.
"""

from pyspark.sql import DataFrame, SparkSession

from carbontally.functions.amounts import to_kg
from carbontally.models import allocation, catalog, forecast, reports, staging
from carbontally.models.ledger import Ledger
from carbontally.models.reports import PROJECT_GRAIN, REGION_GRAIN
from carbontally.models.staging import BILL_GRAIN
from carbontally.settings import SKU, USAGE_CATEGORIES


def trace_raw_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw bills with their declared schema applied."""
    return Ledger.read(spark, data_dir).raw_bills


def trace_raw_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw usage with its declared schema applied."""
    return Ledger.read(spark, data_dir).raw_usage


def trace_sku_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many bill rows were merged into each staged SKU."""
    bills = Ledger.read(spark, data_dir).staged_bills
    return bills.select(*BILL_GRAIN, "product_category_variants")


def trace_uncategorized_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which staged SKUs have an uncategorized variant."""
    return Ledger.read(spark, data_dir).staged_bills.select(
        *BILL_GRAIN, "is_uncategorized"
    )


def trace_complete_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show usage after dropping rows with a missing project or share."""
    return staging.filter_complete_usage(Ledger.read(spark, data_dir).raw_usage)


def trace_usage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each usage row's SKU and project keys under their standardized column names."""
    return Ledger.read(spark, data_dir).clean_usage.select(*SKU, "project_id")


def trace_usage_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each exported percentage and the fraction it is converted to."""
    usage = Ledger.read(spark, data_dir).clean_usage
    return usage.select("project_id", *SKU, "emissions_pct", "usage_pct_of_total")


def trace_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage rows by host and the region it maps to."""
    return (
        Ledger.read(spark, data_dir)
        .clean_usage.groupBy("region_host", "region")
        .count()
    )


def trace_admin_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage rows by project, host and the admin flag derived from the host."""
    usage = Ledger.read(spark, data_dir).clean_usage
    return usage.groupBy("project_id", "region_host", "is_admin_project").count()


def trace_region_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the region lookup result for each usage row, with nulls for unmatched regions."""
    ledger = Ledger.read(spark, data_dir)
    enriched = staging.enrich_regions(ledger.clean_usage, ledger.regions)
    return enriched.select("project_id", "region", *staging.REGION_METADATA_COLUMNS)


def trace_region_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged usage rows by region, zone and timezone, after filling missing values."""
    usage = Ledger.read(spark, data_dir).staged_usage
    return usage.groupBy("region", *staging.REGION_METADATA_COLUMNS).count()


def trace_bill_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage rows joined to each staged bill, per project."""
    return (
        Ledger.read(spark, data_dir)
        .allocated.groupBy("project_id", *BILL_GRAIN)
        .count()
    )


def trace_allocated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each allocated amount and its two factors, the SKU total and the usage share."""
    factors = ("total_emissions_kgco2", "usage_pct_of_total")
    return Ledger.read(spark, data_dir).allocated.select(
        "project_id",
        *BILL_GRAIN,
        *factors,
        to_kg("co2_mg").alias("co2_allocated_kgco2"),
    )


def trace_regional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the region report's input: the allocation without admin rows and internal regions."""
    return allocation.to_published_allocation(Ledger.read(spark, data_dir).regional)


def trace_project_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the unrounded total for each row of the project report."""
    totals = allocation.sum_emissions(
        Ledger.read(spark, data_dir).allocated, PROJECT_GRAIN
    )
    return totals.select(*PROJECT_GRAIN, to_kg("co2_mg").alias("co2_kg"))


def trace_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each project's total rounded to every precision used in the reports."""
    totals = allocation.sum_emissions(
        Ledger.read(spark, data_dir).allocated, ["project_id"]
    )
    rounded = [
        to_kg("co2_mg", decimals).alias(f"kg_{decimals}")
        for decimals in (6, 4, 2, 1, 0)
    ]
    return totals.select("project_id", *rounded)


def trace_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each project's emissions in kilograms by usage category."""
    totals = reports.aggregate_project_totals(Ledger.read(spark, data_dir).allocated)
    return totals.select(
        *PROJECT_GRAIN, *map(reports.category_column, USAGE_CATEGORIES)
    )


def trace_project_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each project's rounded total and its share of overall emissions."""
    report = reports.build_project_report(Ledger.read(spark, data_dir).allocated)
    return report.select(*PROJECT_GRAIN, "total_co2_kg", "pct_of_total_co2")


def trace_project_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each project's rounded total and emissions rank."""
    report = reports.build_project_report(Ledger.read(spark, data_dir).allocated)
    return report.select(*PROJECT_GRAIN, "total_co2_kg", "co2_rank")


def trace_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the project totals in report order, sorted by emissions descending."""
    totals = reports.aggregate_project_totals(Ledger.read(spark, data_dir).allocated)
    return catalog.sort_by_emissions_desc(
        totals.select(*PROJECT_GRAIN, to_kg("total_mg").alias("total_co2_kg"))
    )


def trace_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show exact distinct counts of projects and SKUs for each region."""
    totals = reports.aggregate_region_totals(Ledger.read(spark, data_dir).regional)
    return totals.select(*REGION_GRAIN, "project_count", "sku_count")


def trace_region_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each region's emissions per project and the project count used as the denominator."""
    totals = reports.aggregate_region_totals(Ledger.read(spark, data_dir).regional)
    intensity = to_kg("intensity_mg").alias("co2_per_project_kg")
    return totals.select(*REGION_GRAIN, "project_count", intensity)


def trace_region_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each region's emissions intensity and greenness rank."""
    report = reports.build_region_report(Ledger.read(spark, data_dir).regional)
    return report.select(*REGION_GRAIN, "co2_per_project_kg", "greenness_rank")


def trace_region_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each region's greenness rank and tier label."""
    report = reports.build_region_report(Ledger.read(spark, data_dir).regional)
    return report.select(*REGION_GRAIN, "greenness_rank", "greenness")


def trace_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the forecast baseline: project count, total emissions and average per project."""
    return _forecast(spark, data_dir).select(
        "current_projects", "current_total_co2_kg", "avg_co2_per_project_kg"
    )


def trace_project_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the forecast growth in project count."""
    return _forecast(spark, data_dir).select(
        "current_projects",
        "growth_pct",
        "new_projects",
        "projected_projects_20pct_growth",
    )


def trace_linear_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the current total, the projected increase and the resulting linear target."""
    return _forecast(spark, data_dir).select(
        "current_total_co2_kg", "co2_increase_kg", "projected_co2_kg"
    )


def trace_optimistic_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the savings against the linear target from routing new projects to greener regions."""
    return _forecast(spark, data_dir).select(
        "projected_co2_kg", "optimistic_co2_target_kg", "co2_savings_green_routing_kg"
    )


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.build_growth_forecast(Ledger.read(spark, data_dir).customer)
