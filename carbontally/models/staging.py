"""Staging models: minimal cleaning of raw bills and usage so they can be joined."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.text import is_admin_host, normalize_region, coalesce_unknown
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU, UNCATEGORIZED, Hosts

BILL_GRAIN = (*SKU, "usage_category")
STAGED_BILL_COLUMNS = (
    *BILL_GRAIN,
    "total_emissions_kgco2",
    "is_uncategorized",
    "product_category_variants",
)
STAGED_USAGE_COLUMNS = (
    *SKU,
    "project_id",
    "region",
    "geographic_zone",
    "timezone",
    "usage_pct_of_total",
    "is_admin_project",
)
REGION_METADATA_COLUMNS = ("geographic_zone", "timezone")


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column, using a filter that can be pushed down."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in required_cols))


def filter_valid_bills(raw_bills: DataFrame) -> DataFrame:
    """Return bill rows with a non-null emissions total."""
    return drop_incomplete_rows(raw_bills, ["total_emissions_kgco2"])


def filter_complete_usage(raw_usage: DataFrame) -> DataFrame:
    """Return usage rows with a non-null project and share."""
    return drop_incomplete_rows(raw_usage, ["product", "emissions_pct"])


def aggregate_billed_totals(
    raw_bills: DataFrame, keys: Sequence[str] = SKU
) -> DataFrame:
    """Sum valid bills per key as ``billed_kg``."""
    sum_expr = expr("sum(total_emissions_kgco2) AS billed_kg")
    return filter_valid_bills(raw_bills).groupBy(*keys).agg(sum_expr)


def stage_bills(raw_bills: DataFrame) -> DataFrame:
    """Aggregate each SKU's product-category variants, which the usage data does not distinguish.

    Supports batch and streaming input. Returns the published columns plus ``last_loaded_at``.
    """
    return (
        filter_valid_bills(raw_bills)
        .groupBy(*BILL_GRAIN)
        .agg(
            expr("sum(total_emissions_kgco2) AS total_emissions_kgco2"),
            expr(f"bool_or(product_category = '{UNCATEGORIZED}') AS is_uncategorized"),
            expr("count(*) AS product_category_variants"),
            expr("max(loaded_at) AS last_loaded_at"),
        )
    )


def enrich_regions(usage: DataFrame, regions: DataFrame) -> DataFrame:
    """Left join the zone and timezone on ``region``. Duplicate region keys fan out usage rows."""
    metadata = regions.selectExpr("region_id AS region", *REGION_METADATA_COLUMNS)
    return lookup_join(usage, metadata, ["region"], "left")


def with_region_metadata(usage: DataFrame, regions: DataFrame) -> DataFrame:
    """Like :func:`enrich_regions`, but fill missing metadata with ``Unknown``."""
    enriched = enrich_regions(usage, regions)
    return enriched.withColumns(
        {column: coalesce_unknown(column) for column in REGION_METADATA_COLUMNS}
    )


def clean_usage(raw_usage: DataFrame, hosts: Hosts) -> DataFrame:
    """Drop incomplete usage and add the project ID, region, fractional share and admin flag."""
    return filter_complete_usage(raw_usage).withColumns(
        {
            "project_id": expr("product"),
            "region": normalize_region(hosts),
            "usage_pct_of_total": expr("emissions_pct / 100"),
            "is_admin_project": is_admin_host(hosts),
        }
    )


def stage_usage(raw_usage: DataFrame, regions: DataFrame, hosts: Hosts) -> DataFrame:
    """Clean usage and add region metadata. Raw columns are retained for jobs that need dates."""
    return with_region_metadata(clean_usage(raw_usage, hosts), regions)
