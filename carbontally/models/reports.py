"""Reports that rank projects by emissions and regions by emissions per project."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbontally.functions.amounts import (
    mean_mg,
    ratio_to_positive,
    round_mg,
    rounded_pct,
    to_kg,
)
from carbontally.functions.text import to_column_label
from carbontally.operators.ordering import rank
from carbontally.settings import USAGE_CATEGORIES

PROJECT_GRAIN = ("project_id", "region", "is_admin_project", "provider")
REGION_GRAIN = ("region", "provider", "geographic_zone", "timezone")

# Usage categories with their own column in the region report.
REGION_CATEGORIES = ("Compute", "Storage", "Data Transfer")

# (Maximum rank, label) for each greenness tier. Ranks beyond the last tier get DEFAULT_TIER.
GREENNESS_TIERS = (
    (1, "Lowest Carbon"),
    (2, "Very Low Carbon"),
    (4, "Low Carbon"),
    (6, "Medium Carbon"),
    (8, "High Carbon"),
)
DEFAULT_TIER = "Very High Carbon"

_DISTINCT_SKU_COUNT_SQL = "count(DISTINCT sku_description)"


def category_column(category: str) -> str:
    return f"co2_{to_column_label(category)}_kg"


def category_breakdown(categories: Sequence[str], decimals: int) -> list[Column]:
    """Return an emissions (kg) aggregate per usage category, zero if the category has no rows."""
    return [
        to_kg(f"sum(IF(usage_category = '{category}', co2_mg, 0))", decimals).alias(
            category_column(category)
        )
        for category in categories
    ]


def greenness_tier(rank_col: str) -> Column:
    """Map a rank to its tier label. Tiers are based on rank, not value, so ties can skip a tier."""
    cases = [
        f"WHEN {rank_col} <= {max_rank} THEN '{label}'"
        for max_rank, label in GREENNESS_TIERS
    ]
    return expr(f"CASE {' '.join(cases)} ELSE '{DEFAULT_TIER}' END")


def aggregate_project_totals(
    allocated: DataFrame, sku_count: str = _DISTINCT_SKU_COUNT_SQL
) -> DataFrame:
    """Aggregate the allocation to project grain, with the rounded total as ``total_mg``."""
    return allocated.groupBy(*PROJECT_GRAIN).agg(
        round_mg("sum(co2_mg)", 4).alias("total_mg"),
        *category_breakdown(USAGE_CATEGORIES, 4),
        expr(f"{sku_count} AS sku_count"),
        expr("bool_or(is_uncategorized) AS has_uncategorized_skus"),
    )


def rank_emitters(totals: DataFrame) -> DataFrame:
    """Add ``total_co2_kg``, share and rank to project totals, all based on the rounded total."""
    return rank(
        totals, "total_mg", tiebreak=PROJECT_GRAIN, descending=True
    ).withColumns(
        {
            "total_co2_kg": to_kg("total_mg"),
            "pct_of_total_co2": rounded_pct("total_mg", "group_total_mg"),
            "co2_rank": expr("rank"),
        }
    )


def build_project_report(
    allocated: DataFrame, sku_count: str = _DISTINCT_SKU_COUNT_SQL
) -> DataFrame:
    """Rank projects, including admin projects, with one row per project, region and provider.

    Pass a custom ``sku_count`` expression if the input is already aggregated across SKUs.
    """
    return rank_emitters(aggregate_project_totals(allocated, sku_count)).select(
        *PROJECT_GRAIN,
        "total_co2_kg",
        *map(category_column, USAGE_CATEGORIES),
        "sku_count",
        "has_uncategorized_skus",
        "pct_of_total_co2",
        "co2_rank",
    )


def aggregate_region_totals(regional_df: DataFrame) -> DataFrame:
    """Aggregate the allocation to region grain, with ``total_mg`` and ``intensity_mg``.

    Intensity (emissions per project) is computed from the unrounded sum.
    """
    return regional_df.groupBy(*REGION_GRAIN).agg(
        round_mg("sum(co2_mg)", 2).alias("total_mg"),
        expr("count(DISTINCT project_id) AS project_count"),
        expr("count(DISTINCT sku_description) AS sku_count"),
        mean_mg("sum(co2_mg)", "count(DISTINCT project_id)").alias("intensity_mg"),
        *category_breakdown(REGION_CATEGORIES, 2),
    )


def build_region_report(regional_df: DataFrame) -> DataFrame:
    """Rank regions by emissions per project and assign greenness tiers."""
    # An unpartitioned window is safe: there is one row per region and provider at any data volume.
    global_window = Window.partitionBy()
    ranked = aggregate_region_totals(regional_df).withColumns(
        {
            "overall_mg": F.sum("total_mg").over(global_window),
            "greenness_rank": F.rank()
            .over(global_window.orderBy("intensity_mg"))
            .cast("long"),
        }
    )
    return ranked.select(
        *REGION_GRAIN,
        to_kg("total_mg").alias("total_co2_kg"),
        "project_count",
        "sku_count",
        to_kg("intensity_mg").alias("co2_per_project_kg"),
        *map(category_column, REGION_CATEGORIES),
        rounded_pct("total_mg", "overall_mg").alias("pct_of_total_co2"),
        "greenness_rank",
        greenness_tier("greenness_rank").alias("greenness"),
    )


def category_share(allocated: DataFrame) -> DataFrame:
    """Return emissions (kg) and share per usage category, including null and unlisted ones."""
    totals = allocated.groupBy("usage_category").agg(
        round_mg("sum(co2_mg)", 4).alias("total_mg")
    )
    return totals.withColumn(
        "overall_mg", F.sum("total_mg").over(Window.partitionBy())
    ).select(
        "usage_category",
        to_kg("total_mg").alias("total_co2_kg"),
        rounded_pct("total_mg", "overall_mg").alias("pct_of_total_co2"),
    )


def compute_intensity_gap(region_report: DataFrame) -> DataFrame:
    """Return the lowest- and highest-intensity regions and the ratio of their intensities.

    The ratio is an upper bound on the gain from any migration.
    """
    extremes = region_report.selectExpr(
        "min_by(region, struct(co2_per_project_kg, region)) AS greenest_region",
        "min(co2_per_project_kg) AS greenest_kg_per_project",
        "min_by(region, struct(-co2_per_project_kg, region)) AS least_green_region",
        "max(co2_per_project_kg) AS least_green_kg_per_project",
    )
    ratio = ratio_to_positive("least_green_kg_per_project", "greenest_kg_per_project")
    return extremes.withColumn("intensity_ratio", ratio)
