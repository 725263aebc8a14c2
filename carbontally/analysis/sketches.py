"""Approximate aggregations. Every row is scanned, but only bounded-size sketches are shuffled."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from carbontally.functions.amounts import to_kg
from carbontally.functions.periods import month_number
from carbontally.models.allocation import sum_emissions
from carbontally.models.staging import drop_incomplete_rows
from carbontally.settings import SKU

SKETCH_TABLE = "monthly_project_sketches"

# HyperLogLog with 2^14 registers: a standard error of 0.8%, in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
_NUM_WEIGHT_BUCKETS = 2**14


def estimate_region_intensity(regional: DataFrame) -> DataFrame:
    """Estimate region intensity from exact emissions, with approximate project and SKU counts."""
    region_totals = regional.groupBy("region", "provider").agg(
        to_kg("sum(co2_mg)").alias("co2_kg"),
        expr(f"hll_sketch_estimate({_hll_sketch_sql('project_id')}) AS project_count"),
        expr(f"hll_sketch_estimate({_hll_sketch_sql('sku_description')}) AS sku_count"),
    )
    return region_totals.selectExpr("*", "co2_kg / project_count AS co2_per_project_kg")


def estimate_footprint_quantiles(customer: DataFrame) -> DataFrame:
    """Compute the mean and approximate p50, p90 and p99 project footprints per region."""
    quantiles_sql = (
        f"percentile_approx(co2_mg, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    footprints = sum_emissions(
        customer.filter("region IS NOT NULL"), ["region", "project_id"]
    )
    return footprints.groupBy("region").agg(
        expr("count(*) AS project_count"),
        to_kg("sum(co2_mg) / count(*)").alias("mean_kg"),
        *[
            to_kg(f"{quantiles_sql}[{i}]").alias(f"p{p}_kg")
            for i, p in enumerate((50, 90, 99))
        ],
    )


def build_monthly_project_sketches(clean_usage: DataFrame) -> DataFrame:
    """Build one mergeable HLL ``sketch`` of active projects per region and month."""
    keys = ["region", "billing_month"]
    sketch = expr(f"{_hll_sketch_sql('project_id')} AS sketch")
    return drop_incomplete_rows(clean_usage, keys).groupBy(*keys).agg(sketch)


def estimate_rolling_active_projects(
    sketches: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate active projects from sketches, per month and over a trailing ``months`` window."""
    window = (
        Window.partitionBy("region").orderBy(month_number()).rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "region",
        "billing_month",
        expr("hll_sketch_estimate(sketch) AS month_projects"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "rolling_projects"
        ),
    )


def estimate_active_projects_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Merge sketches to estimate active projects per region over an inclusive range of months."""
    return (
        sketches.filter(col("billing_month").between(start, end))
        .groupBy("region")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS projects"))
    )


def find_heavy_hitter_skus(
    clean_usage: DataFrame, min_weight_pct: float = 0.5
) -> DataFrame:
    """Find SKUs that account for at least ``min_weight_pct`` percent of all positive usage shares.

    The first pass sums shares into a fixed number of hash buckets. A bucket's weight is an upper
    bound for every SKU in it, so the second pass aggregates only SKUs in the few heavy buckets and
    never shuffles the long tail. The threshold has a small tolerance so that floating-point
    rounding does not drop SKUs exactly on the boundary.
    """
    usage = drop_incomplete_rows(clean_usage, SKU).filter("emissions_pct > 0")
    usage = usage.withColumn("counter", pmod(xxhash64(*SKU), lit(_NUM_WEIGHT_BUCKETS)))
    buckets = usage.groupBy("counter").agg(expr("sum(emissions_pct) AS weight"))
    # The grand total sorts first, and at most 100 / min_weight_pct buckets can reach the threshold.
    with_total = buckets.rollup("counter").agg(expr("sum(weight) AS weight"))
    top_buckets = dict(
        with_total.orderBy(desc("weight")).take(int(100 / min_weight_pct) + 2)
    )
    total_weight = top_buckets.pop(None, 1.0)
    threshold = total_weight * min_weight_pct / 100 * (1 - 1e-9)
    heavy_buckets = [
        bucket for bucket, weight in top_buckets.items() if weight >= threshold
    ]
    return (
        usage.filter(col("counter").isin(heavy_buckets))
        .groupBy(*SKU)
        .agg(expr("sum(emissions_pct) AS weight"))
        .filter(col("weight") >= threshold)
        .selectExpr(*SKU, f"100 * weight / {total_weight!r}D AS weight_pct")
    )


def _hll_sketch_sql(column: str) -> str:
    # Hash values first because hll_sketch_agg ignores empty strings, which are valid IDs.
    return f"hll_sketch_agg(xxhash64({column}), {_HLL_LG_CONFIG_K})"
