"""Monthly emissions trends.

Rows are aggregated by month before applying window functions, so each project or region partition
has at most one row per month, regardless of usage volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, row_number, size, year

from carbontally.analysis.hotspots import largest_contributor
from carbontally.functions.amounts import median_of, ratio_to_positive, to_kg
from carbontally.functions.periods import is_billed_in_years, month_number, utc_midnight
from carbontally.functions.text import coalesce_unknown
from carbontally.models.allocation import sum_emissions
from carbontally.models.staging import REGION_METADATA_COLUMNS
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join


def compute_region_trend(allocations: DataFrame) -> DataFrame:
    """Compute monthly emissions per region, with MoM and YoY changes and year-to-date totals."""
    monthly = (
        allocations.filter("region IS NOT NULL")
        .groupBy("region", "billing_month")
        .agg(
            expr("sum(co2_mg) AS co2_mg"),
            expr("count(DISTINCT project_id) AS project_count"),
        )
        .withColumn("month_no", month_number())
    )
    region_window = Window.partitionBy("region").orderBy("month_no")
    ytd_window = Window.partitionBy("region", year("billing_month")).orderBy("month_no")
    with_comparisons = monthly.withColumns(
        {
            "month_ago": F.sum("co2_mg").over(region_window.rangeBetween(-1, -1)),
            "year_ago": F.sum("co2_mg").over(region_window.rangeBetween(-12, -12)),
            "to_date_mg": F.sum("co2_mg").over(ytd_window),
        }
    )
    return with_comparisons.select(
        "region",
        "billing_month",
        to_kg("co2_mg").alias("co2_kg"),
        "project_count",
        to_kg("co2_mg / project_count").alias("co2_per_project_kg"),
        ratio_to_positive("1e2 * (co2_mg - month_ago)", "month_ago").alias(
            "month_change_pct"
        ),
        ratio_to_positive("1e2 * (co2_mg - year_ago)", "year_ago").alias(
            "year_change_pct"
        ),
        to_kg("to_date_mg").alias("year_to_date_kg"),
    )


def compare_year_on_year(
    allocations: DataFrame, keys: Sequence[str], base_year: int
) -> DataFrame:
    """Sum emissions per key for the base year (``before_mg``) and the next year (``after_mg``).

    A total is null if the key has no rows in that year.
    """
    return (
        allocations.filter(is_billed_in_years(base_year, base_year + 1))
        .groupBy(*keys)
        .agg(
            expr(
                f"sum(IF(year(billing_month) = {base_year}, co2_mg, NULL)) AS before_mg"
            ),
            expr(
                f"sum(IF(year(billing_month) > {base_year}, co2_mg, NULL)) AS after_mg"
            ),
        )
    )


def decompose_yearly_change(allocations: DataFrame, base_year: int = 2024) -> DataFrame:
    """Break down each region's YoY change by new, churned, growing and shrinking projects."""
    metrics = {
        f"kg_{base_year}": "before_mg",
        f"kg_{base_year + 1}": "after_mg",
        "arrived_kg": "IF(before_mg IS NULL, after_mg, 0)",
        "left_kg": "IF(after_mg IS NULL, before_mg, 0)",
        "grown_kg": "greatest(after_mg - before_mg, 0)",
        "shrunk_kg": "greatest(before_mg - after_mg, 0)",
    }
    return (
        compare_year_on_year(allocations, ["region", "project_id"], base_year)
        .groupBy("region")
        .agg(
            *[
                to_kg(f"coalesce(sum({mg}), 0)").alias(name)
                for name, mg in metrics.items()
            ]
        )
    )


def detect_spikes(
    allocations: DataFrame,
    factor: float = 3,
    lookback_months: int = 6,
    min_history: int = 3,
) -> DataFrame:
    """Find months in which a project's emissions exceed ``factor`` times its trailing median."""
    keys = ["project_id", "billing_month"]
    project_window = Window.partitionBy("project_id").orderBy(month_number())
    lookback_window = project_window.rangeBetween(-lookback_months, -1)
    spikes = checkpoint(
        sum_emissions(allocations, keys)
        .withColumn("past", collect_list("co2_mg").over(lookback_window))
        .withColumn("history_months", size("past").cast("long"))
        .withColumn("usual_mg", median_of("past"))
        .filter(
            f"history_months >= {min_history} AND usual_mg > 0 AND co2_mg > {factor} * usual_mg"
        )
        .drop("past")
    )
    # Spikes are rare, so rescanning their rows is cheaper than shuffling every SKU description.
    spike_rows = lookup_join(allocations, spikes.select(*keys), keys, "semi")
    sku_totals = sum_emissions(spike_rows, [*keys, "sku_description"]).groupBy(*keys)
    return spikes.join(
        sku_totals.agg(largest_contributor("sku_description")), keys
    ).select(
        *keys,
        to_kg("co2_mg").alias("co2_kg"),
        "history_months",
        to_kg("usual_mg").alias("usual_kg"),
        expr("co2_mg / usual_mg AS spike_ratio"),
        expr("largest.sku_description AS top_sku"),
    )


def idle_projects(allocations: DataFrame, min_months: int = 3) -> DataFrame:
    """Find projects with constant emissions over consecutive months up to the latest in the data.

    Active usage varies from month to month. Constant emissions suggest provisioned but unused
    resources, making these projects candidates for shutdown. Projects that have already ended are
    excluded, and a month without usage breaks the streak.
    """
    monthly = sum_emissions(allocations, ["project_id", "billing_month"])
    monthly = checkpoint(monthly.withColumn("month_no", month_number()))
    latest_month = monthly.agg(F.max("month_no")).first()[0] or 0
    newest_first = Window.partitionBy("project_id").orderBy(desc("billing_month"))
    is_constant = F.min("co2_mg").over(newest_first) == F.max("co2_mg").over(
        newest_first
    )
    is_consecutive = row_number().over(newest_first) == latest_month + 1 - col(
        "month_no"
    )
    return (
        monthly.withColumn("is_flat", is_constant & is_consecutive)
        .filter("is_flat AND co2_mg > 0")
        .groupBy("project_id")
        .agg(
            expr("min(billing_month) AS idle_since"),
            expr("max(billing_month) AS last_month"),
            expr("count(*) AS idle_months"),
            to_kg("max(co2_mg)").alias("monthly_kg"),
            to_kg("sum(co2_mg)").alias("idle_kg"),
        )
        .filter(f"idle_months >= {min_months}")
    )


def aggregate_by_zone_as_of(allocations: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly emissions by each region's zone and timezone as of the start of the month.

    ``history`` is the output of :func:`carbontally.sources.regions.region_history`.
    """
    monthly = sum_emissions(allocations, ["region", "billing_month", "project_id"])
    versions = history.selectExpr(
        "region_id AS region", *REGION_METADATA_COLUMNS, "valid_from", "valid_to"
    )
    as_of_condition = expr(
        "valid_from <= began AND (began < valid_to OR valid_to IS NULL)"
    )
    return (
        lookup_join(
            monthly.withColumn("began", utc_midnight("billing_month")),
            versions,
            ["region"],
            "left",
            condition=as_of_condition,
        )
        .groupBy(
            "billing_month",
            *[coalesce_unknown(name).alias(name) for name in REGION_METADATA_COLUMNS],
        )
        .agg(
            to_kg("sum(co2_mg)").alias("co2_kg"),
            expr("count(DISTINCT project_id) AS project_count"),
        )
    )
