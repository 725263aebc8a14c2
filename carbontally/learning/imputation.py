"""Impute emissions for bill lines with no reported value, which staging would otherwise drop."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, expr, lit, try_divide

from carbontally.functions.periods import month_number
from carbontally.learning.regression import fit_residual_model
from carbontally.models.staging import BILL_GRAIN, drop_incomplete_rows
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU

# A series has at most one line per month, which bounds the size of each window partition.
_SERIES_KEYS = (*BILL_GRAIN, "product_category")
_LINE_KEYS = (*_SERIES_KEYS, "billing_month")


def impute_emissions(
    raw_bills: DataFrame, raw_usage: DataFrame, held_out_month: date = date(2025, 6, 1)
) -> DataFrame:
    """Estimate emissions for bill lines that have no value or are held out for evaluation.

    Emissions are modelled in log space. Each estimate is the series mean over the three months
    on either side, plus a residual correction fitted on the adjacent-month and long-run means.
    A series with no observations falls back to its SKU baseline, or to 0 if there is none.
    """
    lines = checkpoint(
        _with_neighbour_means(_prepare_bill_lines(raw_bills, held_out_month))
    )
    correction, baselines = run_concurrently(
        lines.sparkSession,
        lambda: fit_residual_model(lines, ["adjacent_gap", "long_run_gap"], "own_gap"),
        lambda: checkpoint(_estimate_sku_baselines(lines, raw_usage)),
    )
    estimate = exp(coalesce(col("nearby") + correction, "level"))
    return lookup_join(
        lines.filter("held_out OR reported_kg IS NULL"), baselines, SKU
    ).select(
        *_LINE_KEYS,
        "reported_kg",
        "held_out",
        coalesce(estimate, lit(0.0)).alias("estimated_kg"),
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the number of held-out lines and their median relative error."""
    return estimates.filter("held_out").selectExpr(
        "count(*) AS held_out_lines",
        "percentile_approx(abs(estimated_kg / reported_kg - 1), 0.5) AS median_relative_error",
    )


def _prepare_bill_lines(raw_bills: DataFrame, held_out_month: date) -> DataFrame:
    """Aggregate to one row per bill line. The model trains only on ``seen`` (log emissions)."""
    held_out_expr = f"(billing_month = DATE '{held_out_month}' AND reported_kg > 0) IS TRUE AS held_out"
    return (
        drop_incomplete_rows(raw_bills, [*SKU, "billing_month"])
        .groupBy(*_LINE_KEYS)
        .agg(expr("avg(total_emissions_kgco2) AS reported_kg"))
        .selectExpr("*", held_out_expr)
        .selectExpr(
            "*", "IF(reported_kg > 0 AND NOT held_out, ln(reported_kg), NULL) AS seen"
        )
    )


def _estimate_sku_baselines(lines: DataFrame, raw_usage: DataFrame) -> DataFrame:
    """Estimate each SKU's baseline log emissions per bill line.

    A SKU with no observations is estimated from its usage, at the average rate of its provider's
    other SKUs. If it has no usage either, it falls back to the provider mean.
    """
    usage = raw_usage.groupBy(*SKU).agg(expr("sum(emissions_pct) AS used_pct"))
    sku_stats = checkpoint(
        lines.groupBy(*SKU)
        .agg(expr("avg(seen) AS own_level"), expr("count(*) AS lines"))
        .join(usage, list(SKU), "left")
        .selectExpr(*SKU, "own_level", "ln(used_pct / lines) AS log_use")
    )
    provider_stats = sku_stats.groupBy("provider").agg(
        expr("avg(own_level - log_use) AS log_rate"),
        expr("avg(own_level) AS usual_level"),
    )
    return lookup_join(sku_stats, provider_stats, ["provider"]).selectExpr(
        *SKU, "coalesce(own_level, log_use + log_rate, usual_level) AS level"
    )


def _with_neighbour_means(lines: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("month_no")

    def leave_one_out_mean(frame: WindowSpec) -> Column:
        total = F.sum("seen").over(frame) - expr("coalesce(seen, 0)")
        return try_divide(
            total, count("seen").over(frame) - expr("int(seen IS NOT NULL)")
        )

    frames = {
        "adjacent": series_window.rangeBetween(-1, 1),
        "nearby": series_window.rangeBetween(-3, 3),
        "long_run": series_window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return (
        lines.withColumn("month_no", month_number())
        .withColumns(
            {name: leave_one_out_mean(frame) for name, frame in frames.items()}
        )
        .withColumn("nearby", coalesce("nearby", "long_run"))
        .selectExpr(
            *lines.columns,
            "nearby",
            "coalesce(adjacent - nearby, 0) AS adjacent_gap",
            "long_run - nearby AS long_run_gap",
            "seen - nearby AS own_gap",
        )
    )
