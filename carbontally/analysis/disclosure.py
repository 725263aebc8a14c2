"""Reporting outputs for dashboards, customers and auditors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.amounts import to_kg
from carbontally.models.allocation import sum_emissions
from carbontally.operators.ordering import running_totals
from carbontally.settings import SKU

ROLLUP_HIERARCHY = ("provider", "geographic_zone", "region", "usage_category")


def rollup(customer: DataFrame) -> DataFrame:
    """Aggregate emissions and exact distinct counts at every level of the hierarchy.

    ``detail_level`` is the number of leading columns a row is grouped by, which distinguishes
    subtotal rows from nulls in the data.
    """
    # Pre-aggregate to distinct projects and SKUs at the finest grain, so the rollup expands only
    # those rows for each level instead of the full allocation.
    pre_aggregated = customer.groupingSets(
        [[*ROLLUP_HIERARCHY, "project_id"], [*ROLLUP_HIERARCHY, "sku_description"]],
        *ROLLUP_HIERARCHY,
        "project_id",
        "sku_description",
    ).agg(expr("sum(co2_mg) AS co2_mg"))
    rolled_up = pre_aggregated.rollup(*ROLLUP_HIERARCHY).agg(
        expr(f"{len(ROLLUP_HIERARCHY)} - bit_count(grouping_id()) AS detail_level"),
        to_kg("sum(IF(project_id IS NULL, co2_mg, 0))").alias("co2_kg"),
        expr("count(DISTINCT project_id) AS project_count"),
        expr("count(DISTINCT sku_description) AS sku_count"),
    )
    return rolled_up.selectExpr(
        "detail_level",
        "* EXCEPT (detail_level)",
        "co2_kg / project_count AS co2_per_project_kg",
    )


def build_project_statements(customer: DataFrame) -> DataFrame:
    """Build one statement per project with its total, regions and SKU lines, largest first.

    Each statement is a single document, so its lines are collected into one row, but only after
    they have been aggregated.
    """
    # One row per project and SKU, plus one row per project and region with a null provider.
    keys = ["project_id", *SKU, "region"]
    subtotals = (
        sum_emissions(customer, keys)
        .groupingSets([["project_id", *SKU], ["project_id", "region"]], *keys)
        .agg(expr("sum(co2_mg) AS co2_mg"))
    )
    statements = subtotals.groupBy("project_id").agg(
        to_kg("sum(co2_mg) FILTER (WHERE provider IS NULL)").alias("total_co2_kg"),
        expr("sort_array(collect_list(region)) AS regions"),
        expr(
            """sort_array(collect_list(struct(-co2_mg, provider, sku_description, co2_mg))
                          FILTER (WHERE provider IS NOT NULL)) AS sku_lines"""
        ),
    )
    line_sql = (
        "struct(line.provider, line.sku_description, line.co2_mg / 1e6 AS co2_kg)"
    )
    return statements.withColumn(
        "sku_lines", expr(f"transform(sku_lines, line -> {line_sql})")
    )


def assurance_sample(allocated: DataFrame, num_points: int = 200) -> DataFrame:
    """Draw a systematic sample of project and SKU totals, weighted by emissions.

    Cumulative emissions in key order are split into ``num_points`` equal intervals, each sampled
    at its midpoint. The sample is deterministic, so an auditor can reproduce it.
    """
    keys = ["project_id", *SKU]
    cumulative = running_totals(
        sum_emissions(allocated, keys).filter("co2_mg > 0"), ["co2_mg"], keys
    )

    def point_count_sql(mg: str) -> str:
        return f"(({mg}) * {2 * num_points}BD + group_co2_mg) div (group_co2_mg * 2BD)"

    hits_sql = f"{point_count_sql('running_co2_mg')} - {point_count_sql('running_co2_mg - co2_mg')}"
    return (
        cumulative.withColumn("hits", expr(hits_sql))
        .filter("hits > 0")
        .select(
            *keys,
            to_kg("co2_mg").alias("co2_kg"),
            "hits",
            to_kg(f"group_co2_mg / {num_points} * hits").alias("represented_kg"),
        )
    )
