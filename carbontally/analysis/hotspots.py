"""Rankings of the projects and SKUs with the highest emissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from carbontally.functions.amounts import pct, to_kg
from carbontally.models.allocation import sum_emissions
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordering import rank, running_totals, filter_top_ranked
from carbontally.settings import SKU


def largest_contributor(label: str, where: str = "true") -> Column:
    """Return an aggregate that selects the ``label`` and ``co2_mg`` of the highest-emitting row.

    Ties are broken by ``label`` in ascending order.
    """
    return expr(
        f"min(struct(-co2_mg, {label}, co2_mg)) FILTER (WHERE {where}) AS largest"
    )


def rank_top_emitters(customer: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top-emitting projects per region, including ties, each with its largest SKU."""
    sku_totals = sum_emissions(
        customer.filter("region IS NOT NULL"),
        ["region", "project_id", "sku_description"],
    )
    project_totals = checkpoint(
        sku_totals.groupBy("region", "project_id").agg(
            expr("sum(co2_mg) AS co2_mg"), largest_contributor("sku_description")
        )
    )
    region_totals = project_totals.groupBy("region").agg(
        expr("sum(co2_mg) AS region_mg")
    )
    top_projects = filter_top_ranked(project_totals, "co2_mg", ["region"], limit)
    return lookup_join(top_projects, region_totals, ["region"]).select(
        "region",
        "project_id",
        to_kg("co2_mg").alias("co2_kg"),
        expr("rank AS region_rank"),
        expr("largest.sku_description AS top_sku"),
        to_kg("largest.co2_mg").alias("top_sku_kg"),
        pct("co2_mg", "region_mg").alias("pct_of_region"),
    )


def sku_hotspots(allocated: DataFrame) -> DataFrame:
    """Rank SKUs by emissions, each with its project count, region count and top project."""
    # One row per SKU and project, plus one row per SKU and region with a null project.
    subtotals = (
        sum_emissions(allocated, [*SKU, "project_id", "region"])
        .groupingSets(
            [[*SKU, "project_id"], [*SKU, "region"]], *SKU, "project_id", "region"
        )
        .agg(expr("sum(co2_mg) AS co2_mg"))
    )
    sku_totals = subtotals.groupBy(*SKU).agg(
        expr("sum(co2_mg) FILTER (WHERE project_id IS NULL) AS sku_mg"),
        expr("count(project_id) AS project_count"),
        expr("count(region) AS region_count"),
        largest_contributor("project_id", where="project_id IS NOT NULL"),
    )
    return rank(sku_totals, "sku_mg", tiebreak=SKU, descending=True).select(
        *SKU,
        to_kg("sku_mg").alias("co2_kg"),
        "project_count",
        "region_count",
        expr("largest.project_id AS top_project_id"),
        to_kg("largest.co2_mg").alias("top_project_kg"),
        pct("sku_mg", "group_sku_mg").alias("pct_of_total"),
        expr("rank AS sku_rank"),
    )


def compute_pareto(customer: DataFrame, share_pct: int = 80) -> DataFrame:
    """Compute cumulative emissions over projects with positive totals, largest first.

    Flags the smallest set of projects that accounts for at least ``share_pct`` percent.
    """
    project_totals = sum_emissions(customer, ["project_id"]).filter("co2_mg > 0")
    cumulative = running_totals(
        project_totals, ["co2_mg"], [desc("co2_mg"), "project_id"]
    )
    in_top_share = f"(running_co2_mg - co2_mg) * 100BD < group_co2_mg * {share_pct}BD"
    return cumulative.select(
        "project_id",
        to_kg("co2_mg").alias("co2_kg"),
        expr("position AS list_position"),
        to_kg("running_co2_mg").alias("cumulative_kg"),
        pct("running_co2_mg", "group_co2_mg").alias("cumulative_pct"),
        expr(f"{in_top_share} AS in_top_{share_pct}"),
    )
