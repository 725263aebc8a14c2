"""Peer comparisons of project emissions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbontally.functions.amounts import pct, ratio_to_positive, to_kg
from carbontally.functions.periods import month_bitmask_agg, month_period
from carbontally.models.allocation import allocate, customer_rows, sum_emissions
from carbontally.models.ledger import Ledger
from carbontally.operators.checkpoints import checkpoint, with_surrogate_key
from carbontally.operators.concurrency import checkpoint_concurrently
from carbontally.operators.joins import lookup_join
from carbontally.operators.ordering import rank
from carbontally.operators.set_similarity import find_lower_weight_similar_sets
from carbontally.settings import SKU


def compare_with_region(customer: DataFrame) -> DataFrame:
    """Compare each project with its peers in the same region and usage category.

    The median is exact. It is computed from the middle-ranked rows, so no group is collected.
    """
    peer_keys = ["region", "usage_category"]
    footprints = sum_emissions(
        customer.filter("region IS NOT NULL"), [*peer_keys, "project_id"]
    )
    ranked = rank(footprints, "co2_mg", tiebreak=["project_id"], group_by=peer_keys)
    median_rows = ranked.filter(
        "position IN ((group_rows + 1) div 2, (group_rows + 2) div 2)"
    )
    medians = median_rows.groupBy(*peer_keys).agg(expr("avg(co2_mg) AS median_mg"))
    return lookup_join(ranked, medians, peer_keys, null_safe=True).select(
        *peer_keys,
        "project_id",
        to_kg("co2_mg").alias("co2_kg"),
        expr("group_rows AS peer_count"),
        to_kg("median_mg").alias("peer_median_kg"),
        pct("rank - 1", "group_rows").alias("pct_peers_below"),
        ratio_to_positive("co2_mg", "median_mg").alias("ratio_to_median"),
    )


def find_similar_greener_projects(ledger: Ledger, min_skus: int = 3) -> DataFrame:
    """Match each project to a peer with similar SKUs and at most half its monthly emissions.

    Projects are similar if their SKU sets have a Jaccard similarity of at least 0.5. Every project
    with a qualifying peer gets one match.
    """
    bills = with_surrogate_key(ledger.staged_bills, "item")
    # A SKU has one bill row per usage category, and all of them must share the same item ID.
    item_id = F.min("item").over(Window.partitionBy(*SKU))
    bills = bills.select(*SKU, "total_emissions_kgco2", item_id.alias("item"))
    usage = customer_rows(ledger.staged_usage).filter("billing_month IS NOT NULL")
    subtotals = checkpoint(
        allocate(usage.withColumnRenamed("project_id", "id"), bills)
        .groupBy("id", "item", month_period())
        .agg(expr("sum(co2_mg) AS co2_mg"), month_bitmask_agg().alias("months"))
    )
    project_skus, weights = checkpoint_concurrently(
        subtotals.select("id", "item").distinct(),
        subtotals.groupBy("id", "period")
        .agg(expr("sum(co2_mg) AS co2_mg"), expr("bit_count(bit_or(months)) AS months"))
        .groupBy("id")
        .agg(expr("sum(co2_mg) / sum(months) AS weight")),
    )
    return find_lower_weight_similar_sets(
        project_skus, weights.filter("weight > 0"), min_skus
    ).select(
        expr("id AS project_id"),
        to_kg("weight").alias("monthly_kg"),
        expr("peer_id AS peer_project_id"),
        to_kg("peer_weight").alias("peer_monthly_kg"),
        "similarity",
    )
