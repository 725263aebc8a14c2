"""Alternative allocation methods for analyses that the standard allocation does not support."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbontally.functions.amounts import ratio_to_positive, to_kg
from carbontally.models.allocation import customer_rows, sum_emissions
from carbontally.models.staging import aggregate_billed_totals
from carbontally.operators.alternating import Factor, fit_alternating_factors
from carbontally.operators.checkpoints import checkpoint, with_surrogate_key
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU


def allocate_full_bills(clean_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Allocate each SKU's full bill across projects in proportion to their positive shares.

    SKUs with no positive usage go to a null project, so every billed kilogram appears exactly once.
    """
    positive_usage = clean_usage.filter("emissions_pct > 0")
    shares = positive_usage.groupBy(*SKU).agg(expr("sum(emissions_pct) AS sku_pct"))
    skus = with_surrogate_key(
        aggregate_billed_totals(raw_bills).join(shares, list(SKU), "left"), "sku_id"
    )
    allocated = lookup_join(positive_usage, skus, SKU).selectExpr(
        "project_id",
        "provider",
        "sku_id",
        "billed_kg * (emissions_pct / sku_pct) AS kg",
    )
    unallocated = skus.filter("sku_pct IS NULL").selectExpr(
        "provider", "sku_id", "billed_kg AS kg"
    )
    return (
        allocated.unionByName(unallocated, allowMissingColumns=True)
        .groupBy("project_id", "provider")
        .agg(expr("sum(kg) AS co2_kg"), expr("count(DISTINCT sku_id) AS sku_count"))
    )


def split_by_product_category(
    clean_usage: DataFrame, raw_bills: DataFrame
) -> DataFrame:
    """Split each project's footprint by product category, which staging aggregates away."""
    category_bills = aggregate_billed_totals(raw_bills, [*SKU, "product_category"])
    return (
        lookup_join(clean_usage, category_bills, SKU)
        .groupBy("project_id", "product_category")
        .agg(
            expr("sum(billed_kg * usage_pct_of_total) AS co2_kg"),
            expr("count(DISTINCT sku_description) AS sku_count"),
        )
        .withColumn(
            "project_kg", F.sum("co2_kg").over(Window.partitionBy("project_id"))
        )
        .withColumn("pct_of_project", ratio_to_positive("100 * co2_kg", "project_kg"))
        .drop("project_kg")
    )


def allocate_admin_overhead(allocated: DataFrame) -> DataFrame:
    """Allocate admin emissions to customer projects in proportion to their positive emissions."""
    project_totals = checkpoint(
        sum_emissions(allocated, ["project_id", "is_admin_project"])
    )
    overhead_mg, allocation_base_mg = project_totals.selectExpr(
        "sum(IF(is_admin_project, co2_mg, 0))",
        "sum(IF(is_admin_project, 0, greatest(co2_mg, 0)))",
    ).first()
    overhead_rate = overhead_mg / allocation_base_mg if allocation_base_mg else 0.0
    return (
        customer_rows(project_totals)
        .select("project_id", to_kg("co2_mg").alias("own_kg"))
        .selectExpr(
            "*", f"IF(own_kg > 0, own_kg * {overhead_rate!r}D, 0) AS overhead_kg"
        )
        .selectExpr("*", "own_kg + overhead_kg AS loaded_kg")
    )


def reconcile_to_bills(
    clean_usage: DataFrame, raw_bills: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Reconcile the SKU bills and project shares reported in the exports.

    Iterative proportional fitting alternately scales the project-by-SKU matrix to each project's
    share of the billed total and to each SKU's bill. The SKU step runs last, so SKU totals match
    their bills exactly.
    """
    skus = with_surrogate_key(
        aggregate_billed_totals(raw_bills).filter("billed_kg > 0"), "sku_id"
    )
    shares = checkpoint(
        lookup_join(clean_usage.filter("emissions_pct > 0"), skus, SKU)
        .groupBy("project_id", "sku_id", "billed_kg")
        .agg(expr("sum(emissions_pct) AS share"))
    )
    # Project targets are proportional to their shares. The constant that converts shares to
    # kilograms cancels out in the SKU step, so it can be omitted during fitting.
    project_scales, sku_scales = fit_alternating_factors(
        shares,
        Factor("project_scale", ("project_id",), "sum(share) / sum(share * sku_scale)"),
        Factor("sku_scale", ("sku_id",), "max(billed_kg) / sum(share * project_scale)"),
        start=1,
        sweeps=sweeps,
    )
    used_skus = checkpoint(skus.join(sku_scales, "sku_id"))
    billed_kg = used_skus.agg(F.sum("billed_kg")).first()[0]
    kg_per_share = (
        billed_kg / shares.agg(F.sum("share")).first()[0] if billed_kg else 0.0
    )
    targets = shares.groupBy("project_id").agg(
        expr(f"sum(share) * {kg_per_share!r}D AS project_target_kg")
    )
    scaled = lookup_join(
        shares, targets.join(project_scales, "project_id"), ["project_id"]
    )
    return lookup_join(scaled, used_skus.drop("billed_kg"), ["sku_id"]).selectExpr(
        "project_id",
        *SKU,
        "share * project_scale * sku_scale AS balanced_kg",
        "project_target_kg",
    )
