"""Find the SKU with the lowest carbon intensity per metered unit among equivalent SKUs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.analysis.metering import join_monthly_readings_to_bills
from carbontally.functions.amounts import to_kg
from carbontally.learning.equivalence import Equivalence
from carbontally.models.allocation import sum_emissions
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU


def learn_substitutes(
    raw_bills: DataFrame,
    quantities: DataFrame,
    pair_reviews: DataFrame,
    standard_errors: float = 1,
) -> DataFrame:
    """Return the ``substitute`` and fractional emissions ``reduction`` for each replaceable SKU.

    The substitute is the lowest-intensity SKU with the same provider, ``work`` and unit, so it
    never has a substitute itself. The reduction is conservative: it compares the SKU's lower
    intensity bound with the substitute's upper bound, each ``standard_errors`` from its estimate.
    """
    equivalence, intensities = run_concurrently(
        raw_bills.sparkSession,
        lambda: Equivalence.learn(pair_reviews),
        lambda: _estimate_intensity_bounds(
            join_monthly_readings_to_bills(quantities, raw_bills), standard_errors
        ),
    )
    skus = checkpoint(equivalence.with_work(intensities))
    group_keys = ["provider", "work", "unit"]
    lowest_intensity = skus.groupBy(*group_keys).agg(
        expr("min(struct(at_most, sku_description)) AS best")
    )
    return (
        lookup_join(skus, lowest_intensity, group_keys)
        .selectExpr(
            *SKU,
            "best.sku_description AS substitute",
            "unit",
            "1 - exp(best.at_most - at_least) AS reduction",
        )
        .filter("reduction > 0")
    )


def recommend_substitutes(emissions: DataFrame, substitutes: DataFrame) -> DataFrame:
    """Return one row per project and replaceable SKU, with the potential saving in kilograms.

    As supporting evidence, ``shared_users`` counts the projects that already use both SKUs.
    """
    project_skus = checkpoint(sum_emissions(emissions, ["project_id", *SKU]))
    replaceable = checkpoint(lookup_join(project_skus, substitutes, SKU))
    used_skus = project_skus.selectExpr(
        "project_id", "provider", "sku_description AS substitute"
    )
    shared_counts = (
        replaceable.join(used_skus, used_skus.columns, "semi").groupBy(*SKU).count()
    )
    return lookup_join(
        replaceable.filter("co2_mg > 0"), shared_counts, SKU, "left"
    ).select(
        "project_id",
        *SKU,
        expr("substitute AS substitute_description"),
        "unit",
        expr("coalesce(count, 0) AS shared_users"),
        to_kg("co2_mg").alias("co2_kg"),
        expr("100 * reduction AS reduction_pct"),
        to_kg("co2_mg * reduction").alias("saving_kg"),
    )


def _estimate_intensity_bounds(
    monthly_usage: DataFrame, standard_errors: float
) -> DataFrame:
    """Estimate lower (``at_least``) and upper (``at_most``) bounds on each SKU's log kg per unit.

    Monthly variance is pooled across all SKUs, so a SKU with a single month of data gets a wide
    interval rather than an undefined one.
    """
    sku_stats = checkpoint(
        monthly_usage.groupBy(*SKU, "unit")
        .agg(
            expr("count(*) AS months"),
            expr("ln(sum(billed_kg) / sum(quantity)) AS intensity"),
            expr("var_samp(ln(billed_kg / quantity)) AS variance"),
        )
        .filter("intensity IS NOT NULL")
    )
    pooled_variance = "try_divide(sum(variance * (months - 1)), sum(months - 1))"
    margin = f"{standard_errors} * sqrt({sku_stats.selectExpr(pooled_variance).first()[0] or 0.0!r}D / months)"
    return sku_stats.selectExpr(
        *SKU,
        "unit",
        f"intensity - {margin} AS at_least",
        f"intensity + {margin} AS at_most",
    )
