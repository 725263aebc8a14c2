"""Ranked emissions reduction plans per project: migration, right-sizing and SKU replacement.

Each action reduces a project's emissions for one SKU at one site by a fraction. Reductions that
apply to the same emissions compound multiplicatively, so savings are never double-counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, sort_array

from carbontally.analysis.migration import SITE_KEYS, rated_sites, site_footprints
from carbontally.functions.amounts import pct, to_kg
from carbontally.models.allocation import (
    PLACEMENT_COLUMNS,
    is_in_public_region,
    sum_emissions,
)
from carbontally.models.ledger import Ledger
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import checkpoint_concurrently
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU

# A project is overprovisioned on a SKU if its all-time peak load plus one standard deviation is
# below this percentage of provisioned capacity. The plan recommends downsizing to reach this target
# load, capped at 50%, which is one size step for most machine types.
TARGET_LOAD_PCT = 80
MAX_DOWNSIZING = 0.5

# Maps each action to SQL expressions for its reduction fraction and its recommendation text.
_ACTIONS = {
    "migrate": (
        "1 - zone_best.intensity_mg / intensity_mg",
        "concat('Move from ', region, ' to ', zone_best.region)",
    ),
    "right_size": (
        "spare",
        "concat('Scale down ', sku_description)",
    ),
    "replace_sku": (
        "reduction",
        "concat('Replace ', sku_description, ' with ', substitute)",
    ),
}


def build_action_plan(
    ledger: Ledger, quantities: DataFrame, substitutes: DataFrame
) -> DataFrame:
    """Return up to three steps per customer project, ranked by descending standalone savings.

    ``saving_kg`` is a step's incremental saving after the earlier steps, and ``start_with`` is its
    highest-impact recommendation. Projects with no potential savings are omitted.
    """
    reductions = _compute_reduction_fractions(ledger, quantities, substitutes)
    project_savings = reductions.groupBy("project_id").agg(
        expr("sum(co2_mg) AS co2_mg"),
        expr(f"{_combined_saving_sql(*_ACTIONS)} AS saved_by_all"),
        sort_array(array(*map(_summary, _ACTIONS)), asc=False).alias("ranked"),
    )
    # The cumulative saving after two steps is the combined saving of all actions except the third.
    cumulative_savings = (
        "array(0D, ranked[0].alone, ranked[2].others, saved_by_all) AS saved_after"
    )
    return (
        project_savings.selectExpr("*", cumulative_savings)
        .selectExpr("*", "posexplode(ranked) AS (done, next)")
        .filter("next.alone > 0")
        .select(
            "project_id",
            expr("done + 1 AS step"),
            "next.action",
            "next.start_with",
            to_kg("co2_mg").alias("current_kg"),
            to_kg("saved_after[done + 1] - saved_after[done]").alias("saving_kg"),
            to_kg("co2_mg - saved_after[done + 1]").alias("remaining_kg"),
            pct("saved_after[done + 1]", "co2_mg").alias("saved_so_far_pct"),
        )
    )


def _compute_reduction_fractions(
    ledger: Ledger, quantities: DataFrame, substitutes: DataFrame
) -> DataFrame:
    """Return positive emissions by project, site and SKU, with each action's reduction fraction."""
    emissions, spare_capacity, substitutes = checkpoint_concurrently(
        sum_emissions(ledger.customer, [*PLACEMENT_COLUMNS, *SKU]),
        _estimate_spare_capacity(quantities),
        substitutes,
    )
    sites = checkpoint(
        rated_sites(
            site_footprints(emissions.filter(is_in_public_region(ledger.hosts)))
        )
    )
    enriched = emissions.filter("co2_mg > 0")
    for lookup, keys in (
        (sites, SITE_KEYS),
        (spare_capacity, ["project_id", *SKU]),
        (substitutes, SKU),
    ):
        enriched = lookup_join(enriched, lookup, keys, "left")
    return enriched.withColumns(
        {
            action: expr(f"coalesce({fraction}, 0)")
            for action, (fraction, _) in _ACTIONS.items()
        }
    )


def _estimate_spare_capacity(quantities: DataFrame) -> DataFrame:
    """Estimate the ``spare`` capacity fraction for each overprovisioned project and SKU.

    Groups with a single reading are excluded because their sample standard deviation is undefined.
    """
    required_fraction = (
        f"(max(peak_load_pct) + stddev_samp(peak_load_pct)) / {TARGET_LOAD_PCT}"
    )
    return (
        quantities.filter("peak_load_pct >= 0")
        .groupBy(expr("product AS project_id"), *SKU)
        .agg(expr(f"{required_fraction} AS needed"))
        .filter("needed < 1")
        .selectExpr("project_id", *SKU, f"least(1 - needed, {MAX_DOWNSIZING}) AS spare")
    )


def _combined_saving_sql(*actions: str) -> str:
    remaining_fraction = " * ".join(f"(1 - {action})" for action in actions)
    return f"sum(co2_mg * (1 - {remaining_fraction}))"


def _summary(action: str) -> Column:
    """Aggregate an action's savings and top recommendation into a struct.

    ``alone`` is its standalone saving and ``others`` is the combined saving of all other actions.
    """
    _, recommendation = _ACTIONS[action]
    other_actions = [other for other in _ACTIONS if other != action]
    return expr(
        f"""struct({_combined_saving_sql(action)} AS alone, '{action}' AS action,
                   {_combined_saving_sql(*other_actions)} AS others,
                   max(struct(co2_mg * {action}, {recommendation} AS advice)).advice AS start_with)"""
    )
