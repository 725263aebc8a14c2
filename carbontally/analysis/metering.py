"""Billed emissions per metered unit, for comparing SKUs at equal usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.periods import month_bitmask_agg, month_period
from carbontally.models.staging import aggregate_billed_totals, drop_incomplete_rows
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU

_SKU_MONTH_KEYS = [*SKU, "billing_month"]


def filter_valid_readings(quantities: DataFrame) -> DataFrame:
    """Keep meter readings that have a SKU, billing month, unit and positive quantity."""
    return drop_incomplete_rows(quantities, [*_SKU_MONTH_KEYS, "unit"]).filter(
        "quantity > 0"
    )


def join_monthly_readings_to_bills(
    quantities: DataFrame, raw_bills: DataFrame
) -> DataFrame:
    """Inner join total ``quantity`` to ``billed_kg`` on SKU and billing month.

    Only readings in the SKU's most frequent ``unit`` are used. Others are dropped, not converted.
    """
    monthly_readings = checkpoint(
        filter_valid_readings(quantities)
        .groupBy(*_SKU_MONTH_KEYS, "unit")
        .agg(expr("count(*) AS readings"), expr("sum(quantity) AS quantity"))
    )
    most_frequent_units = (
        monthly_readings.groupBy(*SKU, "unit")
        .agg(expr("sum(readings) AS readings"))
        .groupBy(*SKU)
        .agg(expr("min_by(unit, struct(-readings, unit)) AS unit"))
    )
    filtered = monthly_readings.join(most_frequent_units, [*SKU, "unit"], "semi").drop(
        "readings"
    )
    return checkpoint(
        filtered.join(
            aggregate_billed_totals(raw_bills, _SKU_MONTH_KEYS), _SKU_MONTH_KEYS
        )
    )


def compute_unit_intensity(quantities: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Compute ``kg_per_unit`` for each SKU over the months with both readings and bills.

    ``kg_per_unit`` is null unless the billed total is positive.
    """
    matched_months = join_monthly_readings_to_bills(quantities, raw_bills)
    keys = [*SKU, "unit"]
    usage_masks = checkpoint(
        _aggregate_month_bitmasks(
            filter_valid_readings(quantities), [*keys, "product"], "used"
        )
    )
    matched_masks = _aggregate_month_bitmasks(matched_months, keys, "counted")
    months_overlap = expr("(used & counted) <> 0")
    project_counts = (
        lookup_join(
            usage_masks,
            matched_masks,
            [*keys, "period"],
            "semi",
            condition=months_overlap,
        )
        .groupBy(*SKU)
        .agg(expr("count(DISTINCT product) AS project_count"))
    )
    totals = matched_months.groupBy(*SKU, "unit").agg(
        expr("count(*) AS month_count"),
        expr("sum(quantity) AS quantity"),
        expr("sum(billed_kg) AS billed_kg"),
    )
    return totals.join(project_counts, list(SKU)).selectExpr(
        *SKU,
        "unit",
        "month_count",
        "project_count",
        "quantity",
        "billed_kg",
        "IF(billed_kg > 0, billed_kg / quantity, NULL) AS kg_per_unit",
    )


def _aggregate_month_bitmasks(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Encode billing months as one bitmask per key and ``period``, instead of a row per month."""
    return df.groupBy(*keys, month_period()).agg(month_bitmask_agg().alias(output_col))
