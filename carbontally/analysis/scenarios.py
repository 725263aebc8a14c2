"""Scenario analysis for the growth forecast, and validation of its assumptions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbontally.analysis.trends import compare_year_on_year
from carbontally.functions.amounts import mean_mg, ratio_to_positive, round_mg, to_kg
from carbontally.functions.periods import month_number
from carbontally.models.allocation import sum_emissions
from carbontally.models.forecast import compute_baseline, with_scenarios, with_targets
from carbontally.models.reports import REGION_GRAIN, aggregate_region_totals
from carbontally.settings import Scenario


def build_scenario_grid(
    customer: DataFrame,
    growth_pcts: Sequence[int] = (10, 20, 30, 50),
    gain_pcts: Sequence[int] = (0, 15, 30, 50),
) -> DataFrame:
    """Compute targets for every combination of growth and green-routing gain from one baseline."""
    scenarios = [
        Scenario(growth, gain) for growth, gain in product(growth_pcts, gain_pcts)
    ]
    return with_targets(compute_baseline(customer), scenarios).select(
        expr("int(100 * growth) AS growth_pct"),
        expr("int(100 * gain) AS efficiency_gain_pct"),
        "new_projects",
        to_kg("linear_mg").alias("projected_co2_kg"),
        to_kg("optimistic_mg").alias("optimistic_co2_target_kg"),
        "savings_kg",
    )


def compute_regional_targets(
    regional: DataFrame, scenario: Scenario = Scenario()
) -> DataFrame:
    """Compute targets per region and flag whether the greenest region achieves the assumed gain."""
    # The unpartitioned window holds only one row per region and provider.
    min_intensity = F.min("intensity_mg").over(Window.partitionBy())
    regions = with_scenarios(
        aggregate_region_totals(regional).withColumn("best_mg", min_intensity),
        [scenario],
    )
    optimistic_intensity_sql = "intensity_mg * (1 - gain)"
    intensities = {
        "linear": "intensity_mg",
        "optimistic": optimistic_intensity_sql,
        "greenest_routing": "best_mg",
    }
    return regions.withColumn(
        "new_projects", expr("double(project_count * growth)")
    ).select(
        *REGION_GRAIN,
        "new_projects",
        *[
            to_kg(f"total_mg + new_projects * {intensity_sql}").alias(
                f"{name}_target_kg"
            )
            for name, intensity_sql in intensities.items()
        ],
        expr(f"best_mg <= {optimistic_intensity_sql} AS gain_is_reachable"),
    )


def backtest_targets(
    customer: DataFrame, base_year: int = 2024, scenario: Scenario = Scenario()
) -> DataFrame:
    """Derive targets from ``base_year`` and compare them with the next year's actual emissions.

    Returns one row per provider, plus a grand total row with a null provider.
    """
    project_totals = (
        compare_year_on_year(customer, ["provider", "project_id"], base_year)
        .groupingSets(
            [["provider", "project_id"], ["project_id"]], "provider", "project_id"
        )
        .agg(expr("sum(before_mg) AS before_mg"), expr("sum(after_mg) AS after_mg"))
    )
    baselines = project_totals.groupBy("provider").agg(
        expr("count(before_mg) AS projects"),
        round_mg("sum(before_mg)", 4).alias("total_mg"),
        mean_mg("sum(before_mg)", "count(before_mg)").alias("average_mg"),
        expr("count(after_mg) AS later_projects"),
        expr("coalesce(sum(after_mg), 0) AS actual_mg"),
    )
    return with_targets(baselines.filter("projects > 0"), [scenario]).select(
        "provider",
        expr(f"projects AS projects_{base_year}"),
        expr(f"later_projects AS projects_{base_year + 1}"),
        to_kg("linear_mg").alias("linear_target_kg"),
        to_kg("optimistic_mg").alias("optimistic_target_kg"),
        to_kg("actual_mg").alias("actual_kg"),
        expr("""CASE WHEN actual_mg <= optimistic_mg THEN 'optimistic_met'
                    WHEN actual_mg <= linear_mg THEN 'linear_met'
                    ELSE 'missed' END AS verdict"""),
    )


def compute_cohort_emissions(dated: DataFrame) -> DataFrame:
    """Compare each start-month cohort's emissions per project with the overall monthly average."""
    first_month = F.min("billing_month").over(Window.partitionBy("project_id"))
    month_window = Window.partitionBy("billing_month")
    cohorts = (
        sum_emissions(dated, ["project_id", "billing_month"])
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "billing_month")
        .agg(expr("count(*) AS active_projects"), expr("sum(co2_mg) AS co2_mg"))
        .withColumns(
            {
                # Every project is active in its first month, so the maximum is the cohort size.
                "cohort_size": F.max("active_projects").over(
                    Window.partitionBy("cohort_month")
                ),
                "month_mg": F.sum("co2_mg").over(month_window),
                "month_projects": F.sum("active_projects").over(month_window),
            }
        )
    )
    ratio = ratio_to_positive("co2_mg / active_projects", "month_mg / month_projects")
    return cohorts.select(
        "cohort_month",
        (month_number() - month_number("cohort_month")).alias("age_months"),
        "cohort_size",
        "active_projects",
        to_kg("co2_mg").alias("co2_kg"),
        ratio.alias("ratio_to_average"),
    )
