"""Emission targets for project growth scenarios.

The *linear* target assumes each new project emits the current average. The *optimistic* target
assumes that new projects are routed to greener regions and emit a fixed percentage less.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.amounts import mean_mg, round_mg, to_kg
from carbontally.settings import Scenario


def compute_baseline(customer_df: DataFrame) -> DataFrame:
    """Return one row with the ``projects`` count, rounded ``total_mg`` and ``average_mg``."""
    return customer_df.agg(
        expr("count(DISTINCT project_id) AS projects"),
        round_mg("sum(co2_mg)", 4).alias("total_mg"),
        mean_mg("sum(co2_mg)", "count(DISTINCT project_id)").alias("average_mg"),
    )


def with_scenarios(df: DataFrame, scenarios: Iterable[Scenario]) -> DataFrame:
    """Explode each row into one per scenario, with exact decimal ``growth`` and ``gain`` rates."""
    rate_structs = [
        f"struct(CAST({scenario.growth_pct} / 100 AS DECIMAL(8, 5)) AS growth,"
        f" CAST({scenario.efficiency_gain_pct} / 100 AS DECIMAL(6, 5)) AS gain)"
        for scenario in scenarios
    ]
    return df.selectExpr("*", f"inline(array({', '.join(rate_structs)}))")


def with_targets(baselines: DataFrame, scenarios: Iterable[Scenario]) -> DataFrame:
    """Return one row per baseline and scenario, with projected project counts and targets.

    Targets use the rounded total and average so they can be reproduced from the report, but use
    the unrounded number of new projects.
    """
    increase_sql = "projects * average_mg * growth"
    targets = with_scenarios(baselines, scenarios).withColumns(
        {
            "projected_projects": expr("double(round(projects * (1 + growth)))"),
            "new_projects": expr("double(round(projects * growth))"),
            "increase_mg": round_mg(increase_sql, 4),
            "linear_mg": round_mg(f"total_mg + {increase_sql}", 4),
            "optimistic_mg": round_mg(f"total_mg + {increase_sql} * (1 - gain)", 4),
        }
    )
    return targets.withColumn("savings_kg", to_kg("linear_mg - optimistic_mg", 1))


def build_growth_forecast(
    customer_df: DataFrame, scenario: Scenario = Scenario()
) -> DataFrame:
    """Return the baseline and both targets in one row. Column names don't vary by scenario."""
    return with_targets(compute_baseline(customer_df), [scenario]).select(
        expr("projects AS current_projects"),
        to_kg("total_mg").alias("current_total_co2_kg"),
        to_kg("average_mg").alias("avg_co2_per_project_kg"),
        expr("projected_projects AS projected_projects_20pct_growth"),
        "new_projects",
        to_kg("linear_mg").alias("projected_co2_kg"),
        to_kg("increase_mg").alias("co2_increase_kg"),
        expr("double(100 * growth) AS growth_pct"),
        to_kg("optimistic_mg").alias("optimistic_co2_target_kg"),
        expr("savings_kg AS co2_savings_green_routing_kg"),
    )
