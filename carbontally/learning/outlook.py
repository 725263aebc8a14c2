"""Emissions forecasts fitted to historical data rather than an assumed growth rate."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, collect_list, exp, expr

from carbontally.functions.amounts import median_of, to_kg
from carbontally.functions.periods import month_number
from carbontally.learning.regression import fit_residual_model
from carbontally.models.allocation import sum_emissions
from carbontally.operators.checkpoints import checkpoint


def forecast_regions(
    emissions: DataFrame, horizon: int = 12, min_months: int = 6
) -> DataFrame:
    """Extrapolate a least-squares trend of each region's monthly totals, floored at zero."""
    monthly_totals = sum_emissions(
        emissions.filter("region IS NOT NULL"), ["region", "billing_month"]
    )
    trends = (
        monthly_totals.withColumns({"kg": to_kg("co2_mg"), "month_no": month_number()})
        .groupBy("region")
        .agg(
            expr("count(*) AS history_months"),
            expr("regr_slope(kg, month_no) AS slope_kg_per_month"),
            expr("avg(kg) AS mean_kg"),
            expr("avg(month_no) AS mean_month_no"),
            expr("max(billing_month) AS last_month"),
        )
        # Start all forecasts in the same month. The global window has only one row per region.
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy()))
    )
    return (
        trends.filter(f"history_months >= {min_months}")
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .withColumn("forecast_month", add_months("last_month", "ahead"))
        .withColumn("month_no", month_number("forecast_month"))
        .selectExpr(
            "region",
            "forecast_month",
            "history_months",
            "slope_kg_per_month",
            "greatest(mean_kg + slope_kg_per_month * (month_no - mean_month_no), 0) AS forecast_kg",
        )
    )


def predict_project_month(emissions: DataFrame, month: date) -> DataFrame:
    """Predict ``month`` from earlier data for each project with emissions in the previous month.

    The baseline is the project's three-month rolling median in log space, which is robust to a
    single spike. One residual model, fitted across all projects and months, corrects it using the
    last month and the six-month median. ``actual_kg`` is included if known, but never trained on.
    """
    project_window = Window.partitionBy("project_id").orderBy("month_no")
    history = checkpoint(
        sum_emissions(emissions, ["project_id", "billing_month"])
        .withColumns({"kg": to_kg("co2_mg"), "month_no": month_number()})
        .selectExpr(
            "*", f"IF(kg > 0 AND billing_month < DATE '{month}', ln(kg), NULL) AS seen"
        )
        .withColumns(
            {
                "quarter": collect_list("seen").over(
                    project_window.rangeBetween(-2, 0)
                ),
                "half_year": collect_list("seen").over(
                    project_window.rangeBetween(-5, 0)
                ),
                "next_seen": F.max("seen").over(project_window.rangeBetween(1, 1)),
                "next_kg": F.max("kg").over(project_window.rangeBetween(1, 1)),
            }
        )
        .filter("seen IS NOT NULL")
        .withColumns(
            {"base": median_of("quarter"), "half_year": median_of("half_year")}
        )
        .selectExpr(
            "project_id",
            "billing_month",
            "kg",
            "next_kg",
            "base",
            "seen - base AS last_gap",
            "half_year - base AS half_year_gap",
            "next_seen - base AS next_gap",
        )
    )
    correction = fit_residual_model(history, ["last_gap", "half_year_gap"], "next_gap")
    return history.filter(f"billing_month = add_months(DATE '{month}', -1)").select(
        "project_id",
        expr("kg AS last_kg"),
        expr("next_kg AS actual_kg"),
        exp(col("base") + correction).alias("predicted_kg"),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and a last-month baseline."""
    return predictions.filter("actual_kg > 0").selectExpr(
        "count(*) AS scored_projects",
        "avg(abs(ln(predicted_kg / actual_kg))) AS model_error",
        "avg(abs(ln(last_kg / actual_kg))) AS last_month_error",
    )
