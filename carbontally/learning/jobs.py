"""Machine learning jobs that run on the tables in ``data_dir``.

Jobs with evaluation metrics write their result to ``output_dir`` along with a ``<name>_summary``
table, and log that summary.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carbontally.learning import (
    action_plan,
    categories,
    imputation,
    outlook,
    profiles,
    substitutes,
)
from carbontally.models.ledger import Ledger
from carbontally.sources.schemas import (
    RAW_SKU_BILLS,
    SKU_PAIR_REVIEWS,
    USAGE_QUANTITIES,
)
from carbontally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def predict_usage_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the usage category of each SKU description and report held-out accuracy."""
    ledger = Ledger.read(spark, data_dir)
    labelled = categories.label_usage_categories(ledger.raw_bills, ledger.raw_usage)
    predictions = categories.classify_descriptions(labelled)
    return _publish(
        "usage_categories", predictions, categories.held_out_accuracy, output_dir
    )


def predict_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each billed SKU as grid or dedicated and report held-out accuracy."""
    labelled = categories.label_product_categories(
        Ledger.read(spark, data_dir).raw_bills
    )
    predictions = categories.classify_descriptions(labelled)
    return _publish(
        "product_categories", predictions, categories.held_out_accuracy, output_dir
    )


def impute_missing_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing bill line emissions and report the error on a held-out month."""
    ledger = Ledger.read(spark, data_dir)
    estimates = imputation.impute_emissions(ledger.raw_bills, ledger.raw_usage)
    return _publish(
        "imputed_emissions", estimates, imputation.held_out_error, output_dir
    )


def project_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group projects into five clusters by emissions mix and summarise each cluster."""
    clustered = profiles.cluster_projects(Ledger.read(spark, data_dir).customer)
    return _publish(
        "project_profiles", clustered, profiles.describe_clusters, output_dir
    )


def region_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of emissions for each region from its linear trend."""
    return outlook.forecast_regions(Ledger.read(spark, data_dir).dated)


def predict_project_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2025, 12, 1),
) -> DataFrame:
    """Predict project emissions for ``month`` and compare the error to a last-month baseline."""
    predictions = outlook.predict_project_month(
        Ledger.read(spark, data_dir).dated, month
    )
    return _publish(
        "project_predictions", predictions, outlook.prediction_error, output_dir
    )


def greener_sku_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend lower-carbon equivalents for the SKUs each project uses."""
    customer = Ledger.read(spark, data_dir).customer
    return substitutes.recommend_substitutes(
        customer, _learn_substitutes_from_sources(spark, data_dir)
    )


def reduction_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank migration, right-sizing and SKU changes for each project, with the savings per step."""
    ledger = Ledger.read(spark, data_dir)
    quantities = USAGE_QUANTITIES.read_if_present(spark, data_dir)
    return action_plan.build_action_plan(
        ledger, quantities, _learn_substitutes_from_sources(spark, data_dir)
    )


def _learn_substitutes_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return substitutes.learn_substitutes(
        RAW_SKU_BILLS.read(spark, data_dir),
        USAGE_QUANTITIES.read_if_present(spark, data_dir),
        SKU_PAIR_REVIEWS.read_if_present(spark, data_dir),
    )


def _publish(
    name: str,
    result: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
) -> DataFrame:
    warehouse = Warehouse(result.sparkSession, output_dir)
    published = warehouse.publish(name, result)
    for row in warehouse.publish(f"{name}_summary", summarize(published)).collect():
        log.info("%s: %s", name, row.asDict())
    return published
