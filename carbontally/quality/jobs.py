"""Jobs that validate and reconcile the tables in ``data_dir`` and the models built from them."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carbontally.models import catalog, reports
from carbontally.models.allocation import PLACEMENT_COLUMNS, is_in_public_region
from carbontally.models.build import ModelBuild
from carbontally.models.ledger import Ledger
from carbontally.operators.checkpoints import checkpoint
from carbontally.quality import checks, dictionary, reconciliation, screening
from carbontally.quality.suite import CHECKS, check_published, get_checks_by_type
from carbontally.settings import SKU
from carbontally.sources.schemas import RAW_PROJECT_USAGE, RAW_SKU_BILLS
from carbontally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default as-of dates for the source freshness check.
REPORTING_DATES = (
    datetime(2026, 2, 15, tzinfo=UTC),
    datetime(2026, 3, 15, tzinfo=UTC),
    datetime(2026, 4, 20, tzinfo=UTC),
)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all 36 data quality checks on the models in ``output_dir`` and report each status.

    ``output_dir`` is not modified. If it is omitted, the models are first built in a private
    directory. Use ``checks.has_errors`` for the overall result.
    """
    build = ModelBuild.from_folder(Warehouse(spark, output_dir), data_dir)
    if output_dir is None:
        build.run()
    report_df = checkpoint(check_published(build))
    if checks.has_errors(report_df):
        log.warning("Some data tests ended in error or lacked their model")
    return report_df


def document_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a data dictionary with each column's check, null and distinct counts and range."""
    dictionary_df = dictionary.build_data_dictionary(
        _build_all_models(Ledger.read(spark, data_dir)), CHECKS
    )
    return Warehouse(spark, output_dir).publish(
        dictionary.DICTIONARY_TABLE, dictionary_df
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null in a required model column."""
    models = _build_all_models(Ledger.read(spark, data_dir))
    return checks.list_nulls(
        models, get_checks_by_type(checks.NotNull), [*SKU, "project_id", "region"]
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate SKU descriptions, projects and regions."""
    ledger = Ledger.read(spark, data_dir)
    # These checks need only the marts' keys, so compute the keys of both marts in one pass.
    keys_df = checkpoint(
        ledger.allocated.select(*PLACEMENT_COLUMNS, "provider").distinct()
    )
    regional_keys_df = keys_df.filter(is_in_public_region(ledger.hosts))
    models = _build_views(ledger, catalog.STAGED_BILLS) | {
        catalog.PROJECT_MART: keys_df.select(*reports.PROJECT_GRAIN).distinct(),
        catalog.REGION_MART: regional_keys_df.select(*reports.REGION_GRAIN).distinct(),
    }
    return checks.list_violations(models, get_checks_by_type(checks.Unique))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unexpected providers and usage categories in the staged bills."""
    models = _build_views(Ledger.read(spark, data_dir), catalog.STAGED_BILLS)
    return checks.list_violations(
        models, get_checks_by_type(checks.AcceptedValues)
    ).drop("model")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usage rows whose SKU description has no match in the staged bills."""
    [check] = get_checks_by_type(checks.Relationship)
    models = _build_views(
        Ledger.read(spark, data_dir), catalog.STAGED_USAGE, catalog.STAGED_BILLS
    )
    return check.violations(models).select(
        *SKU, "project_id", "region", "usage_pct_of_total"
    )


def check_shares_sum_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total of the usage shares if it is not 100%."""
    [check] = get_checks_by_type(checks.SharesSumToOne)
    return check.violations(
        _build_views(Ledger.read(spark, data_dir), catalog.STAGED_USAGE)
    )


def check_source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = REPORTING_DATES
) -> DataFrame:
    """Check raw table freshness: warn after 30 days without a load, and error after 90."""
    return screening.evaluate_source_freshness(_read_raw_tables(spark, data_dir), as_of)


def quarantine_invalid_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each raw table's valid and quarantined rows separately, and list the violations."""
    return screening.quarantine_sources(
        _read_raw_tables(spark, data_dir), Warehouse(spark, output_dir)
    )


def sku_allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each SKU's billed emissions with those allocated to projects."""
    return reconciliation.reconcile_billed_and_allocated(Ledger.read(spark, data_dir))


def unmatched_usage_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why usage is unallocated for each SKU with no matching bill."""
    ledger = Ledger.read(spark, data_dir)
    return reconciliation.find_unmatched_usage(ledger.raw_usage, ledger.raw_bills)


def usage_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage rows dropped at each step between the raw table and the region mart."""
    ledger = Ledger.read(spark, data_dir)
    return reconciliation.build_usage_funnel(
        ledger.raw_usage, ledger.raw_bills, ledger.hosts
    )


def repeated_usage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the emissions (kg) that duplicate usage rows add to each project."""
    return reconciliation.measure_duplicate_impact(Ledger.read(spark, data_dir))


def mart_totals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differences between the totals of the three marts."""
    ledger = Ledger.read(spark, data_dir)
    return reconciliation.reconcile_report_totals(ledger.allocated, ledger.hosts)


def late_load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each month's emissions caused by data loaded after month close."""
    ledger = Ledger.read(spark, data_dir)
    return reconciliation.compute_late_restatements(ledger.raw_usage, ledger.raw_bills)


def region_metadata_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, incomplete or unused regions in the region dimension."""
    ledger = Ledger.read(spark, data_dir)
    return reconciliation.find_region_metadata_gaps(ledger.clean_usage, ledger.regions)


def _build_all_models(ledger: Ledger) -> dict[str, DataFrame]:
    condensed_df = checkpoint(ledger.condensed)
    marts = {
        name: mart.define(condensed_df, ledger.hosts)
        for name, mart in catalog.MARTS.items()
    }
    return _build_views(ledger, *catalog.VIEWS) | marts


def _build_views(ledger: Ledger, *names: str) -> dict[str, DataFrame]:
    return {name: catalog.VIEWS[name].define(ledger) for name in names}


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: s.read(spark, data_dir) for s in (RAW_SKU_BILLS, RAW_PROJECT_USAGE)}
