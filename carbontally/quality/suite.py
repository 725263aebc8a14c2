"""Data quality checks for the six models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from carbontally.models import catalog
from carbontally.models.build import MODELS, ModelBuild
from carbontally.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    SharesSumToOne,
    Unique,
    run_checks,
)
from carbontally.settings import PROVIDERS, USAGE_CATEGORIES

REPORT_TABLE = "quality_report"

# Non-nullable columns, by model.
REQUIRED_COLUMNS = {
    catalog.STAGED_BILLS: (
        "sku_description",
        "provider",
        "total_emissions_kgco2",
        "usage_category",
        "is_uncategorized",
    ),
    catalog.STAGED_USAGE: (
        "project_id",
        "sku_description",
        "region",
        "usage_pct_of_total",
        "is_admin_project",
    ),
    catalog.ALLOCATION: (
        "project_id",
        "region",
        "sku_description",
        "usage_category",
        "co2_allocated_kgco2",
    ),
    catalog.PROJECT_MART: (
        "project_id",
        "region",
        "total_co2_kg",
        "pct_of_total_co2",
        "co2_rank",
    ),
    catalog.REGION_MART: (
        "region",
        "total_co2_kg",
        "project_count",
        "co2_per_project_kg",
        "greenness_rank",
    ),
    catalog.FORECAST_MART: (
        "current_projects",
        "current_total_co2_kg",
        "projected_co2_kg",
        "optimistic_co2_target_kg",
    ),
}

# The three warn-level checks cover known data quality issues in provider exports.
CHECKS: tuple[Check, ...] = (
    *(
        NotNull(model, column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    Unique(catalog.STAGED_BILLS, "sku_description", severity="warn"),
    Unique(catalog.PROJECT_MART, "project_id"),
    Unique(catalog.REGION_MART, "region"),
    AcceptedValues(catalog.STAGED_BILLS, "provider", PROVIDERS),
    AcceptedValues(catalog.STAGED_BILLS, "usage_category", USAGE_CATEGORIES),
    Relationship(
        catalog.STAGED_USAGE,
        "sku_description",
        parent=catalog.STAGED_BILLS,
        parent_column="sku_description",
        severity="warn",
    ),
    SharesSumToOne(catalog.STAGED_USAGE, "usage_pct_of_total", severity="warn"),
)


def get_checks_by_type(check_type: type[Check]) -> list[Check]:
    return [check for check in CHECKS if isinstance(check, check_type)]


def check_published(build: ModelBuild, checks: Iterable[Check] = CHECKS) -> DataFrame:
    """Run read-only checks on the published models without rebuilding stale or missing ones."""
    return run_checks(build.read(filter(build.is_published, MODELS)), checks)
