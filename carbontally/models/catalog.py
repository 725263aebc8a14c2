"""Names, layers and definitions of the published relations."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from carbontally.models.allocation import (
    customer_rows,
    to_published_allocation,
    is_in_public_region,
)
from carbontally.models.forecast import build_growth_forecast
from carbontally.models.ledger import Ledger
from carbontally.models.reports import (
    PROJECT_GRAIN,
    REGION_GRAIN,
    build_project_report,
    build_region_report,
)
from carbontally.models.staging import STAGED_BILL_COLUMNS, STAGED_USAGE_COLUMNS
from carbontally.settings import Hosts

STAGED_BILLS = "stg_sku_bills"
STAGED_USAGE = "stg_project_usage"
ALLOCATION = "int_co2_allocated"
PROJECT_MART = "mart_co2_by_project"
REGION_MART = "mart_co2_by_region"
FORECAST_MART = "mart_co2_forecast"

# Each layer depends on the previous one.
LAYERS = {
    "staging": (STAGED_BILLS, STAGED_USAGE),
    "intermediate": (ALLOCATION,),
    "marts": (PROJECT_MART, REGION_MART, FORECAST_MART),
}


@dataclass(frozen=True)
class View:
    """A model that is evaluated on read. ``measure`` is its primary metric column."""

    define: Callable[[Ledger], DataFrame]
    measure: str


@dataclass(frozen=True)
class Mart:
    """A report computed from the allocation and materialized as a table."""

    define: Callable[[DataFrame, Hosts], DataFrame]
    measure: str


VIEWS = {
    STAGED_BILLS: View(
        lambda ledger: ledger.staged_bills.select(*STAGED_BILL_COLUMNS),
        "total_emissions_kgco2",
    ),
    STAGED_USAGE: View(
        lambda ledger: ledger.staged_usage.select(*STAGED_USAGE_COLUMNS),
        "usage_pct_of_total",
    ),
    ALLOCATION: View(
        lambda ledger: to_published_allocation(ledger.allocated), "co2_allocated_kgco2"
    ),
}

MARTS = {
    PROJECT_MART: Mart(lambda df, hosts: build_project_report(df), "total_co2_kg"),
    REGION_MART: Mart(
        lambda df, hosts: build_region_report(df.filter(is_in_public_region(hosts))),
        "total_co2_kg",
    ),
    FORECAST_MART: Mart(
        lambda df, hosts: build_growth_forecast(customer_rows(df)),
        "current_total_co2_kg",
    ),
}


def sort_by_emissions_desc(project_mart: DataFrame) -> DataFrame:
    """Sort the project report by emissions, descending. Stored files don't preserve row order."""
    return project_mart.orderBy(desc("total_co2_kg"), *PROJECT_GRAIN)


def sort_by_greenness(region_mart: DataFrame) -> DataFrame:
    """Sort the region report by emissions per project, ascending."""
    return region_mart.orderBy("co2_per_project_kg", *REGION_GRAIN)
