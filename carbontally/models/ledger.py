"""A snapshot of the source tables and the models derived from it."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carbontally.functions.periods import is_billed_in_years
from carbontally.models.allocation import (
    allocate,
    build_compact_allocation,
    customer_rows,
    is_in_public_region,
)
from carbontally.models.staging import clean_usage, stage_bills, stage_usage
from carbontally.settings import Hosts
from carbontally.sources.schemas import (
    DIM_REGIONS,
    RAW_PROJECT_USAGE,
    RAW_SKU_BILLS,
    SourceTable,
)

SOURCES = (RAW_SKU_BILLS, RAW_PROJECT_USAGE, DIM_REGIONS)


class Ledger:
    """Bills, usage and regions, with their staging and allocation models as lazy DataFrames.

    Each table is loaded on first access and reused, so all DataFrames derived from one ledger
    read the same files.
    """

    def __init__(self, load: Callable[[SourceTable], DataFrame], hosts: Hosts):
        self._load = load
        self.hosts = hosts

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Create a ledger from the tables in ``data_dir``."""
        return cls(
            lambda source: source.read(spark, data_dir), Hosts.from_session(spark)
        )

    @classmethod
    def of(
        cls,
        bills: DataFrame,
        usage: DataFrame,
        regions: DataFrame,
        hosts: Hosts | None = None,
    ) -> "Ledger":
        """Create a ledger from DataFrames with either stored column names or export headers."""
        source_dfs = {
            source.name: df for source, df in zip(SOURCES, (bills, usage, regions))
        }
        hosts = hosts or Hosts.from_session(usage.sparkSession)
        return cls(lambda source: source.conform(source_dfs[source.name]), hosts)

    @cached_property
    def raw_bills(self) -> DataFrame:
        return self._load(RAW_SKU_BILLS)

    @cached_property
    def raw_usage(self) -> DataFrame:
        return self._load(RAW_PROJECT_USAGE)

    @cached_property
    def regions(self) -> DataFrame:
        return self._load(DIM_REGIONS)

    @cached_property
    def clean_usage(self) -> DataFrame:
        """One row per complete usage row, before the join to the region dimension."""
        return clean_usage(self.raw_usage, self.hosts)

    @cached_property
    def staged_bills(self) -> DataFrame:
        return stage_bills(self.raw_bills)

    @cached_property
    def staged_usage(self) -> DataFrame:
        return stage_usage(self.raw_usage, self.regions, self.hosts)

    @cached_property
    def allocated(self) -> DataFrame:
        return allocate(self.staged_usage, self.staged_bills)

    @cached_property
    def condensed(self) -> DataFrame:
        """The pre-aggregated allocation, for reports that don't need dates."""
        return build_compact_allocation(
            self.clean_usage, self.staged_bills, self.regions
        )

    @cached_property
    def customer(self) -> DataFrame:
        """The allocation excluding admin projects."""
        return allocate(customer_rows(self.staged_usage), self.staged_bills)

    @cached_property
    def dated(self) -> DataFrame:
        """The customer allocation for rows with a non-null billing month."""
        usage = customer_rows(self.staged_usage).filter("billing_month IS NOT NULL")
        return allocate(usage, self.staged_bills)

    @cached_property
    def regional(self) -> DataFrame:
        """The customer allocation in public regions, used by the region report."""
        return allocate(
            self.staged_usage.filter(is_in_public_region(self.hosts)), self.staged_bills
        )

    def customer_in(self, first_year: int, last_year: int) -> DataFrame:
        """Return the customer allocation for a year range, pushing the filter down to the scan."""
        usage = customer_rows(self.staged_usage).filter(
            is_billed_in_years(first_year, last_year)
        )
        return allocate(usage, self.staged_bills)
