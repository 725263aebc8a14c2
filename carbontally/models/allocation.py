"""Allocate each SKU's emissions to the projects that used it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from carbontally.functions.amounts import to_mg_sql, to_kg, to_mg
from carbontally.functions.text import null_safe_isin
from carbontally.models.staging import BILL_GRAIN, with_region_metadata
from carbontally.operators.checkpoints import checkpoint, with_surrogate_key
from carbontally.operators.grouping import (
    GroupingPlan,
    partial_aggregate_by,
    estimate_task_count,
)
from carbontally.operators.joins import LookupPlan, lookup_join
from carbontally.operators.sizing import measure_size_bytes
from carbontally.settings import SKU, Hosts

# Columns that identify the project and location of a usage row.
PLACEMENT_COLUMNS = (
    "project_id",
    "region",
    "geographic_zone",
    "timezone",
    "is_admin_project",
)


def allocate(
    staged_usage: DataFrame, staged_bills: DataFrame, how: str = "inner", tasks: int = 1
) -> DataFrame:
    """Join usage to bills on SKU and add ``co2_mg``, the SKU's total times the row's share.

    Shares are fractions of *all* emissions rather than of a single SKU, so allocated totals do not
    reconcile with billed totals; see ``carbontally.analysis.reallocation`` for methods that do. A
    SKU billed under two usage categories fans out to two rows per usage row. Unmatched usage is
    dropped, or kept with a null amount if ``how`` is ``left``. If the bills are too large to
    broadcast, ``tasks`` sets the minimum join parallelism.
    """
    joined = lookup_join(staged_usage, staged_bills, SKU, how, tasks=tasks)
    return joined.withColumn(
        "co2_mg", to_mg("total_emissions_kgco2 * usage_pct_of_total")
    )


def to_published_allocation(allocated: DataFrame) -> DataFrame:
    """Convert the allocation to its published schema."""
    return allocated.select(
        *PLACEMENT_COLUMNS,
        *SKU,
        "usage_category",
        "is_uncategorized",
        "product_category_variants",
        to_kg("co2_mg").alias("co2_allocated_kgco2"),
    )


def sum_emissions(allocated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact sum of ``co2_mg`` per key, keeping the column name."""
    return allocated.groupBy(*keys).agg(expr("sum(co2_mg) AS co2_mg"))


def build_compact_allocation(
    clean_usage: DataFrame, staged_bills: DataFrame, regions: DataFrame
) -> DataFrame:
    """Pre-aggregate the allocation across months and duplicates, without changing report results.

    Keys are nearly unique within an input split, so rows are aggregated only after a shuffle into
    partitions of bounded size. To keep shuffled rows narrow, bills are referenced by a surrogate
    key, and bill and region attributes are joined back after aggregation.
    """
    project_keys = ("project_id", "region", "is_admin_project")
    usage = clean_usage.select(*project_keys, *SKU, "usage_pct_of_total")
    grouping_plan = GroupingPlan.measure(usage, ["project_id", *SKU])
    bills = with_surrogate_key(staged_bills, "bill_id")
    bill_amounts = bills.select(*SKU, "total_emissions_kgco2", "bill_id")
    allocated = allocate(usage, bill_amounts, tasks=grouping_plan.tasks)
    sum_expr = expr("sum(co2_mg) AS co2_mg")
    totals = checkpoint(
        grouping_plan.aggregate(allocated, [*project_keys, "bill_id"], sum_expr)
    )
    # The totals are small and narrow, so shuffle them to avoid broadcasting the bills again.
    num_tasks = estimate_task_count(totals.sparkSession, measure_size_bytes(totals))
    join_plan = LookupPlan.shuffled(totals, ["bill_id"], num_tasks)
    enriched = with_region_metadata(join_plan.join(totals, bills), regions)
    return enriched.select(
        *PLACEMENT_COLUMNS, *BILL_GRAIN, "co2_mg", "is_uncategorized"
    )


def collect_shares(staged_usage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect shares across months and duplicates into ``shares`` arrays by key.

    Shares cannot be summed before allocation because each allocated amount is rounded separately.
    A hot key spans several arrays; ``is_whole`` marks an array that holds all of its key's shares.
    """
    shares = expr("collect_list(usage_pct_of_total) AS shares")
    return partial_aggregate_by(
        staged_usage.select(*keys, "usage_pct_of_total"), keys, shares
    )


def allocated_mg(total_kg: str) -> Column:
    """Allocate a SKU's total to each element of ``shares`` and sum the results in milligrams."""
    share_mg_sql = to_mg_sql(f"{total_kg} * share")
    return expr(f"aggregate(shares, 0L, (so_far, share) -> so_far + {share_mg_sql})")


def customer_rows(df: DataFrame) -> DataFrame:
    """Filter out the platform's admin projects."""
    return df.filter("NOT is_admin_project")


def is_in_public_region(hosts: Hosts) -> Column:
    """Return a predicate matching customer rows with a non-null, non-internal region."""
    is_customer_with_region = expr("NOT is_admin_project AND region IS NOT NULL")
    return is_customer_with_region & ~null_safe_isin("region", hosts.internal_regions)
