"""Backfill the allocation history with a separate snapshot for each billing month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from carbontally.functions.text import null_safe_isin
from carbontally.models.ledger import Ledger
from carbontally.models.staging import aggregate_billed_totals
from carbontally.operators.joins import lookup_join
from carbontally.settings import SKU
from carbontally.sources.warehouse import Warehouse

HISTORY_TABLE = "monthly_allocation"


def allocate_by_month(clean_usage: DataFrame, raw_bills: DataFrame) -> DataFrame:
    """Allocate each month's billed emissions by share of that month's total usage.

    The total includes unbilled usage. Months without a positive total share are excluded.
    """
    keys = ["billing_month", *SKU]
    weighted = (
        lookup_join(clean_usage, aggregate_billed_totals(raw_bills, keys), keys)
        .groupBy("billing_month", "project_id", "region", "provider")
        .agg(
            expr("sum(emissions_pct * billed_kg) AS co2_kg"),
            expr("count(DISTINCT sku_description) AS sku_count"),
        )
    )
    # Safe to broadcast: there is only one row per month.
    monthly_totals = clean_usage.groupBy("billing_month").agg(
        expr("sum(emissions_pct) AS month_pct")
    )
    return (
        weighted.join(
            broadcast(monthly_totals.filter("month_pct > 0")), "billing_month"
        )
        .withColumn("co2_kg", expr("co2_kg / month_pct"))
        .drop("month_pct")
    )


def backfill(
    ledger: Ledger,
    warehouse: Warehouse,
    redo: Collection[date] = (),
    months_per_write: int = 12,
) -> list[date]:
    """Write all unprocessed months and those in ``redo``, and return the months written.

    Progress is committed with each batch, so an interrupted run loses at most
    ``months_per_write`` months of work.
    """
    table = warehouse.table(HISTORY_TABLE, partition_by="billing_month")
    completed = set(table.notes().get("months", ()))
    usage_months = table.partitions_of(
        ledger.raw_usage.filter("billing_month IS NOT NULL")
    )
    pending = sorted(
        {month for month in usage_months if str(month) not in completed} | set(redo)
    )
    batches = [
        pending[i : i + months_per_write]
        for i in range(0, len(pending), months_per_write)
    ]
    if not batches and not table.exists():
        batches = [[]]
    for months in batches:
        month_filter = null_safe_isin("billing_month", months)
        allocation = allocate_by_month(
            ledger.clean_usage.filter(month_filter),
            ledger.raw_bills.filter(month_filter),
        )
        completed.update(map(str, months))
        table.replace_partitions(allocation, months, {"months": sorted(completed)})
    return pending
