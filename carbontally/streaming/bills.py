"""Streaming jobs that process incoming bills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.models.staging import (
    BILL_GRAIN,
    filter_complete_usage,
    drop_incomplete_rows,
    stage_bills,
    filter_valid_bills,
)
from carbontally.operators.joins import union_all
from carbontally.settings import SKU
from carbontally.sources.sinks import KeyedSink
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.base import AggregatingJob

_SKU_MONTH = (*SKU, "billing_month")


class SkuTotals(AggregatingJob):
    """Incrementally updates the staged bills, using the same aggregation as the batch model."""

    name = "sku_totals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, KeyedSink(warehouse, "live_sku_totals", BILL_GRAIN))

    def transform(self, bills: DataFrame) -> DataFrame:
        return stage_bills(bills)


class BillArrivalMatch(AggregatingJob):
    """Matches a usage stream with a bill stream by SKU and month.

    A stream-stream join would keep every row in state and match usage to bills many-to-many. The
    streams are unioned and aggregated instead, which keeps a single state row per SKU and month
    and is independent of arrival order.
    """

    name = "bill_arrival_match"

    def __init__(self, warehouse: Warehouse, late_threshold_hours: int = 720):
        super().__init__(warehouse, KeyedSink(warehouse, "bill_arrivals", _SKU_MONTH))
        self.patience_hours = late_threshold_hours

    def transform(self, usage: DataFrame, bills: DataFrame) -> DataFrame:
        streams = [
            filter_complete_usage(usage).selectExpr(
                *_SKU_MONTH, "emissions_pct", "loaded_at AS usage_at"
            ),
            filter_valid_bills(bills).selectExpr(
                *_SKU_MONTH, "total_emissions_kgco2", "loaded_at AS bill_at"
            ),
        ]
        delay_micros = "unix_micros(min(bill_at)) - unix_micros(min(usage_at))"
        return (
            drop_incomplete_rows(union_all(streams), _SKU_MONTH)
            .groupBy(*_SKU_MONTH)
            .agg(
                expr("count(emissions_pct) AS usage_rows"),
                expr("min(usage_at) AS first_usage_at"),
                expr("min(bill_at) AS first_bill_at"),
                expr(f"""CASE WHEN min(bill_at) IS NULL THEN 'missing'
                             WHEN {delay_micros} > {self.patience_hours} * 3600000000L THEN 'late'
                             ELSE 'on_time' END AS status"""),
                expr(
                    "sum(total_emissions_kgco2) * sum(emissions_pct) / 100 AS allocated_kg"
                ),
            )
            .filter("usage_rows > 0")
        )
