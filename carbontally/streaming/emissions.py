"""Streaming jobs that allocate emissions to incoming usage, using a ledger's bills and regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit, rank

from carbontally.functions.amounts import mean_mg, to_kg
from carbontally.functions.periods import is_billed_in_years
from carbontally.models.allocation import (
    allocate,
    customer_rows,
    to_published_allocation,
    is_in_public_region,
    sum_emissions,
)
from carbontally.models.ledger import Ledger
from carbontally.models.reports import PROJECT_GRAIN
from carbontally.models.staging import filter_complete_usage, stage_usage
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import lookup_join, union_all
from carbontally.operators.ordering import running_totals
from carbontally.settings import SKU
from carbontally.sources.sinks import KeyedSink, Sink, unseen
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.base import StreamJob

_IS_ALERT_RAISED = "crossed_at IS NOT NULL"


class AllocatingJob(StreamJob):
    """Base class for jobs that allocate a usage stream. Bills are staged once, at construction."""

    def __init__(self, warehouse: Warehouse, ledger: Ledger):
        super().__init__(warehouse)
        self.bills = checkpoint(ledger.staged_bills.drop("last_loaded_at"))
        self.regions = ledger.regions
        self.hosts = ledger.hosts

    def allocate(self, raw_usage: DataFrame) -> DataFrame:
        return allocate(stage_usage(raw_usage, self.regions, self.hosts), self.bills)


class UsageAllocator(AllocatingJob):
    """Writes allocated rows, updates project totals and routes unbilled usage to its own table."""

    name = "allocate_usage"

    def __init__(self, warehouse: Warehouse, ledger: Ledger):
        super().__init__(warehouse, ledger)
        self.rows = Sink(warehouse, "live_allocation")
        self.unbilled = Sink(warehouse, "live_unbilled_usage")
        merge_aggs = {"allocated_rows": "sum", "co2_mg": "sum", "last_loaded_at": "max"}
        self.totals = KeyedSink(
            warehouse, "live_project_totals", PROJECT_GRAIN, merge_aggs
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        allocated = self.allocate(batch)
        unbilled = lookup_join(
            filter_complete_usage(batch), self.bills.select(*SKU), SKU, "anti"
        )
        subtotals = allocated.groupBy(*PROJECT_GRAIN).agg(
            expr("count(*) AS allocated_rows"),
            expr("sum(co2_mg) AS co2_mg"),
            expr("max(loaded_at) AS last_loaded_at"),
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.rows.append(batch_id, to_published_allocation(allocated)),
            lambda: self.unbilled.append(batch_id, unbilled),
            lambda: self.totals.add(batch_id, subtotals),
        )

    def result(self) -> DataFrame:
        """Return the project totals, which are stored at full precision and rounded only here."""
        return self.totals.read().select(
            *PROJECT_GRAIN,
            "allocated_rows",
            to_kg("co2_mg", 4).alias("total_co2_kg"),
            "last_loaded_at",
        )


class RegionRanking(AllocatingJob):
    """Maintains a monthly greenness ranking with one row per month, region and provider.

    Each group's project IDs are also stored, so distinct counts stay exact across batches.
    """

    name = "region_intensity"

    _GRAIN = ("billing_month", "region", "provider")

    def __init__(self, warehouse: Warehouse, ledger: Ledger):
        super().__init__(warehouse, ledger)
        self.projects = Sink(
            warehouse, "live_region_projects", partition_by="billing_month"
        )
        self.ranking = Sink(warehouse, "live_region_ranking")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        dated_usage = batch.filter("billing_month IS NOT NULL")
        regional = self.allocate(dated_usage).filter(is_in_public_region(self.hosts))
        subtotals = checkpoint(sum_emissions(regional, [*self._GRAIN, "project_id"]))
        new_keys = subtotals.drop("co2_mg")
        if self.projects.table.exists():
            new_keys = unseen(
                new_keys, self.projects.table.read_around(new_keys), new_keys.columns
            )
        self.projects.append(
            batch_id, new_keys.withColumn("batch_id", lit(batch_id).cast("long"))
        )

        # Read the new projects back from the table so that a replayed batch gets the same rows.
        inserted_keys = self.projects.read().filter(f"batch_id = {batch_id}")
        partial_aggs = [subtotals, inserted_keys.selectExpr("*", "1L AS project_count")]
        if self.ranking.table.exists():
            partial_aggs.append(self.ranking.read())
        region_totals = (
            union_all(partial_aggs)
            .groupBy(*self._GRAIN)
            .agg(
                expr("sum(co2_mg) AS co2_mg"),
                to_kg("sum(co2_mg)").alias("co2_kg"),
                expr("sum(project_count) AS project_count"),
                mean_mg("sum(co2_mg)", "sum(project_count)").alias("intensity_mg"),
            )
        )
        intensity_window = Window.partitionBy("billing_month").orderBy("intensity_mg")
        ranked = region_totals.withColumns(
            {
                "co2_per_project_kg": to_kg("intensity_mg"),
                "greenness_rank": rank().over(intensity_window).cast("long"),
            }
        )
        self.ranking.replace(batch_id, ranked.drop("intensity_mg"))

    def result(self) -> DataFrame:
        return self.ranking.read().drop("co2_mg")


class TargetAlerts(AllocatingJob):
    """Maintains one alert per project whose running total for the year has exceeded its budget.

    The budget is the prior year's total plus ``growth_pct`` percent. Late data or a credit can
    shift or reverse a breach, so totals are stored per load time and alerts are recomputed for
    each project in the batch. An alert is retracted by writing a row with a null ``crossed_at``.
    """

    name = "target_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        ledger: Ledger,
        year: int = 2025,
        growth_pct: int = 20,
    ):
        super().__init__(warehouse, ledger)
        self.year = year
        baseline = self._sums(ledger.raw_usage, year - 1, ["project_id"]).filter(
            "co2_mg > 0"
        )
        budget_expr = f"co2_mg * {100 + growth_pct}BD / 100 AS budget_mg"
        self.budgets = checkpoint(baseline.selectExpr("project_id", budget_expr))
        self.loads = KeyedSink(
            warehouse,
            "live_project_loads",
            ["project_id", "loaded_at"],
            {"co2_mg": "sum"},
        )
        self.alerts = KeyedSink(warehouse, "target_alerts", ["project_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        subtotals = checkpoint(self._sums(batch, self.year, self.loads.keys))
        self.loads.add(batch_id, subtotals)
        keys = ["project_id"]
        batch_projects = subtotals.select(*keys).distinct()
        batch_budgets = checkpoint(
            lookup_join(self.budgets, batch_projects, keys, "semi")
        )
        loads = lookup_join(
            self.loads.read(among=batch_budgets.select(*keys)), batch_budgets, keys
        )
        alerts = (
            running_totals(loads, ["co2_mg"], ["loaded_at"], group_by=keys)
            .filter("running_co2_mg > budget_mg")
            .groupBy(*keys, to_kg("budget_mg").alias("budget_kg"))
            .agg(
                expr("min(loaded_at) AS crossed_at"),
                to_kg("min_by(running_co2_mg, loaded_at)").alias("kg_at_crossing"),
                to_kg("max(group_co2_mg)").alias("final_kg"),
            )
        )
        if self.alerts.table.exists():
            active_alerts = self.alerts.read(among=batch_budgets.select(*keys)).filter(
                _IS_ALERT_RAISED
            )
            alerts = alerts.join(active_alerts.select(*keys), keys, "full")
        self.alerts.add(batch_id, alerts)

    def result(self) -> DataFrame:
        return self.alerts.read().filter(_IS_ALERT_RAISED)

    def _sums(self, raw_usage: DataFrame, year: int, keys: list[str]) -> DataFrame:
        return sum_emissions(
            customer_rows(self.allocate(raw_usage.filter(is_billed_in_years(year)))),
            keys,
        )
