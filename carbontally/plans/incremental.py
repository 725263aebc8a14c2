"""Incrementally update the project mart without rereading processed raw rows."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when

from carbontally.filesystem import Location
from carbontally.models.allocation import allocated_mg, collect_shares
from carbontally.models.catalog import PROJECT_MART
from carbontally.models.reports import PROJECT_GRAIN, build_project_report
from carbontally.models.staging import (
    BILL_GRAIN,
    STAGED_BILL_COLUMNS,
    stage_bills,
    stage_usage,
)
from carbontally.operators.checkpoints import checkpoint, short_lived_checkpoints
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.joins import lookup_join, null_safe_join, union_all
from carbontally.settings import SKU, Hosts
from carbontally.sources.schemas import (
    DIM_REGIONS,
    RAW_PROJECT_USAGE,
    RAW_SKU_BILLS,
    SourceTable,
)
from carbontally.sources.sinks import KeyedSink, Sink, unseen
from carbontally.sources.warehouse import Warehouse

_INCREMENTAL_SOURCES = (RAW_SKU_BILLS, RAW_PROJECT_USAGE)
_PROJECT_SKU = (*PROJECT_GRAIN, "sku_description")
# Bounds of loaded_at in epoch microseconds.
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
# Layout version of the state tables. A version mismatch triggers a full rebuild.
_LAYOUT_VERSION = 3


@dataclass(frozen=True)
class _Load:
    """A batch of rows with ``loaded_at`` from each file's watermark up to ``until`` (exclusive).

    ``files`` maps table name to file to (fingerprint, watermark). ``series`` is the number of
    the load that started the most recent full rebuild.
    """

    number: int
    series: int
    until: int
    files: dict[str, dict[str, tuple[str, int]]]
    layout: int = 1


class IncrementalProjectMart:
    """Maintains the project mart, its write-ahead log of loads, and its aggregate state.

    Progress is tracked per file, so late-arriving rows are applied regardless of ``loaded_at``.
    Each load is logged first and then applied exactly once per table, so replays and restarts are
    idempotent. If a processed file is modified or deleted, the state is fully rebuilt.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        self.spark = warehouse.spark
        self.data_dir = data_dir
        self.state_dir = f"{warehouse.root}/_incremental"
        self.mart = warehouse.table(PROJECT_MART)

    def catch_up(self, cutoffs: Sequence[datetime] = ()) -> None:
        """Process new rows as one load per cutoff, then a final load for the remaining rows."""
        log_files = Location(self.spark, f"{self.state_dir}/loads").children()
        load_count = sum(name.endswith(".json") for name in log_files)
        loads = [
            _Load(**json.loads(self._record(n).read_text())) for n in range(load_count)
        ]
        source_files = {
            s.name: Location(self.spark, self._locate(s)).data_files()
            for s in _INCREMENTAL_SOURCES
        }
        fingerprints = {
            file: fingerprint
            for files in source_files.values()
            for file, fingerprint in files.items()
        }
        series = loads[-1].series if loads else 0
        watermarks = {
            (file, fingerprint): load.until
            for load in loads[series:]
            for files in load.files.values()
            for file, (fingerprint, _) in files.items()
        }
        if not watermarks.keys() <= fingerprints.items() or (
            loads and loads[-1].layout != _LAYOUT_VERSION
        ):
            series, watermarks = load_count, {}
        elif loads:
            self._apply(loads[-1])

        cutoff_micros = [
            (cutoff - _EPOCH) // timedelta(microseconds=1) for cutoff in cutoffs
        ]
        for until in [*sorted(cutoff_micros), _LATEST]:
            pending = {name: {} for name in source_files}
            for name, files in source_files.items():
                for file, fingerprint in files.items():
                    if (
                        start := watermarks.get((file, fingerprint), _EARLIEST)
                    ) < until:
                        pending[name][file] = (fingerprint, start)
            load = _Load(load_count, series, until, pending, _LAYOUT_VERSION)
            if self._is_worth_applying(load):
                self._record(load_count).create_text(json.dumps(asdict(load)))
                self._apply(load)
                watermarks |= {
                    (f, fingerprints[f]): until
                    for files in pending.values()
                    for f in files
                }
                load_count += 1

    def _is_worth_applying(self, load: _Load) -> bool:
        """Return whether to apply the load. A final load may be empty, as it marks files done."""
        if load.until == _LATEST:
            return any(load.files.values()) or load.number == load.series
        return not all(
            self._rows(load, source).isEmpty() for source in _INCREMENTAL_SOURCES
        )

    def _apply(self, load: _Load) -> None:
        if self.mart.notes().get("load") == load.number:
            return
        sums = _ProjectSums(
            Warehouse(self.spark, f"{self.state_dir}/since-load-{load.series}")
        )
        regions_df = DIM_REGIONS.read(self.spark, self.data_dir)
        hosts = Hosts.from_session(self.spark)
        with short_lived_checkpoints():
            sums.add(
                load.number - load.series,
                stage_bills(self._rows(load, RAW_SKU_BILLS)),
                stage_usage(self._rows(load, RAW_PROJECT_USAGE), regions_df, hosts),
            )
            # The report aggregates the stored deltas itself, so they need not be merged first.
            current_df = build_project_report(
                sums.totals.table.read(), sku_count="sum(new_skus)"
            )
            existing_df = (
                self.mart.read() if self.mart.exists() else current_df.limit(0)
            )
            previous_df = existing_df.selectExpr(
                *PROJECT_GRAIN,
                "total_co2_kg AS previous_total_co2_kg",
                "co2_rank AS previous_co2_rank",
            )
            updated_df = null_safe_join(current_df, previous_df, PROJECT_GRAIN, "left")
            self.mart.replace(updated_df, {"load": load.number})

    def _rows(self, load: _Load, source: SourceTable) -> DataFrame:
        files_by_start = defaultdict(list)
        for file, (_, start) in load.files[source.name].items():
            files_by_start[start].append(file)
        dfs = []
        for start, files in files_by_start.items():
            df = source.read_location(self.spark, self._locate(source), files)
            if start > _EARLIEST:
                df = df.filter(
                    f"loaded_at >= timestamp_micros({start}) OR loaded_at IS NULL"
                )
            if load.until < _LATEST:
                df = df.filter(f"loaded_at < timestamp_micros({load.until})")
            dfs.append(df)
        return union_all(dfs or [source.no_rows(self.spark)])

    def _locate(self, source: SourceTable) -> str:
        return source.locate(self.spark, self.data_dir)

    def _record(self, load_number: int) -> Location:
        return Location(self.spark, f"{self.state_dir}/loads/{load_number:08}.json")


class _ProjectSums:
    """Exact running totals per project and usage category, backed by append-only state tables.

    A new bill changes its SKU's total and therefore every earlier allocation of that SKU, each of
    which is rounded separately. Usage is therefore retained as an array of shares per project, SKU
    and load, and only re-billed SKUs are reallocated to produce corrections.

    A SKU counts toward a project from the load containing its first use or first bill, whichever
    is later. All usage in the initial load is new, so its rows are flagged as first uses in place.
    ``first_uses`` holds the rest: those of later loads, and those of hot keys, which span several
    arrays.
    """

    def __init__(self, state: Warehouse):
        self.spark = state.spark
        self.bills = KeyedSink(state, "bills", BILL_GRAIN)
        self.usage = Sink(state, "usage")
        self.first_uses = Sink(state, "first_uses")
        aggregations = {
            "co2_mg": "sum",
            "is_uncategorized": "bool_or",
            "new_skus": "sum",
        }
        self.totals = KeyedSink(
            state, "totals", [*PROJECT_GRAIN, "usage_category"], aggregations
        )

    def add(
        self, load_id: int, staged_bills_df: DataFrame, staged_usage_df: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._add_bills(
                load_id, staged_bills_df.select(*STAGED_BILL_COLUMNS)
            ),
            lambda: self._add_usage(load_id, staged_usage_df),
        )
        if self.totals.awaits(load_id):
            self.totals.add(load_id, self._subtotals(load_id))

    def _add_usage(self, load_id: int, usage_df: DataFrame) -> None:
        if self.usage.awaits(load_id):
            shares_df = collect_shares(usage_df, _PROJECT_SKU).withColumn(
                "load", lit(load_id)
            )
            shares_df = shares_df.withColumn(
                "is_first_use", expr("is_whole AND load = 0")
            )
            self.usage.append(load_id, shares_df.drop("is_whole"))
        if self.first_uses.awaits(load_id):
            stored_df = self.usage.read()
            keys_df = stored_df.filter(f"load = {load_id} AND NOT is_first_use").select(
                *_PROJECT_SKU, "load"
            )
            if load_id:
                seen_df = union_all(
                    [stored_df.filter("is_first_use"), self.first_uses.read()]
                )
                keys_df = unseen(keys_df, seen_df, _PROJECT_SKU)
            self.first_uses.append(load_id, keys_df.distinct())

    def _add_bills(self, load_id: int, bills_df: DataFrame) -> None:
        """Update the bill totals, also storing each previous total so it can be reversed exactly."""
        bills_df = bills_df.selectExpr(
            "*", "0D AS replaced_kg", f"{load_id} AS first_load"
        )
        if load_id:
            bills_df = checkpoint(bills_df)
            previous_df = self.bills.read(among=bills_df.select(*BILL_GRAIN))
            previous_df = previous_df.select(
                *STAGED_BILL_COLUMNS, "total_emissions_kgco2", "first_load"
            )
            bills_df = bills_df.union(previous_df)
        totals_df = bills_df.groupBy(*BILL_GRAIN).agg(
            expr("sum(total_emissions_kgco2) AS total_emissions_kgco2"),
            expr("bool_or(is_uncategorized) AS is_uncategorized"),
            expr("sum(product_category_variants) AS product_category_variants"),
            expr("sum(replaced_kg) AS replaced_kg"),
            expr("min(first_load) AS first_load"),
            expr(f"{load_id} AS billed_in_load"),
        )
        self.bills.add(load_id, totals_df)

    def _current_bills(self, load_id: int) -> DataFrame:
        """Return the current bill totals, with the previous total where this load replaced it.

        ``first_load`` is set on only one row per SKU.
        """
        sku_window = Window.partitionBy(*SKU)
        is_first_row = row_number().over(sku_window.orderBy("usage_category")) == 1
        return self.bills.read().select(
            *BILL_GRAIN,
            "total_emissions_kgco2",
            "is_uncategorized",
            expr(f"IF(billed_in_load = {load_id}, replaced_kg, NULL) AS replaced_kg"),
            when(is_first_row, F.min("first_load").over(sku_window)).alias(
                "first_load"
            ),
        )

    def _uncounted_uses(self, load_id: int, bills_df: DataFrame) -> DataFrame:
        """Return the ``first_uses`` rows to count in this load, provided their SKU has a bill."""
        first_uses_df = self.first_uses.read()
        uncounted_df = first_uses_df.filter(f"load = {load_id}")
        if load_id:
            first_billed_df = bills_df.filter(f"first_load = {load_id}").select(*SKU)
            uncounted_df = uncounted_df.union(
                lookup_join(
                    first_uses_df.filter(f"load < {load_id}"),
                    first_billed_df,
                    SKU,
                    "semi",
                )
            )
        return uncounted_df.withColumn("load", lit(load_id))

    def _subtotals(self, load_id: int) -> DataFrame:
        """Compute this load's deltas: its own allocations plus corrections to earlier loads."""
        bills_df = checkpoint(self._current_bills(load_id))
        usage_df = union_all(
            [self.usage.read(), self._uncounted_uses(load_id, bills_df)]
        )
        is_changed = expr(f"load = {load_id} OR replaced_kg IS NOT NULL")
        previous_mg = when(
            col("load") < load_id, allocated_mg("replaced_kg")
        ).otherwise(0)
        is_new_sku = f"IF(shares IS NULL, first_load IS NOT NULL, is_first_use AND first_load = {load_id})"
        return (
            lookup_join(usage_df, bills_df, SKU, condition=is_changed)
            .withColumn("co2_mg", allocated_mg("total_emissions_kgco2") - previous_mg)
            .groupBy(*self.totals.keys)
            .agg(
                expr("sum(co2_mg) AS co2_mg"),
                expr("bool_or(is_uncategorized) AS is_uncategorized"),
                expr(f"count_if({is_new_sku}) AS new_skus"),
            )
        )
