"""Test that updates to stored tables match a full rebuild, even after failures and retries."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from carbontally import Ledger
from carbontally.crosscheck import build_standalone_sql
from carbontally.models.build import MERGED_BILLS_TABLE
from carbontally.models.catalog import MARTS, PROJECT_MART
from carbontally.plans import jobs
from carbontally.plans.backfill import HISTORY_TABLE, backfill
from carbontally.plans.delivery import merge_bills
from tests.builders import (
    BILL_HEADER,
    LOADED_AT,
    MONTH,
    SCHEMAS,
    USAGE_HEADER,
    make_arrow_table,
    bill,
    data_files,
    export_file_row,
    make_df,
    usage_row,
    write_tables,
)
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.faults import SimulatedCrash, crash_before_publishing
from tests.odd_data import REGIONS, make_edge_case_tables


def get_reference_rows(query_name, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(build_standalone_sql(query_name), data_dir).to_pylist()
    ]


def get_reference_project_mart(data_dir):
    return get_reference_rows("mart_co2_by_project", data_dir)


def test_exports_to_reports_builds_mart_from_accepted_rows(
    spark, warehouse, odd_dir, tmp_path
):
    def get_accepted_rows(job):
        return [
            (*row[3:], row[2], LOADED_AT) for row in get_reference_rows(job, odd_dir)
        ]

    loaded_dir = write_tables(
        tmp_path / "loaded",
        raw_sku_bills=get_accepted_rows("load_sku_bill_exports"),
        raw_project_usage=get_accepted_rows("load_project_usage_exports"),
        dim_regions=REGIONS,
    )
    assert get_reference_project_mart(loaded_dir)
    assert_same_rows(
        jobs.exports_to_reports(spark, odd_dir, warehouse.root),
        get_reference_project_mart(loaded_dir),
    )
    assert warehouse.table("quality_report").read().count() == 36
    expected_tables = [
        *MARTS,
        "rejected_sku_bills_lines",
        "rejected_project_usage_lines",
    ]
    assert all(warehouse.table(name).exists() for name in expected_tables)


def test_exports_to_reports_accepts_csv_only_input(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    files = {
        "exports/sku_bills_2026-01.csv": f"{BILL_HEADER}\nAWS,vm,Compute,grid,50",
        "exports/project_usage_2026-01.csv": f"{USAGE_HEADER}\nAWS,vm,p1,eu.paas.example,100",
        "dim_regions.csv": "region_id,provider,geographic_zone,timezone\neu,AWS,Europe,UTC",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert_same_rows(
        jobs.exports_to_reports(spark, str(tmp_path)),
        [("p1", "eu", False, "AWS", 50, 50, 0, 0, 0, 1, False, 100, 1)],
    )


def test_incremental_mart_matches_full_build_after_crashes_and_replays(
    spark, warehouse, odd_dir, tmp_path
):
    _, january_cutoff = jobs.YEAR_END_CUTOFFS
    tables = make_edge_case_tables()
    pre_cutoff_dir = write_tables(
        tmp_path / "earlier",
        dim_regions=REGIONS,
        **{
            name: [row for row in tables[name] if row[-1] < january_cutoff]
            for name in ("raw_sku_bills", "raw_project_usage")
        },
    )
    previous = {
        row[:4]: (row[4], row[-1]) for row in get_reference_project_mart(pre_cutoff_dir)
    }

    for table in ("usage", "totals", PROJECT_MART):
        with crash_before_publishing(table), pytest.raises(SimulatedCrash):
            jobs.incremental_project_mart(spark, odd_dir, warehouse.root)
    result = jobs.incremental_project_mart(spark, odd_dir, warehouse.root)
    assert_same_rows(
        result,
        [
            row + previous.get(row[:4], (None, None))
            for row in get_reference_project_mart(odd_dir)
        ],
    )
    jobs.incremental_project_mart(spark, odd_dir, warehouse.root)
    assert warehouse.table(PROJECT_MART).version() == 3


def test_incremental_mart_applies_all_loads_between_runs(spark, warehouse, tmp_path):
    def assign_run(index, row):
        """Assign a row to a run by load time; every ninth row arrives late, in the final run."""
        return (
            3
            if index % 9 == 0
            else sum(row[-1] >= cutoff for cutoff in jobs.YEAR_END_CUTOFFS)
        )

    data_dir = write_tables(tmp_path / "data", dim_regions=REGIONS)
    tables = make_edge_case_tables()
    for run in range(4):
        batch = {
            name: [
                row
                for index, row in enumerate(tables[name])
                if assign_run(index, row) == run
            ]
            for name in ("raw_sku_bills", "raw_project_usage")
        }
        write_tables(tmp_path / "data", **batch)
        result = jobs.incremental_project_mart(spark, data_dir, warehouse.root)
        assert_same_rows(
            result.select(result.columns[:-2]), get_reference_project_mart(data_dir)
        )


def test_overwritten_file_is_not_double_counted(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_sku_bills=[bill("vm", 100.0)], dim_regions=[]
    )
    for copies in (1, 2):
        usage = make_arrow_table(
            SCHEMAS["raw_project_usage"], [usage_row("p", "vm", 5.0)] * copies
        )
        pq.write_table(usage, f"{data_dir}/raw_project_usage.parquet")
        result = jobs.incremental_project_mart(spark, data_dir, warehouse.root)
        # The last load is empty, so the previous values equal the current values.
        totals = result.select(
            "total_co2_kg", "previous_total_co2_kg", "previous_co2_rank"
        )
        assert_same_rows(totals, [(5 * copies, 5 * copies, 1)])


def test_rebuild_uses_updated_source_tables(spark, warehouse, odd_dir, tmp_path):
    def get_merge_key(bill_row):
        return bill_row[:4], bill_row[5]

    tables = make_edge_case_tables()
    previous_totals = Counter()
    exported_bills = [
        (*row[3:], row[2], LOADED_AT)
        for row in get_reference_rows("load_sku_bill_exports", odd_dir)
    ]
    unchanged_bills = [
        row
        for row in tables["raw_sku_bills"]
        if get_merge_key(row) not in map(get_merge_key, exported_bills)
    ]
    updated_dir = write_tables(
        tmp_path / "updated",
        raw_sku_bills=unchanged_bills + exported_bills,
        raw_project_usage=tables["raw_project_usage"],
        dim_regions=[
            row[:4] for row in get_reference_rows("refresh_region_dimension", odd_dir)
        ],
    )
    for row in get_reference_rows("mart_co2_by_region", odd_dir):
        previous_totals[row[:2]] += row[4]
    expected = get_reference_rows("mart_co2_by_region", updated_dir)
    first_result = jobs.rebuild_from_stored_sources(spark, odd_dir, warehouse.root)
    assert_same_rows(
        first_result, [(*row, previous_totals.get(row[:2])) for row in expected]
    )
    rerun_result = jobs.rebuild_from_stored_sources(spark, odd_dir, warehouse.root)
    assert_same_rows(rerun_result.drop("previous_total_co2_kg"), expected)


def test_merge_recovers_from_crash_and_preserves_other_partitions(spark, warehouse):
    old_month = date(2024, 12, 1)
    history = [bill("vm", 1.0), bill("vm", 2.0), bill(None, 3.0), bill("disk", 4.0)]
    history = make_df(
        spark, "raw_sku_bills", [*history, bill("vm", 5.0, month=old_month)]
    )
    lines = [
        BILL_HEADER,
        "AWS,vm,Compute,grid,9",
        "AWS,,Compute,grid,",
        "AWS,new,Compute,grid,7",
    ]
    export_files = make_df(
        spark, "export_files", [export_file_row(1, "\n".join(lines))]
    )
    table = warehouse.table(MERGED_BILLS_TABLE, partition_by="billing_month")
    table.replace(history)
    files_before = data_files(table)

    with crash_before_publishing(MERGED_BILLS_TABLE), pytest.raises(SimulatedCrash):
        merge_bills(export_files, history, warehouse)
    assert data_files(table) == files_before
    for _ in range(2):
        merge_bills(export_files, history, warehouse)
    expected_by_sku = {"vm": 9.0, None: None, "new": 7.0, "disk": 4.0}
    assert_same_rows(
        table.read().select(
            "billing_month", "sku_description", "total_emissions_kgco2"
        ),
        [(old_month, "vm", 5.0), *((MONTH, *item) for item in expected_by_sku.items())],
    )
    unchanged_partitions = [
        file.parent.name for file in files_before & data_files(table)
    ]
    assert unchanged_partitions == [f"billing_month={old_month}"]


def test_backfill_skips_completed_months_unless_requested(spark, warehouse, odd_dir):
    ledger = Ledger.read(spark, odd_dir)
    table = warehouse.table(HISTORY_TABLE)
    older_usage = ledger.raw_usage.filter("billing_month < DATE '2025-11-01'")
    backfill(Ledger.of(ledger.raw_bills, older_usage, ledger.regions), warehouse)
    assert backfill(ledger, warehouse, months_per_write=1) == [
        date(2025, 11, 1),
        date(2025, 12, 1),
    ]
    assert backfill(ledger, warehouse) == []

    files_before = data_files(table)
    june = date(2024, 6, 1)
    assert backfill(ledger, warehouse, redo=[june]) == [june]
    rewritten_partitions = [
        file.parent.name for file in data_files(table) - files_before
    ]
    assert rewritten_partitions == [f"billing_month={june}"]
    parquet_df = spark.read.parquet(table.path).select(table.read().columns)
    assert_same_table(
        parquet_df,
        run_sql(build_standalone_sql("monthly_allocation_backfill"), odd_dir),
    )
