"""Test that streaming jobs match batch results despite out-of-order data, failures and restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from carbontally.crosscheck import build_standalone_sql
from carbontally.registry import JOBS
from carbontally.session import RECOMMENDED_SETTINGS
from carbontally.sources.schemas import RAW_SKU_BILLS, MissingColumnsError
from carbontally.sources.sinks import KeyedSink, Sink
from carbontally.streaming.bills import SkuTotals
from tests.builders import bill, make_df, usage_row, write_tables
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.faults import crash_after_publishing, crash_before_publishing
from tests.odd_data import make_edge_case_tables

USAGE = "raw_project_usage"
BILLS = "raw_sku_bills"
FILES = "export_files"

# (job, source tables, output table where the crash is injected). For jobs that write a batch
# to several tables, other tables have already committed it when the crash occurs.
STREAMS = [
    ("stream_usage_exports", [FILES], "streamed_usage"),
    ("stream_drop_resent_usage", [USAGE], "distinct_usage"),
    ("stream_load_quality", [USAGE], "daily_load_quality"),
    ("stream_sku_totals", [BILLS], "live_sku_totals"),
    ("stream_bill_arrival_match", [USAGE, BILLS], "bill_arrivals"),
    ("stream_allocate_usage", [USAGE], "live_unbilled_usage"),
    ("stream_region_intensity", [USAGE], "live_region_ranking"),
    ("stream_target_alerts", [USAGE], "target_alerts"),
]


def split_into_two_batches(table_name, rows):
    """Randomly split rows into two batches, with all budget baseline usage (2024) in the first."""
    rng = random.Random(10)
    batches = ([], [])
    for row in rng.sample(rows, len(rows)):
        is_budget_baseline = (
            table_name == USAGE and row[5] is not None and row[5].year == 2024
        )
        batches[0 if is_budget_baseline else rng.randrange(2)].append(row)
    return batches


@pytest.mark.parametrize(
    ("job", "streamed", "stopped_at"), STREAMS, ids=[s[0] for s in STREAMS]
)
def test_stream_processes_rows_exactly_once(
    spark, warehouse, tmp_path, job, streamed, stopped_at
):
    tables = make_edge_case_tables()
    data_path = tmp_path / "data"
    batches = {name: split_into_two_batches(name, tables[name]) for name in streamed}
    initial_tables = tables | {name: first for name, (first, _) in batches.items()}
    data_dir = write_tables(data_path, **initial_tables)
    JOBS[job](spark, data_dir, warehouse.root)
    write_tables(data_path, **{name: second for name, (_, second) in batches.items()})
    with crash_before_publishing(stopped_at), pytest.raises(StreamingQueryException):
        JOBS[job](spark, data_dir, warehouse.root)

    result = JOBS[job](spark, data_dir, warehouse.root)
    expected = run_sql(build_standalone_sql(job), data_dir)
    if job == "stream_drop_resent_usage":
        result = result.drop("loaded_at")
        expected = expected.drop_columns("loaded_at")
    assert_same_table(result, expected)
    if job == "stream_allocate_usage":
        allocation = warehouse.table("live_allocation").read()
        assert_same_table(
            allocation, run_sql(build_standalone_sql("int_co2_allocated"), data_dir)
        )
        unmatched_counts = run_sql(
            build_standalone_sql("unmatched_usage_by_cause"), data_dir
        )["usage_rows"]
        assert warehouse.table(stopped_at).read().count() == sum(
            unmatched_counts.to_pylist()
        )


@pytest.mark.parametrize(
    "settings", [{}, RECOMMENDED_SETTINGS], ids=["default", "recommended"]
)
def test_state_recovers_from_crash_between_sink_write_and_checkpoint_commit(
    spark, configure, warehouse, tmp_path, settings
):
    configure(settings)
    data_path = tmp_path / "data"
    data_dir = write_tables(data_path, raw_sku_bills=[bill("vm", 1.0)])
    with crash_after_publishing("live_sku_totals"), pytest.raises(
        StreamingQueryException
    ):
        JOBS["stream_sku_totals"](spark, data_dir, warehouse.root)
    write_tables(data_path, raw_sku_bills=[bill("vm", 2.0)])
    totals = JOBS["stream_sku_totals"](spark, data_dir, warehouse.root)
    assert_same_rows(
        totals.select("total_emissions_kgco2", "product_category_variants"), [(3, 2)]
    )


def test_running_stream_processes_new_files(spark, warehouse, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_sku_bills=[bill(None, 1.0)])
    job = SkuTotals(warehouse)
    query = job.start(
        RAW_SKU_BILLS.read_stream(spark, data_dir), every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "data", raw_sku_bills=[bill(None, 2.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result().select("sku_description", "total_emissions_kgco2"), [(None, 3.0)]
    )


def test_sink_ignores_replayed_batch_and_detects_lost_checkpoint(spark, warehouse):
    sink = Sink(warehouse, "rows")
    for batch_id in (0, 1, 1):
        sink.append(batch_id, spark.range(2))
    assert sink.read().count() == 4
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        sink.append(0, spark.range(2))


def test_keyed_sink_compacts_periodically_without_changing_results(spark, warehouse):
    sink = KeyedSink(warehouse, "totals", ["key"], {"total": "sum"})
    for batch_id in [*range(9), 8, 9]:
        rows = [(None, 1, batch_id), ("a", 2, None if batch_id == 9 else batch_id)]
        sink.add(
            batch_id, make_df(spark, "key string, total bigint, latest bigint", rows)
        )
    assert_same_rows(sink.read(), [(None, 10, 9), ("a", 20, None)])
    assert sink.table.read().count() == 4


def test_stream_accepts_export_headers_and_rejects_missing_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_sku_bills=[bill("vm", 1.0)])
    exported_bills = make_df(spark, BILLS, [bill("vm", 2.0)]).withColumnsRenamed(
        RAW_SKU_BILLS.headers
    )
    exported_bills.write.parquet(f"{data_dir}/{BILLS}.parquet", mode="append")
    totals = JOBS["stream_sku_totals"](spark, data_dir)
    assert_same_rows(
        totals.select("sku_description", "total_emissions_kgco2"), [("vm", 3)]
    )
    exported_bills.drop("Usage category").write.parquet(
        f"{tmp_path}/narrow/{BILLS}.parquet"
    )
    with pytest.raises(MissingColumnsError):
        JOBS["stream_sku_totals"](spark, f"{tmp_path}/narrow")


def test_late_credit_retracts_alert(spark, warehouse, tmp_path):
    data_path = tmp_path / "data"
    baseline_row = usage_row("p", "vm", 10.0, month=date(2024, 1, 1))
    write_tables(data_path, raw_sku_bills=[bill("vm", 100.0)], dim_regions=[])
    for usage, expected_alerts in (
        ([baseline_row, usage_row("p", "vm", 13.0)], 1),
        ([usage_row("p", "vm", -2.0)], 0),
    ):
        data_dir = write_tables(data_path, raw_project_usage=usage)
        assert (
            JOBS["stream_target_alerts"](spark, data_dir, warehouse.root).count()
            == expected_alerts
        )
