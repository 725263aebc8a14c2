"""Test the six models against hand-calculated results."""

import pytest

from carbontally import Hosts, Ledger, Scenario
from carbontally.models import jobs
from carbontally.models.forecast import build_growth_forecast
from carbontally.models.reports import build_project_report, build_region_report
from carbontally.sources.schemas import RAW_PROJECT_USAGE, RAW_SKU_BILLS
from tests.builders import bill, make_df, make_ledger, usage_row, write_tables
from tests.comparison import assert_same_rows
from tests.worked_example import BILLS, REGIONS, TABLES, USAGE


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_stg_sku_bills_merges_variants_and_is_queryable_by_name(spark, example):
    jobs.stg_sku_bills(spark, example)
    assert_same_rows(
        spark.sql("SELECT * FROM stg_sku_bills"),
        [
            ("AWS", "vm", "Compute", 1000, True, 3),
            ("AWS", "disk", "Storage", 200, False, 1),
            ("AWS", "net", "Data Transfer", 40, False, 1),
            ("AWS", "net", "Other", 10, False, 1),
            ("GCP", "gpu", "Compute", 500, False, 1),
        ],
    )


def test_project_report_sorts_by_emissions_descending_and_ties_share_rank(
    spark, example
):
    assert rows(jobs.mart_co2_by_project(spark, example)) == [
        ("p1", "eu", False, "AWS", 320, 300, 20, 0, 0, 2, True, 64, 1),
        ("adm", "admin", True, "AWS", 100, 100, 0, 0, 0, 1, True, 20, 2),
        ("p5", "us", False, "AWS", 50, 50, 0, 0, 0, 1, True, 10, 3),
        ("p2", "eu", False, "AWS", 10, 0, 0, 8, 2, 1, False, 2, 4),
        ("p3", "north", False, "AWS", 10, 0, 10, 0, 0, 1, False, 2, 4),
        ("p4", "unlisted", False, "AWS", 10, 10, 0, 0, 0, 1, True, 2, 4),
    ]


def test_region_report_sorts_by_intensity_and_skips_tier_after_tie(spark, example):
    assert rows(jobs.mart_co2_by_region(spark, example).drop("provider")) == [
        (
            "north",
            "Europe",
            "Europe/Oslo",
            10,
            1,
            1,
            10,
            0,
            10,
            0,
            2.5,
            1,
            "Lowest Carbon",
        ),
        (
            "unlisted",
            "Unknown",
            "Unknown",
            10,
            1,
            1,
            10,
            10,
            0,
            0,
            2.5,
            1,
            "Lowest Carbon",
        ),
        (
            "us",
            "America",
            "America/Chicago",
            50,
            1,
            1,
            50,
            50,
            0,
            0,
            12.5,
            3,
            "Low Carbon",
        ),
        (
            "eu",
            "Europe",
            "Europe/Dublin",
            330,
            2,
            3,
            165,
            300,
            20,
            8,
            82.5,
            4,
            "Low Carbon",
        ),
    ]


def test_forecast_and_summary_metrics(spark, example):
    forecast = jobs.mart_co2_forecast(spark, example)
    assert rows(forecast) == [(5, 400, 80, 6, 1, 480, 80, 20, 456, 24)]
    assert rows(jobs.region_intensity_gap(spark, example)) == [
        ("north", 10, "eu", 165, 16.5)
    ]
    assert_same_rows(
        jobs.category_share(spark, example),
        [
            ("Compute", 460, 92),
            ("Storage", 30, 6),
            ("Data Transfer", 8, 1.6),
            ("Other", 2, 0.4),
        ],
    )


def test_forecast_uses_rounded_average(spark):
    # 1 kg over three projects rounds to 0.3333 kg each, so 50% growth adds 0.49995 kg.
    allocated = make_df(
        spark, "project_id string, co2_mg bigint", [("a", 10**6), ("b", 0), ("c", 0)]
    )
    forecast = build_growth_forecast(
        allocated, Scenario(growth_pct=50, efficiency_gain_pct=12.5)
    )
    assert rows(forecast) == [(3, 1, 0.3333, 5, 2, 1.5, 0.5, 50, 1.4375, 0.1)]


def test_ten_regions_cover_all_six_tiers(spark):
    usage = [usage_row(f"p{n}", "vm", float(n + 1), f"r{n}") for n in range(10)]
    report = build_region_report(
        make_ledger(spark, [bill("vm", 100.0)], usage).regional
    )
    assert [row.greenness for row in report.orderBy("greenness_rank").collect()] == [
        "Lowest Carbon",
        "Very Low Carbon",
        *["Low Carbon"] * 2,
        *["Medium Carbon"] * 2,
        *["High Carbon"] * 2,
        *["Very High Carbon"] * 2,
    ]


def test_shares_are_null_when_total_is_zero(spark):
    ledger = make_ledger(
        spark,
        [bill("vm", 100.0)],
        [usage_row("a", "vm", 1.0), usage_row("b", "vm", -1.0)],
    )
    report = build_project_report(ledger.allocated).select(
        "project_id", "pct_of_total_co2", "co2_rank"
    )
    assert_same_rows(report, [("a", None, 1), ("b", None, 2)])


def test_host_rules_are_read_from_session_config(spark, configure):
    configure(
        {
            "spark.carbontally.hosts.suffix": ".cloud.test",
            "spark.carbontally.hosts.admin": "ops.cloud.test, ci.cloud.test",
            "spark.carbontally.hosts.internalRegions": "",
        }
    )
    hosts = ["a.cloud.test.b.cloud.test", "a-cloud-test", "ci.cloud.test", "ci", None]
    ledger = make_ledger(
        spark, [bill("vm", 1.0)], [usage_row("p", "vm", 1.0, host) for host in hosts]
    )
    assert ledger.hosts == Hosts(".cloud.test", ("ops.cloud.test", "ci.cloud.test"), ())
    assert_same_rows(
        ledger.staged_usage.select("region", "is_admin_project"),
        [
            ("a.b", False),
            ("a-cloud-test", False),
            ("ci", True),
            ("ci", False),
            (None, False),
        ],
    )
    assert ledger.regional.count() == 3


def test_ledger_accepts_export_headers_and_missing_load_timestamps(spark):
    bills, usage = (
        make_df(spark, source.name, data)
        .select(*source.headers)
        .toDF(*source.headers.values())
        for source, data in ((RAW_SKU_BILLS, BILLS), (RAW_PROJECT_USAGE, USAGE))
    )
    ledger = Ledger.of(bills, usage, make_df(spark, "dim_regions", REGIONS))
    assert build_growth_forecast(ledger.customer).first().projected_co2_kg == 480
