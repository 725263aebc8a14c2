"""Tests that analysis jobs match hand-calculated results and satisfy their invariants."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from carbontally.crosscheck import build_standalone_sql
from carbontally.models.build import MODELS
from carbontally.registry import JOBS
from tests.builders import LOADED_AT, bill, quantity_row, usage_row, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.odd_data import make_edge_case_tables
from tests.side_by_side import run_cases_concurrently
from tests.worked_example import REGIONS, TABLES

OCT, NOV, DEC = (date(2024, month, 1) for month in (10, 11, 12))
JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))

# Job name -> (filter condition, expected rows) for the worked example.
ONE_MONTH_CASES = {
    "admin_overhead_reallocation": (
        "own_kg > 10",
        [("p1", 320, 80, 400), ("p5", 50, 12.5, 62.5)],
    ),
    "allocation_by_product_category": (
        "project_id = 'p1'",
        [
            ("p1", "grid", 200, 2, 62.5),
            ("p1", "dedicated", 90, 1, 28.125),
            ("p1", "Uncategorized", 30, 1, 9.375),
        ],
    ),
    "assurance_sample": (
        "project_id = 'p1'",
        [("p1", "AWS", "disk", 20, 8, 20), ("p1", "AWS", "vm", 300, 120, 300)],
    ),
    "conserving_allocation": (
        "co2_kg > 400",
        [("p1", "AWS", 1000 * 30 / 46 + 200 * 10 / 15, 2), (None, "GCP", 500, 1)],
    ),
    "emissions_rollup": (
        "detail_level IN (0, 2) AND co2_kg > 100",
        [
            (0, None, None, None, None, 400, 5, 3, 80),
            (2, "AWS", "Europe", None, None, 340, 3, 3, 340 / 3),
        ],
    ),
    "growth_scenario_grid": (
        "growth_pct = 50 AND efficiency_gain_pct = 30",
        [(50, 30, 3, 600, 540, 60)],
    ),
    "mart_totals_bridge": ("true", [(500, 100, 0, 0, 400, 500, 400, 400)]),
    "migration_savings": (
        "co2_kg > 10",
        [
            (
                "p1",
                "Europe",
                "eu",
                320,
                "north",
                320 * 155 / 165,
                "north",
                320 * 155 / 165,
            ),
            ("p5", "America", "us", 50, "us", 0, "north", 40),
        ],
    ),
    "project_emission_pareto": (
        "list_position <= 2",
        [("p1", 320, 1, 320, 80, True), ("p5", 50, 2, 370, 92.5, False)],
    ),
    "region_metadata_gaps": (
        "region LIKE 'u%'",
        [("us", 1, 3, 3, 19, "ok"), ("unlisted", 0, 1, 1, 1, "missing")],
    ),
    "regional_growth_targets": (
        "geographic_zone = 'Europe'",
        [
            ("eu", "AWS", "Europe", "Europe/Dublin", 0.4, 396, 376.2, 334, True),
            ("north", "AWS", "Europe", "Europe/Oslo", 0.2, 12, 11.4, 12, False),
        ],
    ),
    "sku_allocation_reconciliation": (
        "usage_category = 'Compute'",
        [
            ("AWS", "vm", "Compute", 1000, 4, 4, 460, 540, 46),
            ("GCP", "gpu", "Compute", 500, 0, 0, 0, 500, 0),
        ],
    ),
    "sku_hotspots": (
        "sku_rank <= 2",
        [
            ("AWS", "vm", 460, 4, 4, "p1", 300, 92, 1),
            ("AWS", "disk", 30, 2, 2, "p1", 20, 6, 2),
        ],
    ),
    "sku_unit_intensity": ("true", [("AWS", "vm", "hour", 1, 1, 50, 1000, 20)]),
    "top_emitters_per_region": (
        "region = 'eu'",
        [
            ("eu", "p1", 320, 1, "vm", 300, 3200 / 33),
            ("eu", "p2", 10, 2, "net", 10, 100 / 33),
        ],
    ),
    "unmatched_usage_by_cause": (
        "true",
        [
            ("AWS", "gpu", "other_provider", 1, 1, 8),
            ("AWS", "ghost", "no_bill", 1, 1, 6),
        ],
    ),
    "usage_row_funnel": (
        "true",
        [
            ("AWS", "no_project", 1, 5, 0),
            ("AWS", "no_share", 1, 0, 1),
            ("AWS", "no_bill", 2, 14, 2),
            ("AWS", "admin", 1, 10, 1),
            ("AWS", "reported", 6, 71, 5),
        ],
    ),
}
READINGS = [
    quantity_row("p1", "vm", 40.0),
    quantity_row(None, "vm", 10.0),
    quantity_row("p2", "vm", 600.0, unit="minute"),
    quantity_row("p3", "vm", 7.0, month=FEB),
    quantity_row("p4", "vm", -1.0),
]

# Monthly emissions (kg) from October to March by project and region; 0 means no usage that month.
# The last project's row is duplicated.
HISTORY = [
    ("flat", "eu", [2, 2, 2, 2, 2, 2]),
    ("spiky", "eu", [1, 1, 1, 1, 1, 15]),
    ("ended", "eu", [3, 3, 3, 0, 0, 0]),
    ("mover", "us", [4, 0, 0, 0, 0, 0]),
    ("mover", "north", [0, 1, 1, 0, 1, 1]),
    *[("new", "eu", [0, 0, 0, 0, 2.5, 0])] * 2,
]
SIX_MONTH_CASES = {
    "emission_change_drivers": (
        "true",
        [
            ("eu", 18, 28, 5, 9, 14, 0),
            ("us", 4, 0, 0, 4, 0, 0),
            ("north", 2, 2, 0, 0, 0, 0),
        ],
    ),
    "forecast_backtest": (
        "provider IS NULL",
        [(None, 4, 4, 28.8, 27.36, 30, "missed")],
    ),
    "idle_projects": ("true", [("flat", OCT, MAR, 6, 2, 12)]),
    "late_load_restatement": ("final_kg > 0", [(JAN, "AWS", 2, 1, 3, 0, 1)]),
    "monthly_region_trend": (
        "co2_kg = 8",
        [("eu", FEB, 8, 3, 8 / 3, 500 / 3, None, 11)],
    ),
    "observed_region_moves": ("true", [("mover", NOV, "us", "north", 1, 4, 4, 1)]),
    "project_cohort_emissions": (
        "age_months = 0",
        [(OCT, 0, 4, 4, 10, 1), (FEB, 0, 1, 1, 5, 20 / 9)],
    ),
    "project_emission_spikes": ("true", [("spiky", MAR, 15, 5, 1, 15, "vm")]),
    "project_peer_comparison": (
        "project_id = 'flat'",
        [("eu", "Compute", "flat", 12, 4, 10.5, 50, 12 / 10.5)],
    ),
    "region_trend_forecast": (
        "month(forecast_month) = 4",
        [("eu", APR, 6, 29 / 17.5, 46 / 6 + 5.8)],
    ),
    "repeated_usage_impact": ("true", [("new", 1, 5, 2.5, 2.5)]),
    "zone_emissions_as_of": (
        "month(billing_month) IN (2, 3)",
        [
            (FEB, "Unknown", "Unknown", 9, 4),
            (MAR, "Unknown", "Unknown", 1, 1),
            (MAR, "Nordics", "Unknown", 17, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def one_month(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("one_month"), **TABLES, usage_quantities=READINGS
    )


@pytest.fixture(scope="module")
def six_months(tmp_path_factory):
    january_cutoff = datetime(2025, 2, 16, tzinfo=UTC)
    region_update = (
        '{"region_id": "eu", "geographic_zone": "Nordics", "status": "active"}'
    )
    return write_tables(
        tmp_path_factory.mktemp("six_months"),
        raw_sku_bills=[bill("vm", 100.0)],
        raw_project_usage=[
            usage_row(
                project,
                "vm",
                kg,
                region,
                month=month,
                loaded=january_cutoff if kg == 1 else LOADED_AT,
            )
            for project, region, monthly_kg in HISTORY
            for month, kg in zip((OCT, NOV, DEC, JAN, FEB, MAR), monthly_kg)
            if kg
        ],
        dim_regions=REGIONS,
        region_updates=[(1, datetime(2025, 3, 1, tzinfo=UTC), region_update)],
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, one_month, six_months):
    def check_job(name):
        condition, expected = (ONE_MONTH_CASES | SIX_MONTH_CASES)[name]
        result = JOBS[name](
            spark.newSession(), one_month if name in ONE_MONTH_CASES else six_months
        )
        assert_same_rows(result.filter(condition), expected)

    yield from run_cases_concurrently(request, check_job)


@pytest.mark.parametrize("name", ONE_MONTH_CASES | SIX_MONTH_CASES)
def test_job_matches_hand_calculated_results(request, outcomes, name):
    outcomes[request.node.name].result()


def sum_by_key(pairs) -> Counter:
    sums = Counter()
    for key, value in pairs:
        sums[key] += value or 0
    return sums


def test_alternative_allocations_sum_to_billed_totals(spark, odd_dir):
    bills = make_edge_case_tables()["raw_sku_bills"]
    conserved_rows = JOBS["conserving_allocation"](spark, odd_dir).collect()
    billed_by_provider = sum_by_key((row[0], row[4]) for row in bills)
    assert sum_by_key(
        (row.provider, row.co2_kg) for row in conserved_rows
    ) == pytest.approx(billed_by_provider)
    balanced_rows = JOBS["balance_allocation_to_bills"](spark, odd_dir).collect()
    balanced_by_sku = sum_by_key((row[1:3], row.balanced_kg) for row in balanced_rows)
    billed_by_sku = sum_by_key((row[:2], row[4]) for row in bills)
    assert balanced_by_sku and balanced_by_sku == pytest.approx(
        {sku: billed_by_sku[sku] for sku in balanced_by_sku}
    )


def test_breakdowns_reconcile_with_totals(spark, odd_dir):
    def collect_job(name):
        return JOBS[name](spark, odd_dir).collect()

    [bridge] = collect_job("mart_totals_bridge")
    customer_kg = pytest.approx(bridge.allocated_kg - bridge.admin_kg)
    assert sum(bridge[1:5]) == pytest.approx(bridge.allocated_kg)
    assert sum(
        r.loaded_kg for r in collect_job("admin_overhead_reallocation")
    ) == pytest.approx(bridge[0])
    kg_by_level = sum_by_key(
        (row.detail_level, row.co2_kg) for row in collect_job("emissions_rollup")
    )
    assert kg_by_level == dict.fromkeys(range(5), customer_kg)
    assert sum(row.hits for row in collect_job("assurance_sample")) == 200
    usage_row_count = len(make_edge_case_tables()["raw_project_usage"])
    assert (
        sum(row.usage_rows for row in collect_job("usage_row_funnel"))
        == usage_row_count
    )
    for _, before, after, added, removed, increase, decrease in collect_job(
        "emission_change_drivers"
    ):
        assert before + added - removed + increase - decrease == pytest.approx(after)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir", "empty_dir"])
def test_data_dictionary_profiles_every_model_column(spark, request, data):
    data_dir = request.getfixturevalue(data)
    entries = JOBS["document_models"](spark, data_dir).collect()
    models = {model: run_sql(build_standalone_sql(model), data_dir) for model in MODELS}
    assert len(entries) == 62 and sum(entry.check_count for entry in entries) == 36
    for entry in entries:
        table = models[entry.model]
        values = table[entry.column_name].drop_null().to_pylist()
        numeric_values = values if entry.data_type in ("double", "bigint") else []
        assert table.column_names[entry.column_position - 1] == entry.column_name
        assert (entry.row_count, entry.null_count) == (
            len(table),
            len(table) - len(values),
        )
        assert entry.distinct_count == pytest.approx(len(set(values)), rel=0.05)
        expected_range = (
            min(numeric_values, default=None),
            max(numeric_values, default=None),
        )
        assert (entry.min_value, entry.max_value) == pytest.approx(expected_range)
