"""Test that sketch estimates stay within their stated error bounds."""

from datetime import date

import pytest

from carbontally import Warehouse
from carbontally.analysis import jobs, sketches
from carbontally.crosscheck import build_standalone_sql
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, columns, relation, clauses):
    table = run_sql(
        f"SELECT {columns} FROM ({build_standalone_sql(relation)}) {clauses}", data_dir
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_region_counts(spark, data_dir):
    actual = {
        row[:2]: row for row in jobs.approx_region_intensity(spark, data_dir).collect()
    }
    columns = (
        "sum(kg)::DOUBLE, count(DISTINCT project_id), count(DISTINCT sku_description)"
    )
    expected = query_exact_values(
        data_dir, f"region, provider, {columns}", "regional_rows", "GROUP BY ALL"
    )
    assert len(actual) == len(expected)
    for region, provider, kg, project_count, sku_count in expected:
        row = actual[region, provider]
        assert row[2:5] == (
            pytest.approx(kg),
            approx_count(project_count),
            approx_count(sku_count),
        )
        assert row.co2_per_project_kg == pytest.approx(kg / row.project_count)


def test_counts_stay_within_tolerance_at_high_cardinality(spark):
    df = spark.range(200_000).selectExpr(
        "'eu' AS region",
        "'AWS' AS provider",
        "string(id) AS project_id",
        "'' AS sku_description",
        "1L AS co2_mg",
    )
    [row] = sketches.estimate_region_intensity(df).collect()
    assert (row.project_count, row.sku_count) == (approx_count(200_000), 1)


def test_quantiles(spark, data_dir):
    clauses = "WHERE region IS NOT NULL GROUP BY region, project_id ORDER BY 2"
    footprints = query_exact_values(
        data_dir, "region, sum(kg)::DOUBLE", "customer_rows", clauses
    )
    actual = jobs.approx_project_quantiles(spark, data_dir).collect()
    assert {row.region for row in actual} == {region for region, _ in footprints}
    for row in actual:
        values = [kg for region, kg in footprints if region == row.region]
        n = len(values)
        assert (row.project_count, row.mean_kg) == (n, pytest.approx(sum(values) / n))
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            acceptable_values = [
                kg for i, kg in enumerate(values, 1) if abs(i - q * n) <= 0.002 * n + 1
            ]
            assert estimate in acceptable_values


def test_stored_sketches_estimate_rolling_and_date_range_project_counts(
    spark, data_dir, tmp_path
):
    clauses = "WHERE region IS NOT NULL AND billing_month IS NOT NULL GROUP BY ALL"
    monthly_projects = query_exact_values(
        data_dir, "region, billing_month, list(product)", "clean_usage", clauses
    )

    def count_projects(region, start, end):
        return len(
            {
                p
                for r, m, ids in monthly_projects
                if r == region and start <= m <= end
                for p in ids
            }
        )

    actual = jobs.approx_rolling_active_projects(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert len(actual) == len(monthly_projects)
    for region, month, monthly_count, rolling_count in actual:
        assert monthly_count == approx_count(count_projects(region, month, month))
        assert rolling_count == approx_count(
            count_projects(region, date(month.year - 1, month.month, 2), month)
        )

    date_range = date(2025, 6, 1), date(2025, 8, 1)
    stored_sketches = (
        Warehouse(spark, str(tmp_path)).table(sketches.SKETCH_TABLE).read()
    )
    for region, count in sketches.estimate_active_projects_between(
        stored_sketches, *date_range
    ).collect():
        assert count == approx_count(count_projects(region, *date_range))


def test_heavy_hitter_skus(spark, data_dir):
    weights = query_exact_values(
        data_dir,
        "provider, sku_description, 100 * sum(emissions_pct) / sum(sum(emissions_pct)) OVER ()",
        "clean_usage",
        "WHERE emissions_pct > 0 AND provider || sku_description IS NOT NULL GROUP BY 1, 2",
    )
    actual = {
        row[:2]: row.weight_pct
        for row in jobs.approx_heavy_skus(spark, data_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:2]: row[2] for row in weights if row[2] >= 0.5}
    )
