"""Tests for the physical plan properties that core jobs need to run at scale."""

import re

import pytest

from carbontally import Ledger
from carbontally.models.reports import build_project_report
from carbontally.operators.joins import BROADCAST_LIMIT_SETTING
from carbontally.registry import JOBS
from tests.conftest import CLUSTER_LIKE_SETTINGS, NO_COALESCE_SETTINGS


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_scans_prune_columns_and_push_down_not_null_filters(spark, small_dir, explain):
    plan = explain(JOBS["category_share"](spark, small_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search(
        "loaded_at|billing_month|product_category|timezone", read_schemas
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    for column in ("product", "emissions_pct", "total_emissions_kgco2"):
        assert f"IsNotNull({column})" in pushed_filters


def test_filters_are_pushed_down_when_bills_exceed_broadcast_limit(
    spark, configure, medium_dir, explain
):
    configure(CLUSTER_LIKE_SETTINGS | {BROADCAST_LIMIT_SETTING: 10_000})
    plan = explain(JOBS["emission_change_drivers"](spark, medium_dir))
    assert plan.count("SortMergeJoin Inner") == 1
    assert "GreaterThanOrEqual(billing_month,2024-01-01)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "int_co2_allocated",
        "growth_scenario_grid",
        "zone_emissions_as_of",
        "assurance_sample",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, small_dir, explain, name):
    plan = explain(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_ranking_distributes_tied_rows_across_partitions(spark, configure, small_dir):
    configure(NO_COALESCE_SETTINGS)
    tied_df = Ledger.read(spark, small_dir).allocated.selectExpr(
        "* EXCEPT (co2_mg)", "0L AS co2_mg"
    )
    rows = (
        build_project_report(tied_df)
        .selectExpr("co2_rank", "spark_partition_id() AS task")
        .collect()
    )
    assert {row.co2_rank for row in rows} == {1}
    assert len({row.task for row in rows}) > 1
