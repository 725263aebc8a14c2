"""Tests that builds aggregate usage on narrow keys and keep task size bounded as input grows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from carbontally.models import allocation
from carbontally.models.build import ModelBuild, build_in_catalog
from carbontally.models.catalog import PROJECT_MART, REGION_MART
from carbontally.models.ledger import SOURCES
from carbontally.operators.joins import LookupPlan
from tests.builders import bill, region, usage_row, write_tables
from tests.comparison import assert_same_rows
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.faults import SimulatedCrash, crash_before_publishing

# Expected result of joining two usage rows to two bills and a duplicated region.
PROJECTS = [("p", "eu", False, "AWS", 60, 40, 0, 0, 0, 1, False, 100, 1)]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "data",
        raw_sku_bills=[bill("vm", 100.0), bill("vm", 50.0, category=None)],
        raw_project_usage=[usage_row("p", "vm", 10.0)] * 2,
        dim_regions=[region("eu")] * 2,
    )


@pytest.fixture
def larger_dir(configure, tmp_path) -> str:
    """Write enough usage for about 40 tasks, including one project with 1,000 duplicate rows."""
    configure({"spark.carbontally.groupingTaskBytes": 50_000})
    usage = [usage_row(f"p{n}", f"sku{n % 500}", 1.0) for n in range(12_000)]
    return write_tables(
        tmp_path / "larger",
        raw_sku_bills=[bill(f"sku{n}", 100.0) for n in range(500)],
        raw_project_usage=usage + [usage_row("busy", "sku0", 1.0)] * 1000,
        dim_regions=[region("eu")],
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def assert_all_usage_is_counted(project_mart: DataFrame) -> None:
    assert_same_rows(
        project_mart.groupBy("total_co2_kg").count(), [(1, 12_000), (1000, 1)]
    )


@contextmanager
def usage_is_summed_under_short_keys(spark: SparkSession) -> Iterator[None]:
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "groupBy", autospec=True, side_effect=df_class.groupBy
    ) as group_by_spy:
        yield
    calls = [call.args for call in group_by_spy.call_args_list]
    keys = {
        key for df, *keys in calls if "usage_pct_of_total" in df.columns for key in keys
    }
    assert "project_id" in keys
    assert not keys & {
        "sku_description",
        "usage_category",
        "geographic_zone",
        "timezone",
    }


def test_single_layer_build_aggregates_on_narrow_keys(spark, warehouse, data_dir):
    build = ModelBuild.from_folder(warehouse, data_dir)
    build.run(["staging", "intermediate"])
    with usage_is_summed_under_short_keys(spark):
        build.run(["marts"])
    assert_same_rows(warehouse.table(PROJECT_MART).read(), PROJECTS)


def test_catalog_build_aggregates_on_narrow_keys(spark, data_dir):
    namespace = f"reports_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    for source in SOURCES:
        source.read(spark, data_dir).write.saveAsTable(
            f"{namespace}.source_{source.name}"
        )
    with usage_is_summed_under_short_keys(spark):
        build_in_catalog(
            spark, *[f"{namespace}.source_{s.name}" for s in SOURCES], namespace
        )
    assert_same_rows(spark.table(f"{namespace}.{PROJECT_MART}"), PROJECTS)


def test_resumed_build_aggregates_on_narrow_keys(spark, warehouse, data_dir):
    with crash_before_publishing(PROJECT_MART), pytest.raises(SimulatedCrash):
        ModelBuild.from_folder(warehouse, data_dir).run()
    with usage_is_summed_under_short_keys(spark):
        built_models = ModelBuild.from_folder(warehouse, data_dir).run(resume=True)
    assert REGION_MART not in built_models
    assert_same_rows(warehouse.table(PROJECT_MART).read(), PROJECTS)


def test_catalog_build_scales_aggregation_partitions_with_input(spark, larger_dir):
    namespace = f"reports_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    for source in SOURCES:
        source.read(spark, larger_dir).write.saveAsTable(
            f"{namespace}.source_{source.name}"
        )
    with patch.object(
        allocation, "checkpoint", wraps=allocation.checkpoint
    ) as checkpoint_spy:
        build_in_catalog(
            spark, *[f"{namespace}.source_{s.name}" for s in SOURCES], namespace
        )
    assert max_partition_rows(checkpoint_spy.call_args.args[0]) < 600
    assert_all_usage_is_counted(spark.table(f"{namespace}.{PROJECT_MART}"))


def test_resumed_build_scales_join_partitions_with_input(
    spark, configure, warehouse, larger_dir
):
    with crash_before_publishing(PROJECT_MART), pytest.raises(SimulatedCrash):
        ModelBuild.from_folder(warehouse, larger_dir).run()
    configure(CLUSTER_LIKE_SETTINGS)
    with patch.object(
        LookupPlan, "join", autospec=True, side_effect=LookupPlan.join
    ) as join_spy:
        ModelBuild.from_folder(warehouse, larger_dir).run(resume=True)
    bill_join_args = [
        call.args
        for call in join_spy.call_args_list
        if "bill_id" in call.args[2].columns
    ]
    usage_df, aggregated_df = (LookupPlan.join(*args) for args in bill_join_args)
    assert max_partition_rows(usage_df.filter("project_id <> 'busy'")) < 1000
    assert max_partition_rows(aggregated_df) < 1000
    assert_all_usage_is_counted(warehouse.table(PROJECT_MART).read())
