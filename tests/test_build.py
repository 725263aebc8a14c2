"""Tests for full, per-layer and resumed builds, data quality checks, and the CLI."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from carbontally import cli
from carbontally.models.build import ModelBuild, build_in_catalog
from carbontally.models.catalog import (
    ALLOCATION,
    FORECAST_MART,
    MARTS,
    PROJECT_MART,
    REGION_MART,
)
from carbontally.plans.release import release_marts
from carbontally.quality.screening import quarantine_sources, evaluate_source_freshness
from carbontally.registry import JOBS
from carbontally.sources.origins import FileSource
from carbontally.sources.schemas import (
    RAW_PROJECT_USAGE,
    RAW_SKU_BILLS,
    MissingColumnsError,
)
from carbontally.sources.warehouse import MissingRelationError, catalog_location
from tests.builders import (
    BILL_HEADER,
    LOADED_AT,
    export_file_row,
    make_df,
    usage_row,
    write_tables,
)
from tests.comparison import assert_same_rows, assert_same_table
from tests.faults import SimulatedCrash, crash_before_publishing
from tests.worked_example import BILLS, TABLES


@pytest.fixture
def data(tmp_path):
    write_tables(tmp_path / "data", **TABLES)
    return tmp_path / "data"


@pytest.fixture
def build(warehouse, data):
    return ModelBuild.from_folder(warehouse, str(data))


def get_model_stats(build, names):
    return {
        row.model: (row.row_count, row.measure_sum)
        for row in build.describe(names).collect()
    }


def test_layer_build_requires_upstream_and_leaves_other_layers_unchanged(
    spark, build, data
):
    with pytest.raises(MissingRelationError, match="staging layer first"):
        build.run(["marts"])
    with pytest.raises(ValueError, match="Choose layers"):
        build.run(["reports"])
    for layer in ("staging", "intermediate", "marts"):
        build.run([layer])
    write_tables(data, raw_project_usage=[usage_row("new", "vm", 1.0)])
    build.run(["staging"])
    fresh_view_and_stale_mart = {ALLOCATION: (9, 510), PROJECT_MART: (6, 500)}
    assert (
        get_model_stats(build, [ALLOCATION, PROJECT_MART]) == fresh_view_and_stale_mart
    )
    assert spark.table(ALLOCATION).count() == 9


def test_resume_skips_completed_models_unless_inputs_changed(build, data):
    build.run()
    write_tables(data, raw_project_usage=[usage_row("new", "vm", 1.0, "south")])
    with crash_before_publishing(REGION_MART), pytest.raises(SimulatedCrash):
        build.run()
    stats_after_crash = {
        PROJECT_MART: (7, 510),
        REGION_MART: (4, 400),
        FORECAST_MART: (1, 410),
    }
    assert get_model_stats(build, MARTS) == stats_after_crash
    assert build.run(["marts"], resume=True) == [REGION_MART]
    assert get_model_stats(build, MARTS) == stats_after_crash | {REGION_MART: (5, 410)}
    write_tables(data, raw_project_usage=[usage_row("newer", "vm", 1.0)])
    assert MARTS.keys() <= set(build.run(resume=True))


def test_build_fails_when_source_is_missing_required_column(
    spark, warehouse, build, tmp_path
):
    invalid_path = str(tmp_path / "narrow")
    make_df(spark, "raw_sku_bills", BILLS).drop("usage_category").write.parquet(
        invalid_path
    )
    with pytest.raises(MissingColumnsError, match="raw_sku_bills.*usage_category"):
        sources = {
            **build.origins,
            "raw_sku_bills": FileSource(spark, RAW_SKU_BILLS, invalid_path),
        }
        ModelBuild(warehouse, sources).run()


def test_failing_mart_is_not_published_and_keeps_previous_version(warehouse, data):
    assert all(row.published for row in release_marts(str(data), warehouse).collect())
    write_tables(data, raw_project_usage=[usage_row("p1", "vm", 1.0, "south")])
    assert_same_rows(
        release_marts(str(data), warehouse),
        [
            (PROJECT_MART, 7, 6, 1, 1, False, 0),
            (REGION_MART, 5, 6, 0, 0, True, 5),
            (FORECAST_MART, 1, 4, 0, 0, True, 1),
        ],
    )
    assert warehouse.table(PROJECT_MART).read().count() == 6
    failing_df = warehouse.table(f"_candidates/{PROJECT_MART}_failing_rows").read()
    assert_same_rows(
        failing_df.select("check_name", "project_id", "region"),
        [("unique", "p1", "eu"), ("unique", "p1", "south")],
    )


def test_quality_report_is_read_only_and_marks_unpublished_mart_missing(
    spark, warehouse, data
):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(warehouse.root).rglob("*")
        }

    write_tables(data, raw_project_usage=[usage_row("p1", "vm", 1.0, "south")])
    release_marts(str(data), warehouse)
    mtimes_before = get_file_mtimes()
    report = JOBS["quality_report"](spark, str(data), warehouse.root).collect()
    assert get_file_mtimes() == mtimes_before and len(report) == 36
    assert {
        (row.model, row.failures, row.status) for row in report if row.model in MARTS
    } == {
        (PROJECT_MART, None, "missing"),
        (REGION_MART, 0, "pass"),
        (FORECAST_MART, 0, "pass"),
    }


def test_build_uses_and_preserves_refreshed_regions_and_merged_bills(
    spark, warehouse, data
):
    region_update = (
        '{"region_id": "north", "geographic_zone": "Arctic", "status": "active"}'
    )
    restated = export_file_row(1, f"{BILL_HEADER}\nAWS,disk,Storage,grid,400")
    data_dir = write_tables(
        data, region_updates=[(1, LOADED_AT, region_update)], export_files=[restated]
    )
    for job in ("refresh_region_dimension", "merge_bill_exports", "build_all_models"):
        JOBS[job](spark, data_dir, warehouse.root)
    north_df = warehouse.table(REGION_MART).read().filter("region = 'north'")
    assert_same_rows(
        north_df.select("geographic_zone", "total_co2_kg"), [("Arctic", 20)]
    )
    assert warehouse.table("dim_regions").version() == 1


def test_catalog_rebuild_preserves_mart_name_and_location(spark):
    spark.sql("CREATE NAMESPACE landing")
    sources = [f"landing.{name}" for name in TABLES]
    mart = f"reports.{PROJECT_MART}"
    with pytest.raises(MissingRelationError, match=sources[0]):
        build_in_catalog(spark, *sources, "reports")
    for name, rows in TABLES.items():
        make_df(spark, name, rows).write.saveAsTable(f"landing.{name}")
    build_in_catalog(spark, *sources, "reports")
    location = catalog_location(spark, mart)
    make_df(spark, "raw_project_usage", [usage_row("new", "vm", 1.0)]).write.insertInto(
        sources[1]
    )
    assert spark.table(mart).count() == 6
    build_in_catalog(spark, *sources, "reports")
    assert spark.table(mart).count() == spark.read.parquet(location).count() == 7


def test_cli_fails_on_errors_but_not_on_warnings(spark, configure, warehouse, data):
    path_args = ["--data", str(data), "--output", warehouse.root]
    assert cli.main(["build", *path_args, "--database", "default"]) == 0
    assert spark.newSession().table(f"default.{PROJECT_MART}").count() == 6
    assert cli.main(["test", *path_args]) == 0
    report = JOBS["quality_report"](spark, str(data), warehouse.root)
    assert report.count() == 36
    assert_same_rows(
        report.filter("status <> 'pass'").select("check_name", "failures", "status"),
        [
            (check, 1, "warn")
            for check in ("unique", "relationships", "shares_sum_to_one")
        ],
    )
    write_tables(data, raw_project_usage=[usage_row("nowhere", "vm", 1.0, host=None)])
    assert cli.main(["test", *path_args]) == 1
    assert cli.main(["test", *path_args, "--error-above", "1"]) == 0
    assert cli.main(["freshness", "--data", str(data)]) == 1
    assert cli.main(["run", "category_share", *path_args]) == 0
    assert warehouse.table("results/category_share").read().count() == 4


def test_cli_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_union_of_clean_and_quarantined_rows_equals_input(spark, warehouse, odd_dir):
    tables = {
        s.name: s.read(spark, odd_dir) for s in (RAW_SKU_BILLS, RAW_PROJECT_USAGE)
    }
    quarantine_sources(tables, warehouse)
    for name, source_df in tables.items():
        clean_df = warehouse.table(f"clean_{name}").read()
        quarantined_df = warehouse.table(f"quarantined_{name}").read()
        assert_same_table(clean_df.union(quarantined_df.drop("reasons")), source_df)


def test_freshness_warns_after_30_days_and_errors_after_90(spark):
    tables = {"bills": make_df(spark, "raw_sku_bills", BILLS)}
    as_of_times = [
        LOADED_AT + timedelta(days, microseconds=offset)
        for days in (30, 90)
        for offset in (0, 1)
    ]
    results = evaluate_source_freshness(tables, as_of_times).orderBy("as_of").collect()
    assert [row.status for row in results] == ["pass", "warn", "warn", "error"]
    with pytest.raises(ValueError, match="time zone"):
        evaluate_source_freshness(tables, [datetime.now(UTC).replace(tzinfo=None)])
