"""Tests for atomic warehouse table writes and checkpoint directory handling."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from carbontally.analysis.jobs import project_carbon_statements
from carbontally.filesystem import Location
from carbontally.operators.checkpoints import (
    checkpoint,
    get_checkpoint_root,
    short_lived_checkpoints,
)
from carbontally.sources.warehouse import MissingRelationError
from tests.builders import data_files, make_df, write_tables
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, crash_between_renames
from tests.worked_example import TABLES

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
SCHEMA = "month date, key string, value bigint"


def test_failed_write_leaves_data_and_metadata_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(MissingRelationError):
        table.read()
    table.replace(spark.range(3), {"load": 1})
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert (table.read().count(), table.notes()) == (3, {"load": 1})
    assert spark.read.parquet(table.path).count() == 3
    assert len(table.unused_folders()) == 1


def test_replace_moves_previous_version_out_of_table_path(spark, warehouse):
    table = warehouse.table("numbers")
    for row_count in (3, 5):
        table.replace(spark.range(row_count))
    [previous_dir] = table.unused_folders()
    assert [
        spark.read.parquet(path).count() for path in (table.path, previous_dir)
    ] == [5, 3]


@pytest.mark.parametrize("done", [0, 1, 3])
def test_interrupted_renames_are_completed_on_next_access(spark, warehouse, done):
    table = warehouse.table("values", partition_by="month")
    table.replace(
        make_df(spark, SCHEMA, [(MAY, "a", 1), (JUNE, "a", 1), (None, "a", 1)])
    )
    new_rows = [(MAY, "a", 2), (JUNE, "a", 2)]
    with crash_between_renames(done), pytest.raises(SimulatedCrash):
        table.replace_partitions(
            make_df(spark, SCHEMA, new_rows), [MAY, JUNE], {"load": 2}
        )
    assert table.notes() == {"load": 2}
    assert_same_rows(table.read(), [*new_rows, (None, "a", 1)])


def test_replace_does_not_overwrite_unmanaged_directory(spark, warehouse):
    table = warehouse.table("numbers")
    spark.range(2).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(3))
    assert spark.read.parquet(table.path).count() == 2


def test_read_snapshot_is_isolated_from_later_appends(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.append(spark.range(2))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)


def test_compaction_preserves_rows_and_metadata(spark, warehouse):
    table = warehouse.table("numbers")
    for load_id in range(5):
        table.append(spark.range(2), {"load": load_id})
    table.compact()
    assert (table.read().count(), table.notes(), len(data_files(table))) == (
        10,
        {"load": 4},
        1,
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("values", partition_by="month")
    rows = [
        (MAY, "a", 1),
        (JUNE, "a", 2),
        (None, None, 3),
        (None, None, 4),
        (None, "b", 5),
    ]
    table.replace(make_df(spark, SCHEMA, rows))
    initial_files = data_files(table)
    deletes_df = make_df(spark, SCHEMA, [(JUNE, "a", 0), (None, None, 0)])
    table.upsert(
        make_df(spark, SCHEMA, [(None, None, 6)]),
        ["month", "key"],
        replacing=deletes_df,
    )
    assert_same_rows(table.read(), [(MAY, "a", 1), (None, None, 6), (None, "b", 5)])
    assert [file.parent.name for file in initial_files & data_files(table)] == [
        f"month={MAY}"
    ]


def test_upsert_rewrites_only_files_with_matching_keys(spark, warehouse):
    table = warehouse.table("values")
    table.replace(make_df(spark, SCHEMA, [(MAY, "a", 1)]))
    initial_files = data_files(table)
    for rows in ([(MAY, "b", 2), (MAY, "c", 2)], [(MAY, "b", 3)]):
        table.upsert(make_df(spark, SCHEMA, rows).coalesce(1), ["key"])
    assert_same_rows(table.read().drop("month"), [("a", 1), ("b", 3), ("c", 2)])
    assert initial_files < data_files(table)


def test_append_rejects_mismatched_partitioning(spark, warehouse):
    df = make_df(spark, SCHEMA, [(MAY, "a", 1)])
    warehouse.table("values", partition_by="month").replace(df)
    warehouse.table("values").compact()
    with pytest.raises(ValueError, match="another layout"):
        warehouse.table("values").append(df)


def test_two_writers_cannot_create_the_same_version(spark, tmp_path):
    version_file = Location(spark, str(tmp_path / "1.json"))
    version_file.create_text("first")
    with pytest.raises(FileExistsError):
        version_file.create_text("second")
    assert version_file.read_text() == "first"


def test_carbon_statements_job_writes_json_lines_idempotently(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    for _ in range(2):
        project_carbon_statements(spark, data_dir, warehouse.root)
    output_dir = Path(warehouse.root, "project_carbon_statements")
    lines = [
        line
        for file in output_dir.rglob("*.json")
        for line in file.read_text().splitlines()
    ]
    project_ids = sorted(json.loads(line)["project_id"] for line in lines)
    assert project_ids == ["p1", "p2", "p3", "p4", "p5"]


def test_checkpoints_use_configured_dir_and_clean_up_only_their_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    with short_lived_checkpoints():
        checkpointed_df = checkpoint(session.range(3))
        assert checkpointed_df.count() == 3
        assert all(str(tmp_path) in file for file in checkpointed_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_retained_result_is_readable_after_checkpoint_cleanup(spark):
    with short_lived_checkpoints() as retain_result:
        result_df = retain_result(checkpoint(spark.range(3)).filter("id > 0"))
    assert result_df.count() == 2


def test_checkpoint_root_falls_back_to_warehouse_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    spark = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///data"}
    )
    assert get_checkpoint_root(spark) == "hdfs:///data/checkpoints"
