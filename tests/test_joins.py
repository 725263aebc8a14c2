"""Tests that lookup joins match a plain join regardless of the join strategy."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupPlan,
    lookup_join,
    pairing_join,
)
from carbontally.operators.sizing import measure_size_bytes
from tests.builders import make_df
from tests.comparison import assert_same_table
from tests.conftest import CLUSTER_LIKE_SETTINGS

ROW_COUNT = 24_000


@pytest.fixture
def facts(spark):
    """Return skewed facts where half of the rows are identical and a sixth have a null join key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 101) END AS key"
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), *((str(n), n) for n in range(60))]
    return make_df(spark, "key string, value bigint", rows)


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("inner", False), ("left", True), ("semi", False), ("anti", False)],
)
def test_salted_join_equals_plain_join(configure, facts, lookup, how, null_safe):
    configure(CLUSTER_LIKE_SETTINGS)
    salted_df = LookupPlan.measure(facts, lookup, ["key"]).join(
        facts, lookup, how, null_safe
    )
    renamed_lookup = lookup.withColumnRenamed("key", "other")
    expected_df = facts.join(
        renamed_lookup, expr("key <=> other" if null_safe else "key = other"), how
    )
    assert_same_table(
        *(df.groupBy(salted_df.columns).count() for df in (salted_df, expected_df))
    )


def test_salting_distributes_identical_rows_across_partitions(configure, facts, lookup):
    configure(CLUSTER_LIKE_SETTINGS)
    plan = LookupPlan.measure(facts, lookup, ["key"])
    joined_df = plan.join(facts, lookup, "semi").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = (
        joined_df.groupBy("task").agg(expr("count_if(key = 'hot') AS hot")).collect()
    )
    assert max(row.hot for row in partition_counts) < ROW_COUNT / 4


def test_prepartitioned_facts_are_not_reshuffled(configure, facts, lookup):
    configure(CLUSTER_LIKE_SETTINGS)
    plan, partitioned_df = LookupPlan.measure(facts, lookup, ["key"]).lay_out(facts)
    joined_df = plan.join(partitioned_df, lookup)
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange hash")
        == 1
    )
    expected_df = facts.join(lookup, "key")
    assert_same_table(
        *(df.groupBy(df.columns).count() for df in (joined_df, expected_df))
    )


@pytest.mark.parametrize("sizes", [(60, 30_000), (30_000, 60), (1500, 1200)])
def test_pairing_join_distributes_block_skewed_on_either_side(spark, configure, sizes):
    configure(CLUSTER_LIKE_SETTINGS)
    left, right = (
        checkpoint(
            spark.range(row_count, numPartitions=1).selectExpr(
                "0 AS block", f"id AS {name}"
            )
        )
        for name, row_count in zip("ab", sizes)
    )
    by_partition = pairing_join(left, right, ["block"]).groupBy(spark_partition_id())
    stats = by_partition.agg(
        expr("count(*) AS pairs"), expr("sum(a * b) AS products")
    ).collect()
    assert (
        sum(row.pairs for row in stats)
        == 1_800_000
        > 3 * max(row.pairs for row in stats)
    )
    assert sum(row.products for row in stats) == sum(range(sizes[0])) * sum(
        range(sizes[1])
    )


def test_lookup_is_broadcast_only_within_the_limit(configure, facts, lookup):
    size_bytes = measure_size_bytes(lookup)
    configure({BROADCAST_LIMIT_SETTING: size_bytes})
    assert LookupPlan.measure(facts, lookup, ["key"]).broadcast
    configure({BROADCAST_LIMIT_SETTING: size_bytes - 1})
    assert not LookupPlan.measure(facts, lookup, ["key"]).broadcast


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, configure, facts, tmp_path
):
    path = str(tmp_path / "lookup")
    spark.range(2000).selectExpr(
        "string(id) AS key", "repeat('x', 2000) AS v"
    ).write.parquet(path)
    configure({BROADCAST_LIMIT_SETTING: 1_000_000})
    joined_df = lookup_join(facts, spark.read.parquet(path), ["key"])
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_SETTINGS])
def test_input_columns_do_not_collide_with_internal_columns(
    configure, facts, lookup, settings
):
    configure(settings)
    input_df = facts.selectExpr(
        "key", "1 AS _salt", "2 AS _HASH", "3 AS _salts", "4 AS _lookup_key"
    )
    joined_df = lookup_join(input_df, lookup.filter("key = 'hot'"), ["key"], "semi")
    assert [tuple(row) for row in joined_df.distinct().collect()] == [
        ("hot", 1, 2, 3, 4)
    ]


def test_size_includes_array_elements(spark):
    short_df, long_df = (
        spark.sql(f"SELECT array_repeat('abcd', {n}) AS texts") for n in (1, 11)
    )
    assert measure_size_bytes(long_df) - measure_size_bytes(short_df) >= 40


def test_size_includes_nested_string_bytes(spark):
    short_df, long_df = (
        spark.sql(f"SELECT struct(repeat('é', {n}) AS text) AS s") for n in (1, 501)
    )
    assert measure_size_bytes(long_df) - measure_size_bytes(short_df) == 1000


def test_rejects_join_types_that_would_duplicate_salted_lookup_rows(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        LookupPlan(("key",)).join(facts, lookup, "full")
