"""Tests that aggregation with a bounded task size matches a plain groupBy."""

import pytest
from pyspark.sql.functions import expr

from carbontally.operators.grouping import aggregate_by, partial_aggregate_by
from tests.comparison import assert_same_table


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half of the keys are 0.0 or -0.0 and a sixth are null."""
    signed_zero = "IF(id % 4 = 0, 0D, double('-0.0'))"
    key_expr = f"CASE WHEN id % 2 = 0 THEN {signed_zero} WHEN id % 3 > 0 THEN double(id % 999 + 1) END AS key"
    return spark.range(24_000, numPartitions=16).selectExpr(key_expr, "id")


def test_aggregate_by_matches_group_by_with_hot_and_null_keys(rows):
    total = expr("sum(id) AS total")
    assert_same_table(
        aggregate_by(rows, ["key"], total), rows.groupBy("key").agg(total)
    )


def test_partial_aggregation_splits_hot_key_across_rows(rows):
    partials = partial_aggregate_by(
        rows, ["key"], expr("collect_list(id) AS ids")
    ).collect()
    assert max(len(row.ids) for row in partials) <= 24_000 / 16
    assert sorted(n for row in partials for n in row.ids) == list(range(24_000))
