"""Test distributed ranks and running totals against a plain Python reference."""

import random

import pytest
from pyspark.sql.functions import desc

from carbontally.operators.ordering import rank, running_totals, filter_top_ranked
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conftest import NO_COALESCE_SETTINGS

_RNG = random.Random(3)
# Skewed data: one group and one value each cover over half the rows, so both span several partitions.
ROWS = [
    (
        n,
        _RNG.choice(["big"] * 4 + ["small", None]),
        _RNG.choice([7, 7, 7, 9, _RNG.randint(-9, 9)]),
    )
    for n in range(600)
]


@pytest.fixture
def rows(spark, configure):
    configure(NO_COALESCE_SETTINGS)
    return make_df(spark, "id bigint, team string, value bigint", ROWS)


def get_group_rows(row, grouped):
    return [other for other in ROWS if not grouped or other[1] == row[1]]


@pytest.mark.parametrize(("group_by", "descending"), [((), True), (("team",), False)])
def test_rank(rows, group_by, descending):
    sign = -1 if descending else 1

    def compute_expected(row):
        group_rows = get_group_rows(row, group_by)
        preceding_count = sum(
            sign * value < sign * row[2] for _, _, value in group_rows
        )
        position = sum(
            (sign * value, n) <= (sign * row[2], row[0]) for n, _, value in group_rows
        )
        return (
            row[0],
            preceding_count + 1,
            position,
            len(group_rows),
            sum(value for _, _, value in group_rows),
        )

    ranked = rank(rows, "value", ["id"], group_by, descending)
    columns = ["id", "rank", "position", "group_rows", "group_value"]
    assert_same_rows(ranked.select(columns), map(compute_expected, ROWS))


@pytest.mark.parametrize("group_by", [(), ("team",)])
def test_running_totals(rows, group_by):
    def compute_expected(row):
        group_rows = get_group_rows(row, group_by)
        window_values = [
            value for n, _, value in group_rows if (-value, n) <= (-row[2], row[0])
        ]
        return (
            row[0],
            len(window_values),
            sum(window_values),
            sum(value for _, _, value in group_rows),
        )

    totals = running_totals(rows, ["value"], [desc("value"), "id"], group_by)
    columns = ["id", "position", "running_value", "group_value"]
    assert_same_rows(totals.select(columns), map(compute_expected, ROWS))


def test_running_totals_with_many_small_groups(rows):
    totals = running_totals(
        rows.selectExpr("id", "id div 7 AS week"), ["id"], ["id"], ["week"]
    )
    expected = [
        (n, n % 7 + 1, sum(range(n - n % 7, n + 1)), min(7, len(ROWS) - n + n % 7))
        for n in range(len(ROWS))
    ]
    assert_same_rows(
        totals.select("id", "position", "running_id", "group_rows"), expected
    )


def test_filter_top_ranked_preserves_ties_and_rank_gaps(spark):
    values = [("a", 9), ("a", 8), ("a", 8), ("a", 8), ("a", 7), (None, 1)]
    top = filter_top_ranked(
        make_df(spark, "team string, value bigint", values), "value", ["team"], limit=3
    )
    assert_same_rows(top, [("a", 9, 1), *[("a", 8, 2)] * 3, (None, 1, 1)])
