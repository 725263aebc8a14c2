"""Distributed ranks and running totals that never need a whole table or group in one task.

Rows are range-partitioned by sort order into partitions of roughly equal size, identified by
``_slice``. Window functions run within each partition. A summary with one row per partition and
group then supplies the offsets from preceding partitions. Large groups and long runs of ties can
span several partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.joins import LookupPlan, lookup_join


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers and running totals of the non-null ``value_cols`` within each group.

    ``order_by`` must be unique within a group. Adds ``position`` (1-based), ``group_rows``, and
    for each value column ``running_<col>`` (including the current row) and ``group_<col>``.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(*order_by)
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "position": row_number().over(running_window),
            "group_rows": count("*").over(full_window),
            **{f"running_{col}": F.sum(col).over(running_window) for col in value_cols},
            **{f"group_{col}": F.sum(col).over(full_window) for col in value_cols},
        }

    partitioned = _range_partition(df, group_by, order_by, build_window_columns)
    running_cols = {"rows": "position"} | {col: f"running_{col}" for col in value_cols}

    # Only the first and last group in a partition can cross a partition boundary.
    totals_struct = f"struct({', '.join([*group_by, *(f'group_{name} AS {name}' for name in running_cols)])})"
    boundary_groups = (
        partitioned.filter("position = 1")
        .groupBy("_slice")
        .agg(
            expr(
                f"array_distinct(array(min({totals_struct}), max({totals_struct}))) AS edges"
            )
        )
        .selectExpr("_slice", "inline(edges)")
    )
    summary = _add_partition_offsets(
        boundary_groups, list(running_cols), group_by
    ).drop(*running_cols)
    summary = summary.withColumnsRenamed(
        {f"group_{name}": f"_all_{name}" for name in running_cols}
    )

    global_cols = {}
    for name, running_col in running_cols.items():
        global_cols[running_col] = expr(f"{running_col} + coalesce(_before_{name}, 0)")
        global_cols[f"group_{name}"] = expr(f"coalesce(_all_{name}, group_{name})")
    return (
        _join_partition_summary(partitioned, summary, group_by)
        .withColumns(global_cols)
        .select(*[col for col in partitioned.columns if col != "_slice"])
    )


def rank(
    df: DataFrame,
    value_col: str,
    tiebreak: Sequence[str],
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Rank rows within each group by a non-null numeric column. Ties share a rank and leave a gap.

    ``tiebreak`` must be unique among tied rows. Adds ``rank``, ``position`` (1-based row number),
    ``group_rows`` and ``group_<value_col>``, the group's sum.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "position": row_number().over(window.orderBy("_key", *tiebreak)),
            "rank": F.rank().over(window.orderBy("_key")),
        }

    keyed = df.withColumn("_key", expr(f"-{value_col}" if descending else value_col))
    partitioned = _range_partition(
        keyed, group_by, ["_key", *tiebreak], build_window_columns
    )
    partition_stats = partitioned.groupBy("_slice", *group_by).agg(
        expr("count(*) AS rows"),
        expr(f"sum({value_col}) AS {value_col}"),
        expr("min(_key) AS first_key"),
        expr("max(_key) AS last_key"),
        expr("max(rank) AS last_rank"),
    )
    # A tie that spans partitions starts in the earliest partition that ends with the same value.
    last_key_window = (
        Window.partitionBy(*group_by).orderBy("last_key").rangeBetween(0, 0)
    )
    ordered_window = Window.partitionBy(*group_by).orderBy("_slice")
    continues_tie = lag("last_key").over(ordered_window) == F.col("first_key")
    summary = (
        _add_partition_offsets(partition_stats, ["rows", value_col], group_by)
        .withColumn(
            "last_rank", expr("min(_before_rows + last_rank)").over(last_key_window)
        )
        .withColumn(
            "_tie_rank", when(continues_tie, lag("last_rank").over(ordered_window))
        )
        .drop("rows", value_col, "first_key", "last_key", "last_rank")
    )
    global_cols = {
        "position": expr("_before_rows + position"),
        "rank": expr("coalesce(IF(rank = 1, _tie_rank, NULL), _before_rows + rank)"),
    }
    return (
        _join_partition_summary(partitioned, summary, group_by)
        .withColumns(global_cols)
        .drop("_slice", "_key", "_before_rows", "_tie_rank")
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, group_by: Sequence[str], limit: int
) -> DataFrame:
    """Return rows whose ``rank`` in their group, by descending ``value_col``, is at most ``limit``.

    Only a group's ``limit`` largest distinct values are shuffled to one task, regardless of the
    number of tied rows. Reads ``df`` twice.
    """
    desc_window = Window.partitionBy(*group_by).orderBy(desc(value_col))
    top_values = (
        df.groupBy(*group_by, value_col)
        .count()
        .withColumn("_place", row_number().over(desc_window))
        .filter(f"_place <= {limit}")
        .withColumn("_through", F.sum("count").over(desc_window))
        .selectExpr(*group_by, value_col, "_through - count + 1 AS rank")
        .filter(f"rank <= {limit}")
    )
    return lookup_join(df, top_values, [*group_by, value_col], null_safe=True)


def _range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Range-partition ``df`` and add per-partition window columns.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    return checkpoint(
        partitioned.withColumns(build_columns(Window.partitionBy("_slice", *group_by)))
    )


def _join_partition_summary(
    partitioned: DataFrame, summary: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    if group_by:
        return lookup_join(
            partitioned, summary, ["_slice", *group_by], "left", null_safe=True
        )
    # Without groups, the summary has one small row per shuffle partition and is safe to broadcast.
    return LookupPlan(("_slice",), broadcast=True).join(partitioned, summary, "left")


def _add_partition_offsets(
    summary: DataFrame, value_cols: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Add sums over preceding partitions and all partitions. Windows see one row per partition."""
    ordered_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        f"_before_{col}": coalesce(F.sum(col).over(preceding_window), lit(0))
        for col in value_cols
    }
    return summary.withColumns(
        offsets | {f"group_{col}": F.sum(col).over(full_window) for col in value_cols}
    )
