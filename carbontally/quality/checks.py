"""Data quality check types, and functions to run them and report the results."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from carbontally.operators.joins import lookup_join, union_all

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a model.

    The status is error if ``severity`` is error and the failure count exceeds ``error_above``.
    Otherwise it is warn if the count exceeds ``warn_above``.
    """

    model: str
    column: str
    severity: str = field(default="error", kw_only=True)
    warn_above: int = field(default=0, kw_only=True)
    error_above: int = field(default=0, kw_only=True)

    name: ClassVar[str]

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure."""

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the model rows causing the failures. Override if violations are aggregated."""
        return self.violations(models)

    def failure_count_sql(self) -> str | None:
        """Return a SQL aggregate that counts failures, or None if a simple scan cannot do so."""
        return None

    def prepare_scan(self, df: DataFrame, models: Models) -> DataFrame:
        """Add the columns that :meth:`failure_count_sql` needs, keeping every row."""
        return df

    def models_needed(self) -> set[str]:
        return {self.model}


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value. Empty strings are not null."""

    name = "not_null"

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(isnull(self.column))

    def failure_count_sql(self) -> str:
        return f"count_if({self.column} IS NULL)"


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated non-null value."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        non_null_df = models[self.model].filter(isnotnull(self.column))
        return _count_values(non_null_df, self.column).filter("row_count > 1")

    def failing_rows(self, models: Models) -> DataFrame:
        duplicates_df = self.violations(models).selectExpr(
            f"failing_value AS {self.column}"
        )
        return lookup_join(models[self.model], duplicates_df, [self.column], "semi")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct non-null value not in ``values``."""

    values: tuple[str, ...]

    name = "accepted_values"

    def violations(self, models: Models) -> DataFrame:
        return _count_values(self.failing_rows(models), self.column)

    def failing_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(~col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null foreign key is missing from the parent column."""

    parent: str
    parent_column: str

    name = "relationships"

    def violations(self, models: Models) -> DataFrame:
        child_df = models[self.model].filter(isnotnull(self.column))
        return lookup_join(child_df, self._known(models), [self.column], "anti")

    def failure_count_sql(self) -> str:
        return f"count({self.column}) - count({self._marker()})"

    def prepare_scan(self, df: DataFrame, models: Models) -> DataFrame:
        parent_keys_df = self._known(models).withColumn(self._marker(), lit(True))
        return lookup_join(df, parent_keys_df, [self.column], "left")

    def models_needed(self) -> set[str]:
        return {self.model, self.parent}

    def _known(self, models: Models) -> DataFrame:
        return (
            models[self.parent]
            .selectExpr(f"{self.parent_column} AS {self.column}")
            .distinct()
        )

    def _marker(self) -> str:
        return f"{self.column}_in_{self.parent}_{self.parent_column}"


@dataclass(frozen=True)
class SharesSumToOne(Check):
    """Counts one failure if the column does not sum to 1 within ``tolerance``.

    Any other total means emissions are lost or double-counted.
    """

    tolerance: float = 0.00001

    name = "shares_sum_to_one"

    def violations(self, models: Models) -> DataFrame:
        total_df = models[self.model].selectExpr(
            f"round(100 * sum({self.column}), 6) AS total_pct",
            f"{self._deviation_sql()} AS deviation_from_100pct",
        )
        return total_df.filter(f"deviation_from_100pct > {self.tolerance}")

    def failure_count_sql(self) -> str:
        return f"IF({self._deviation_sql()} > {self.tolerance}, 1L, 0L)"

    def _deviation_sql(self) -> str:
        return f"abs(1 - sum({self.column}))"


def run_checks(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status`` (pass, warn, error, missing).

    Every check runs even if others fail. The status is *missing* if a required model is not in
    ``models``. Checks that reduce to a SQL aggregate share a single scan of their model.
    """
    count_dfs, missing_checks = [], {}
    counts_by_model: dict[str, dict[Check, str]] = defaultdict(dict)
    for check in checks:
        if not check.models_needed() <= models.keys():
            missing_checks[check] = "bigint(NULL)"
        elif count_sql := check.failure_count_sql():
            counts_by_model[check.model][check] = count_sql
        else:
            count_dfs.append(
                _count_failures(check.violations(models), {check: "count(*)"})
            )
    for model, sql_by_check in counts_by_model.items():
        scan_df = reduce(
            lambda df, check: check.prepare_scan(df, models),
            sql_by_check,
            models[model],
        )
        count_dfs.append(_count_failures(scan_df, sql_by_check))
    if missing_checks:
        count_dfs.append(
            _count_failures(SparkSession.active().range(1), missing_checks)
        )
    report_df = union_all(count_dfs).withColumn(
        "status", evaluate_status("warn_above", "error_above")
    )
    return report_df.drop("warn_above", "error_above")


def evaluate_status(warn_above: int | str, error_above: int | str) -> Column:
    """Build the check status expression from thresholds given as numbers or column names."""
    return expr(f"""CASE WHEN failures IS NULL THEN 'missing'
                 WHEN severity = 'error' AND failures > {error_above} THEN 'error'
                 WHEN failures > {warn_above} THEN 'warn' ELSE 'pass' END""")


def has_errors(report_df: DataFrame) -> bool:
    """Return whether any check has status error or missing. Warnings are ignored."""
    return not report_df.filter("status IN ('error', 'missing')").isEmpty()


def list_violations(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Union the checks' violations, with leading ``model`` and ``column_name`` columns."""
    return union_all(
        check.violations(models).selectExpr(
            f"'{check.model}' AS model", f"'{check.column}' AS column_name", "*"
        )
        for check in checks
    )


def list_nulls(
    models: Models, checks: Iterable[NotNull], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null in a checked column, scanning each model once.

    Failing rows are identified by the string columns ``id_columns``, which are null where the
    model lacks them.
    """
    columns_by_model = defaultdict(list)
    for check in checks:
        columns_by_model[check.model].append(check.column)

    def find_nulls(model: str, columns: list[str]) -> DataFrame:
        df = models[model].filter(
            " OR ".join(f"{column} IS NULL" for column in columns)
        )
        null_names_sql = ", ".join(
            f"IF({column} IS NULL, '{column}', NULL)" for column in columns
        )
        return df.selectExpr(
            f"'{model}' AS model",
            f"explode(array_compact(array({null_names_sql}))) AS column_name",
            *[
                name if name in df.columns else f"string(NULL) AS {name}"
                for name in id_columns
            ],
        )

    return union_all(
        find_nulls(model, columns) for model, columns in columns_by_model.items()
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(expr(f"{column} AS failing_value")).agg(
        expr("count(*) AS row_count")
    )


def _count_failures(df: DataFrame, sql_by_check: Mapping[Check, str]) -> DataFrame:
    result_structs = [
        f"struct('{check.model}' AS model, '{check.column}' AS column_name,"
        f" '{check.name}' AS check_name, '{check.severity}' AS severity, {count_sql} AS failures,"
        f" {check.warn_above}L AS warn_above, {check.error_above}L AS error_above)"
        for check, count_sql in sql_by_check.items()
    ]
    return df.selectExpr(f"inline(array({', '.join(result_structs)}))")
