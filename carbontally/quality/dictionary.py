"""Build a data dictionary with column profiles and check coverage for each model."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from carbontally.operators.joins import union_all
from carbontally.quality.checks import Check, Models

DICTIONARY_TABLE = "data_dictionary"

# HyperLogLog with 2^14 registers: a standard error of 0.8%, and 8 KB per column and task.
_SKETCH_BITS = 14


def build_data_dictionary(models: Models, checks: Iterable[Check]) -> DataFrame:
    """Return each column's type, check count, null count, approximate distinct count and range.

    Each model is scanned once, and only one row of sketches per task is shuffled.
    """
    check_counts = Counter((check.model, check.column) for check in checks)

    def build_profile_sql(model: str, position: int, name: str, data_type: str) -> str:
        numeric_sql = (
            f"double({name})" if data_type in ("double", "bigint") else "double(NULL)"
        )
        # Adding zero normalizes -0.0 to 0.0. The prefix ensures empty strings are counted.
        value_sql = f"concat('=', {f'{name} + 0' if data_type == 'double' else name})"
        estimate_sql = (
            f"hll_sketch_estimate(hll_sketch_agg({value_sql}, {_SKETCH_BITS}))"
        )
        return f"""struct('{model}' AS model, '{name}' AS column_name,
            {position} AS column_position, '{data_type}' AS data_type,
            {check_counts[model, name]}L AS check_count,
            count(*) AS row_count, count(*) - count({name}) AS null_count,
            least({estimate_sql}, count({name})) AS distinct_count,
            min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value)"""

    def profile_model(model: str, df: DataFrame) -> DataFrame:
        structs = [
            build_profile_sql(model, n, *column)
            for n, column in enumerate(df.dtypes, 1)
        ]
        return df.selectExpr(f"inline(array({', '.join(structs)}))")

    return union_all(profile_model(*model) for model in models.items())
