"""Exact fixed-point arithmetic for emissions.

Allocations are rounded to six decimal places in kilograms and stored as integer milligrams (columns
ending in ``_mg``). Sums are therefore exact and independent of partitioning, and ties are
preserved. The maximum supported total is 9.2 billion tonnes.

Arguments are SQL expressions, so both column names and aggregates such as ``"sum(co2_mg)"`` are
accepted. All rounding is half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MG_DECIMALS = 6


def to_mg(kg: str) -> Column:
    """Convert kilograms to integer milligrams."""
    return expr(to_mg_sql(kg))


def to_mg_sql(kg: str) -> str:
    """Return :func:`to_mg` as a SQL string, for use within a larger expression.

    Floating-point error can put a product that should end in exactly .5 a few ULPs too low. The
    scale factor is slightly above 1e6 to compensate.
    """
    return f"CAST(({kg}) * 1.000000000000001e6 + signum({kg}) / 2 AS BIGINT)"


def round_mg(mg: str, decimals: int) -> Column:
    """Round milligrams to a precision of ``decimals`` decimal places in kilograms."""
    return expr(_round_sql(mg, decimals))


def to_kg(mg: str, decimals: int | None = None) -> Column:
    """Convert milligrams to kilograms, rounding first if ``decimals`` is given."""
    return expr(f"({mg if decimals is None else _round_sql(mg, decimals)}) / 1e6")


def mean_mg(mg: str, count: str, decimals: int = 4) -> Column:
    """Return the mean in mg, rounded to ``decimals`` places in kg, or null if ``count`` is zero.

    Truncating to integer milligrams cannot cross a coarser rounding boundary, so the result is the
    same as rounding the exact quotient.
    """
    return round_mg(f"({mg}) div nullif({count}, 0)", decimals)


def pct(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return expr(f"1e2 * ({part}) / nullif({total}, 0)")


def rounded_pct(part_mg: str, total_mg: str, decimals: int = 4) -> Column:
    """Compute :func:`pct` for integer inputs, rounding the exact quotient."""
    scaled_pct = (
        f"CAST({part_mg} AS DECIMAL(19, 0)) * 100000000 div nullif({total_mg}, 0)"
    )
    return expr(f"{_round_sql(scaled_pct, decimals)} / 1e6")


def ratio_to_positive(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return expr(
        f"({numerator}) / (CASE WHEN ({denominator}) > 0 THEN {denominator} END)"
    )


def median_of(values: str) -> Column:
    """Return the median of a small array (the mean of its middle values), or null if empty."""
    low, high = (
        f"get(sort_array({values}), (size({values}) - {k}) div 2)" for k in (1, 0)
    )
    return expr(f"({low} + {high}) / 2")


def _round_sql(scaled_value: str, decimals: int) -> str:
    return f"round({scaled_value}, {decimals - MG_DECIMALS})"
