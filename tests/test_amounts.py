"""Test fixed-point milligram arithmetic against exact fractions."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException

from carbontally.functions.amounts import mean_mg, rounded_pct, to_kg, to_mg
from tests.builders import make_df


def round_half_away_from_zero(value: Fraction, decimals: int) -> Fraction:
    scaled_magnitude = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return Fraction(scaled_magnitude if value > 0 else -scaled_magnitude, 10**decimals)


def test_to_mg_rounds_half_away_from_zero(spark):
    cases = {
        0.0000004: 0,
        0.0000005: 1,
        -0.0000005: -1,
        0.0000025: 3,
        2**-7: 7813,
        None: None,
    }
    result_df = make_df(spark, "kg double", [(kg,) for kg in cases]).select(
        "kg", to_mg("kg")
    )
    assert dict(result_df.collect()) == cases


def test_to_mg_rounds_half_away_from_zero_despite_floating_point_error(spark):
    assert spark.range(1).select(to_mg("50D * (0.000015D / 100)")).first()[0] == 8


def test_to_mg_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        make_df(spark, "kg double", [(1e13,)]).select(to_mg("kg")).collect()


def test_rounded_quotients_are_exact(spark):
    rng = random.Random(1)
    cases = [
        (mg, n) for mg in (50, -50, 149, 150, -299, 1_005_000) for n in (1, 3, 6, -128)
    ]
    cases += [
        (rng.randrange(-(10**15), 10**15), rng.randrange(10**9, 10**16))
        for _ in range(100)
    ]
    result_df = make_df(spark, "mg bigint, n bigint", cases).select(
        "mg", "n", to_kg("mg", 2), mean_mg("mg", "n"), rounded_pct("mg", "n")
    )
    for mg, n, kg, mean, pct in result_df.collect():
        assert kg == float(round_half_away_from_zero(Fraction(mg, 10**6), 2))
        assert mean == round_half_away_from_zero(Fraction(mg, n * 10**6), 4) * 10**6
        assert pct == pytest.approx(
            float(round_half_away_from_zero(Fraction(100 * mg, n), 4)), rel=1e-15
        )
