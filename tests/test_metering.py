"""Tests for counting distinct projects per SKU over months that are both metered and billed."""

from datetime import date
from unittest.mock import patch

from carbontally.analysis.metering import compute_unit_intensity
from carbontally.operators.joins import lookup_join
from tests.builders import bill, make_df, quantity_row
from tests.comparison import assert_same_rows


def test_project_months_are_aggregated_before_join(spark):
    months = [date(2025, month, 1) for month in range(1, 13)] + [date(2010, 1, 1)]
    quantities = [
        quantity_row(p, "vm", 1.0, month=m) for p in ("a", "b", None) for m in months
    ] * 2
    # Unbilled dates relative to 2025-01-01: one month earlier, 64 months earlier, and one day later.
    unbilled_dates = [date(2024, 12, 1), date(2019, 9, 1), date(2025, 1, 2)]
    quantities += [
        quantity_row("c", "vm", 1.0, month=month) for month in unbilled_dates
    ]
    quantities += [quantity_row("d", "vm", 1.0, unit="day")]
    bills = [bill("vm", 3.0, month=month) for month in months]
    with patch(
        "carbontally.analysis.metering.lookup_join", wraps=lookup_join
    ) as join_spy:
        result = compute_unit_intensity(
            make_df(spark, "usage_quantities", quantities),
            make_df(spark, "raw_sku_bills", bills),
        )
    assert_same_rows(result, [("AWS", "vm", "hour", 13, 2, 78.0, 39.0, 0.5)])
    assert join_spy.call_args.args[0].count() == 10
