"""Test that all iterations of an alternating fit share one broadcast size limit."""

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from carbontally.analysis.migration import estimate_region_effects
from carbontally.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_ledger, usage_row
from tests.comparison import assert_same_rows


def test_skips_broadcast_when_total_size_across_iterations_exceeds_limit(
    spark, configure
):
    usage = [
        usage_row("p", f"sku{n}", (n + 1.0) * factor, host=f"{region}.paas.example")
        for n in range(100)
        for region, factor in (("eu", 1), ("us", 4))
    ]
    # The 100 SKU effects take about 10,000 bytes, so they fit within the limit only once.
    configure({BROADCAST_LIMIT_SETTING: 15_000})
    with patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        effects = estimate_region_effects(
            make_ledger(spark, [], usage).clean_usage, sweeps=3
        )
    assert not any(
        "sku_effect" in call.args[0].columns for call in broadcast_spy.call_args_list
    )
    assert_same_rows(effects, [("AWS", "eu", 100, 0.5), ("AWS", "us", 100, 2.0)])
