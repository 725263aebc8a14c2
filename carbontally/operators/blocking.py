"""Blocking helpers for similarity joins, which only compare rows within a bounded ``block``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carbontally.operators.checkpoints import checkpoint

# Blocks with more rows than this on both sides are split further before comparison, which caps
# comparisons at this multiple of the row count. No rows are dropped. A block that is large on
# only one side is distributed across tasks by ``joins.pairing_join``.
MAX_BLOCK_SIZE = 400


def find_oversized_blocks(
    left: DataFrame, right: DataFrame, limit: int
) -> DataFrame | None:
    """Return blocks with more than ``limit`` rows on both sides, or ``None`` if there are none."""
    combined = left.selectExpr("block", "true AS is_left").union(
        right.selectExpr("block", "false")
    )
    min_side_count = expr("least(count_if(is_left), count_if(NOT is_left)) AS rows")
    oversized = checkpoint(
        combined.groupBy("block").agg(min_side_count).filter(f"rows > {limit}")
    )
    return None if oversized.isEmpty() else oversized.select("block")
