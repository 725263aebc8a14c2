"""Test that a large usage batch is deduplicated across many small tasks."""

from unittest.mock import patch

from pyspark.sql.functions import spark_partition_id

from carbontally.streaming.intake import UsageDeduplicator
from tests.builders import make_df, usage_row


def test_large_batch_is_deduplicated_with_bounded_partition_size(
    spark, configure, warehouse
):
    configure({"spark.carbontally.groupingTaskBytes": 100_000})
    usage = [usage_row(f"p{n}", "vm", 1.0) for n in range(20_000)] + [
        usage_row(None, "vm", None)
    ] * 5000
    job = UsageDeduplicator(warehouse)
    with patch.object(job.usage, "append", wraps=job.usage.append) as append_spy:
        job.store(make_df(spark, "raw_project_usage", usage), 0)
    partition_counts = (
        append_spy.call_args.args[1].groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 1000
    assert job.result().count() == 20_001
