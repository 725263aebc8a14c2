"""Streaming ingestion jobs: file loading, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carbontally.functions.periods import is_late_arriving, utc_day
from carbontally.models.staging import filter_valid_bills
from carbontally.operators.checkpoints import checkpoint
from carbontally.operators.concurrency import run_concurrently
from carbontally.operators.grouping import aggregate_by
from carbontally.operators.joins import lookup_join
from carbontally.sources.exports import USAGE_EXPORT, parse_lines
from carbontally.sources.schemas import USAGE_DEDUP_KEY
from carbontally.sources.sinks import KeyedSink, Sink, unseen
from carbontally.sources.warehouse import Warehouse
from carbontally.streaming.base import StreamJob


class UsageExportLoader(StreamJob):
    """Loads a stream of ``export_files``, keeping only the latest delivery of each file name."""

    name = "usage_exports"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        merge_aggs = {"latest": "max", "deliveries": "sum"}
        self.files = KeyedSink(
            warehouse, "streamed_usage_files", ["file_name"], merge_aggs
        )
        self.usage = Sink(warehouse, "streamed_usage")
        self.quarantine = Sink(warehouse, "streamed_usage_rejected_lines")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        usage_files = batch.filter(USAGE_EXPORT.matches())
        deliveries = checkpoint(
            usage_files.groupBy("file_name").agg(
                expr("max(struct(delivered_at, file_id)) AS latest"),
                expr("count(*) AS deliveries"),
            )
        )
        self.files.add(batch_id, deliveries)
        # Read the latest deliveries from the updated table so a replayed batch gets the same ones.
        file_state = self.files.read(among=deliveries.select("file_name"))
        latest = checkpoint(
            file_state.join(
                deliveries.toDF("file_name", "latest", "in_batch"),
                ["file_name", "latest"],
            )
        )
        files_to_load = lookup_join(
            usage_files, latest.select("latest.file_id"), ["file_id"], "semi"
        )
        lines = checkpoint(parse_lines(files_to_load))
        # Only file names delivered in an earlier batch can have rows to replace.
        redelivered = latest.filter("deliveries > in_batch").select("file_name")
        run_concurrently(
            batch.sparkSession,
            lambda: self.usage.upsert(
                batch_id, USAGE_EXPORT.accepted_rows(lines), redelivered
            ),
            lambda: self.quarantine.upsert(
                batch_id, USAGE_EXPORT.rejected_lines(lines), redelivered
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per file name with its latest delivery, row count and total share."""
        usage_stats = (
            self.usage.read()
            .groupBy("file_name")
            .agg(
                expr("count(*) AS stored_rows"), expr("sum(emissions_pct) AS share_pct")
            )
        )
        files = self.files.read().select("file_name", "latest.file_id", "deliveries")
        return files.join(usage_stats, "file_name", "left").fillna(0)


class UsageDeduplicator(StreamJob):
    """Deduplicates a usage stream, regardless of how late the duplicates arrive.

    Each batch is checked against the output table, scanning only the batch's billing month
    partitions. A state store would have to retain a second copy of every row indefinitely.
    """

    name = "drop_resent_usage"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.usage = Sink(warehouse, "distinct_usage", partition_by="billing_month")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        deduped = aggregate_by(
            batch, USAGE_DEDUP_KEY, expr("min(loaded_at) AS loaded_at")
        )
        if self.usage.table.exists():
            deduped = checkpoint(deduped)
            deduped = unseen(
                deduped, self.usage.table.read_around(deduped), USAGE_DEDUP_KEY
            )
        self.usage.append(batch_id, deduped)

    def result(self) -> DataFrame:
        return self.usage.read()


class LoadQualityMonitor(StreamJob):
    """Counts data quality issues in a usage stream by UTC load date."""

    name = "load_quality"

    # Maps each metric name to the SQL predicate for the rows it counts.
    COUNTS = {
        "usage_rows": "true",
        "incomplete_rows": "NOT is_complete",
        "null_key_rows": "is_complete AND (sku_description IS NULL OR region_host IS NULL)",
        "unknown_sku_rows": "is_complete AND sku_description IS NOT NULL AND is_billed IS NULL",
        "late_rows": "is_late",
    }

    def __init__(self, warehouse: Warehouse, raw_bills: DataFrame):
        super().__init__(warehouse)
        billed_skus = filter_valid_bills(raw_bills).selectExpr(
            "sku_description", "true AS is_billed"
        )
        self.billed = checkpoint(billed_skus.distinct())
        self.days = Sink(warehouse, "daily_load_quality")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        flagged = lookup_join(
            batch, self.billed, ["sku_description"], "left"
        ).withColumns(
            {
                "load_day": utc_day("loaded_at"),
                "is_complete": expr(
                    "product IS NOT NULL AND emissions_pct IS NOT NULL"
                ),
                "is_late": is_late_arriving(),
            }
        )
        counts = [
            expr(f"count_if({rule}) AS {name}") for name, rule in self.COUNTS.items()
        ]
        daily = flagged.groupBy("load_day").agg(*counts)
        if self.days.table.exists():
            sums = [F.sum(name).alias(name) for name in self.COUNTS]
            daily = daily.unionByName(self.days.read()).groupBy("load_day").agg(*sums)
        self.days.replace(batch_id, daily)

    def result(self) -> DataFrame:
        return self.days.read().selectExpr(
            "*",
            """CASE WHEN null_key_rows > 0 THEN 'error'
                    WHEN unknown_sku_rows > 0 THEN 'warn' ELSE 'pass' END AS status""",
        )
