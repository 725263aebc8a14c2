"""Build the region dimension from a manually maintained seed file and regions API records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, struct

from carbontally.functions.records import parse_json_object
from carbontally.operators.concurrency import run_concurrently
from carbontally.sources.schemas import DIM_REGIONS
from carbontally.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_region_updates"

_ATTRIBUTES = ("provider", "geographic_zone", "timezone", "status")
_ATTRIBUTE_STRUCT = f"struct({', '.join(_ATTRIBUTES)})"


def load_region_seed(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the dimension table with the seed file's four string columns and return it."""
    return warehouse.publish(
        DIM_REGIONS.name, DIM_REGIONS.read_csv(warehouse.spark, path)
    )


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse each JSON payload and add a rejection ``reason``, which is null for valid records."""
    record = parse_json_object("payload", ("region_id", *_ATTRIBUTES))
    return updates.withColumn("record", record).selectExpr(
        "update_id",
        "fetched_at",
        "payload",
        "record.*",
        """CASE WHEN record IS NULL THEN 'not_a_json_object'
                WHEN record.region_id IS NULL THEN 'no_region_id'
                WHEN (record.status IN ('active', 'retired')) IS NOT TRUE THEN 'bad_status'
           END AS reason""",
    )


def apply_updates(dimension: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Upsert the latest record for each updated region, leaving other rows unchanged.

    Each row keeps its ``updated_at`` and ``update_id`` for comparison with later updates, so the
    result does not depend on how updates are ordered or batched.
    """
    if "update_id" not in dimension.columns:
        dimension = dimension.selectExpr(
            "*",
            "'active' AS status",
            "timestamp(NULL) AS updated_at",
            "bigint(NULL) AS update_id",
        )
    incoming = valid_updates.withColumnRenamed("fetched_at", "updated_at").select(
        dimension.columns
    )
    latest_records = (
        dimension.filter("update_id IS NOT NULL")
        .unionByName(incoming)
        .groupBy("region_id")
        .agg(F.max(struct("updated_at", "update_id", *_ATTRIBUTES)).alias("record"))
        .select("region_id", "record.*")
    )
    return dimension.join(latest_records, "region_id", "anti").unionByName(
        latest_records
    )


def refresh_dimension(
    warehouse: Warehouse, seed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert API records into the dimension table, initializing it from ``seed`` if missing."""
    table = warehouse.table(DIM_REGIONS.name)
    quarantine = warehouse.table(QUARANTINE_TABLE)
    parsed = parse_updates(updates)
    current = table.read() if table.exists() else seed
    refreshed = apply_updates(current, parsed.filter("reason IS NULL"))
    rejected = parsed.filter("reason IS NOT NULL").select(*updates.columns, "reason")
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(refreshed),
        lambda: quarantine.upsert(rejected, ["update_id"]),
    )
    return table.read().drop("update_id")


def region_history(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 region history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Polls with no changes do not create a version. The current version has a null ``valid_to``.
    """
    snapshots = (
        parse_updates(updates)
        .filter("reason IS NULL")
        .groupBy("region_id", expr("fetched_at AS valid_from"))
        .agg(expr(f"max_by({_ATTRIBUTE_STRUCT}, update_id) AS state"))
    )
    region_window = Window.partitionBy("region_id").orderBy("valid_from")
    return (
        snapshots.withColumn("previous", lag("state").over(region_window))
        .filter("state IS DISTINCT FROM previous")
        .withColumn("valid_to", lead("valid_from").over(region_window))
        .select("region_id", "state.*", "valid_from", "valid_to")
    )
