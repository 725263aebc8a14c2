"""SparkSession creation and default configuration."""

from pyspark.sql import SparkSession

# These do not affect results; they raise errors on overflow and make large runs more stable.
RECOMMENDED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Reduce Spark's per-plan and per-task overhead, which dominates in local mode.
LOCAL_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.buffer.pageSize": "4m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    conf = {"spark.driver.memory": memory, "spark.sql.shuffle.partitions": str(cores)}
    SparkSession.builder.master(f"local[{cores}]").config(
        map=LOCAL_SETTINGS | conf
    ).getOrCreate()
    return get_session()


def get_session(app_name: str = "carbontally") -> SparkSession:
    """Get or create the session and apply any recommended settings that are not already set."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
