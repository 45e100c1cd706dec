"""SparkSession factory with recommended settings. The library also works with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Posting lists are hex strings, which the default codec cannot compress.
    "spark.sql.parquet.compression.codec": "zstd",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A day of posts does not fit in the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "postloom") -> SparkSession:
    """Get or create the session, applying recommended settings not set by ``spark-submit``."""
    # Fair scheduling lets the collector's micro-batches run while analysis saturates the cluster.
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.scheduler.mode", "FAIR")
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
