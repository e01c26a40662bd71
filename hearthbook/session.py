"""SparkSession setup and the default Spark configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on accounts and merchants rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would mask data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # JSON compresses well, so even small files are expensive to process; a low open cost splits them across all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming and training rerun the same plans; the default codegen cache size of 100 classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with `DEFAULT_SPARK_CONF`. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hearthbook").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
