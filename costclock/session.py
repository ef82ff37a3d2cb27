"""Session settings costclock is written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution coalesces small
# shuffle partitions, splits skewed joins and rebalances partitioned writes.
# Results do not depend on the session time zone (event times are zone-less,
# upload times are instants).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings costclock expects to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark
