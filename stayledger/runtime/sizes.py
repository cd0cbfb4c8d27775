"""Size checks for choosing a join strategy. They use optimizer statistics and do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate from ``df.explain("cost")``. Filters do not lower it and generators do not raise it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` is within the broadcast threshold, assuming no skew."""
    spark = df.sparkSession
    return estimate_size_bytes(df) <= get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
