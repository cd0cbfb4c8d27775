"""Bucketed Parquet folders, for shuffle-free joins and aggregations on the bucket key.

Spark reads bucketing metadata only from its catalog, so each folder is registered as an external table while it is
being written or opened. Dropping an external table keeps its files, and no metastore is required.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.runtime.files import Location
from stayledger.runtime.parquet import TABLE_OPTIONS
from stayledger.runtime.sizes import is_local, get_shuffle_partitions

SCRATCH_DATABASE_SETTING = "spark.stayledger.scratchDatabase"
BUCKET_ROWS_SETTING = "spark.stayledger.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000

_LOCAL_BUCKETS = 16


def get_default_num_buckets(spark: SparkSession) -> int:
    """Return one bucket per shuffle partition, capped in local mode to avoid small files."""
    return (
        min(get_shuffle_partitions(spark), _LOCAL_BUCKETS)
        if is_local(spark)
        else get_shuffle_partitions(spark)
    )


def compute_num_buckets(spark: SparkSession, row_count: int) -> int:
    """Return enough buckets for each task to sort its share of the rows in memory, and at least the default."""
    required_buckets = math.ceil(
        row_count / int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(get_default_num_buckets(spark), min(required_buckets, max_buckets))


class BucketSpec(NamedTuple):
    """Specification for hash-partitioning rows into ``number`` buckets by ``columns``."""

    number: int
    columns: Sequence[str]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.number, *self.columns)

    def write(
        self, df: DataFrame, folder: str, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` to a new bucketed folder, with each file sorted by ``sort_columns``, and read it back."""
        writer = (
            df.write.options(**TABLE_OPTIONS)
            .bucketBy(self.number, *self.columns)
            .sortBy(*sort_columns)
        )
        with _scratch_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=Location(df.sparkSession, folder).absolute,
            )
            return df.sparkSession.table(table_name)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder created by :meth:`write`."""
        with _scratch_table(spark) as table_name:
            self.declare(spark, table_name, folder, schema)
            return spark.table(table_name)

    def declare(
        self, spark: SparkSession, table_name: str, folder: str, schema: StructType
    ) -> None:
        """Register a bucketed folder as the external table ``table_name``, if that table does not exist."""
        location = (
            Location(spark, folder).absolute.replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.number} BUCKETS LOCATION '{location}'"
        )


@contextmanager
def _scratch_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.{spark.conf.get(SCRATCH_DATABASE_SETTING, 'default')}.stayledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
