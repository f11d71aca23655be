"""Append-only Parquet logs."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import epoch_hour
from signalbox.sources.folders import HadoopFolder, create_empty_df


class BatchLog:
    """A log of named batches. Appends are idempotent by batch name.

    Each batch is written to a hidden temporary directory and then renamed, so batch and streaming
    readers never see a partial write. Empty batches are discarded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)

    def batches(self) -> list[str]:
        return self._folder.names()

    def append(self, batch_name: str, df: DataFrame) -> None:
        if self._folder.has(batch_name):
            return
        temp_name = f"_draft-{uuid.uuid4().hex}"
        # Batches are mostly JSON text, which Zstandard compresses much better than Snappy.
        df.write.parquet(f"{self._folder.path}/{temp_name}", compression="zstd")
        if (
            self._spark.read.schema(df.schema)
            .parquet(f"{self._folder.path}/{temp_name}/part-*")
            .isEmpty()
        ):
            self._folder.remove(temp_name)
        else:
            self._folder.rename(temp_name, batch_name)

    def read(self, schema: str, batch_name: str = "") -> DataFrame:
        """Read all batches, or only ``batch_name`` if given."""
        if not self._folder.has(batch_name):
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{self._folder.path}/{batch_name}")


class HourlyLog:
    """A log partitioned by the epoch hour of ``timestamp``, so reads scan only the requested hours.

    Appends are not idempotent: a replay writes duplicate rows, so readers must deduplicate.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = schema

    def append(self, df: DataFrame) -> None:
        with_hour_df = df.withColumn("hour", epoch_hour(F.col("timestamp")))
        with_hour_df.hint("rebalance", "hour").write.mode("append").partitionBy(
            "hour"
        ).parquet(self._folder.path)

    def read(self, hours: Iterable[int]) -> DataFrame:
        partition_dirs = [
            name
            for name in (f"hour={hour}" for hour in hours)
            if self._folder.has(name)
        ]
        if not partition_dirs:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder.path}/{name}" for name in partition_dirs)
        )
