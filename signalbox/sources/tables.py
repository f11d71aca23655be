"""Read input tables from a folder containing one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.folders import HadoopFolder

# Approximate size limit per micro-batch, so a stream checkpoints as it works through a backlog.
BATCH_BYTES = 1 << 30


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(folder, table_name)
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``table_names``."""
    return [read_table(spark, folder, table_name) for table_name in table_names]


def build_file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int, nested: bool
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age or size and reads about ``batch_bytes`` per trigger."""
    # By default, Spark ignores a new file whose modification time is over a week older than the latest file's.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": batch_bytes,
        "recursiveFileLookup": nested,
    }
    return spark.readStream.schema(schema).options(**options)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    nested: bool = False,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which may be a single file."""
    return build_file_stream_reader(
        spark, schema, batch_bytes, nested or HadoopFolder(spark, path).is_file()
    ).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table with its declared schema."""
    return stream_files(
        spark,
        get_table_path(folder, table_name),
        TABLE_SCHEMAS[table_name],
        batch_bytes,
    )
