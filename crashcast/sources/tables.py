"""Read input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession

from crashcast.schema import TABLES, to_ddl
from crashcast.sources import files
from crashcast.sources.store import find_latest_version

BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{tables}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a stored table, or plain Parquet files if the path is not versioned."""
    return spark.read.parquet(find_latest_version(spark, path) or path)


def stream_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    path = f"{tables}/{name}.parquet"
    if not files.is_dir(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{tables}/{{{name}}}.parquet"
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(path)
