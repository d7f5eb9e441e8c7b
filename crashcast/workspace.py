"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="crashcast-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        log.warning(
            "%s is not set; results without an output folder last only until Python exits",
            _CHECKPOINT_DIR_KEY,
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared directory."""
    if output:
        return output
    output_dir = f"{get_shared_dir(spark)}/crashcast/{job_name}-{uuid.uuid4().hex}"
    log.info("Writing the output of %s to %s", job_name, output_dir)
    return output_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame to the default parallelism if it has too few partitions.

    Use before expensive per-row work. An input that already has enough partitions is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples as a local relation, which can be read without running tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
