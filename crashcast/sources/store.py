"""Versioned storage for job outputs.

Data is never overwritten or deleted. Each write creates a new version directory under the output path and is
committed once its ``_SUCCESS`` marker exists. An interrupted write therefore leaves the previous version
readable, and a job can read a table while writing its next version.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashcast.operators.deduplication import upsert
from crashcast.sources import files

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(
    r"v(?P<number>\d{8})(?P<batch>-batch-\d+|-by-(?P<key>\w+))?$"
)


def _list_versions(spark: SparkSession, path: str) -> list[re.Match]:
    return [
        match
        for name in files.list_dir(spark, path)
        if (match := _VERSION_PATTERN.match(name))
    ]


def _iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    version_dirs = (
        f"{path}/{version.string}" for version in reversed(_list_versions(spark, path))
    )
    return (
        version_dir
        for version_dir in version_dirs
        if files.exists(spark, f"{version_dir}/{_SUCCESS_MARKER}")
    )


def _next_version_path(spark: SparkSession, path: str) -> str:
    latest_version = max(
        (int(version["number"]) for version in _list_versions(spark, path)), default=0
    )
    return f"{path}/v{latest_version + 1:08d}"


def _is_batch(version_dir: str) -> bool:
    return _VERSION_PATTERN.search(version_dir)["batch"] is not None


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version directory under the path, or None if there is none."""
    return next(_iter_complete_versions(spark, path), None)


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of a new version directory and commit it if the block exits without an error."""
    version_dir = _next_version_path(spark, path)
    yield version_dir
    files.write_bytes(spark, f"{version_dir}/{_SUCCESS_MARKER}", b"")


def save_report(spark: SparkSession, path: str, report: Any) -> None:
    """Log a small JSON-serializable report and save it as a new version."""
    log.info("%s: %s", path.rpartition("/")[2], report)
    with new_version(spark, path) as version_dir:
        files.write_json(spark, f"{version_dir}/report.json", report)


def load_report(spark: SparkSession, path: str) -> Any:
    """Load the latest report written by ``save_report``."""
    version_dir = find_latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"No report is stored at {path}")
    return files.read_json(spark, f"{version_dir}/report.json")


@dataclass(frozen=True)
class StoredTable:
    """A versioned table consisting of its latest snapshot and the batches appended or upserted since.

    With a ``merge`` function, appends are merge-on-read upserts: the function reduces rows from multiple
    writes to the current records. The cost of a write is then proportional to the batch size, and the table
    is only compacted once it has more than ``max_batches`` active versions.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_batches: int = 64

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return find_latest_version(self.spark, self.path) is not None

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If a schema is given, a missing table returns an empty DataFrame."""
        version_dirs = self._current_folders()
        if not version_dirs and schema is None:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        if not version_dirs:
            return self.spark.createDataFrame([], schema)
        if key := next(
            filter(
                None, (_VERSION_PATTERN.search(path)["key"] for path in version_dirs)
            ),
            None,
        ):
            snapshot_df = self.spark.read.load(
                version_dirs[-1], self.format, schema, **self.options
            )
            updates_df = self.spark.read.load(
                version_dirs[:-1], self.format, snapshot_df.schema, **self.options
            )
            return upsert(
                snapshot_df,
                updates_df.selectExpr("*", "_metadata.file_path AS _written"),
                key,
                ["_written"],
            )
        df = self.spark.read.load(version_dirs, self.format, schema, **self.options)
        return self.merge(df) if self.merge and len(version_dirs) > 1 else df

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with a new snapshot and return it, read back from storage."""
        version_dir = _next_version_path(self.spark, self.path)
        self._write(df, version_dir, partition_by)
        return self.spark.read.load(version_dir, self.format, df.schema, **self.options)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. A replay of the last batch after a restart is skipped or deduplicated by ``merge``."""
        suffix = f"-batch-{batch_id}"
        version_dir = _next_version_path(self.spark, self.path) + suffix
        if self.merge:
            self._write(self.merge(df), version_dir)
            if len(self._current_folders()) > self.max_batches:
                self.replace(self.read(df.schema))
        elif not (find_latest_version(self.spark, self.path) or "").endswith(suffix):
            self._write(df, version_dir)

    def put(self, df: DataFrame, key: str) -> DataFrame:
        """Upsert rows by ``key``, which must be unique and non-null, and return the updated table.

        Only the given rows are written. The directory name records the key column so any reader can merge them.
        """
        if not re.fullmatch(r"\w+", key):
            raise ValueError(f"The key {key!r} cannot be part of a folder's name")
        if not self.exists():
            return self.replace(df)
        self._write(df, f"{_next_version_path(self.spark, self.path)}-by-{key}")
        return (
            self.replace(self.read())
            if len(self._current_folders()) > self.max_batches
            else self.read()
        )

    def superseded(self) -> list[str]:
        """List the obsolete version directories that a retention policy can delete."""
        oldest_active_dir = min(self._current_folders(), default="")
        version_dirs = (
            f"{self.path}/{version.string}"
            for version in _list_versions(self.spark, self.path)
        )
        return [
            version_dir
            for version_dir in version_dirs
            if version_dir < oldest_active_dir
        ]

    def _current_folders(self) -> list[str]:
        version_dirs = []
        for version_dir in _iter_complete_versions(self.spark, self.path):
            version_dirs.append(version_dir)
            if not _is_batch(version_dir):
                break
        return version_dirs

    def _write(
        self, df: DataFrame, version_dir: str, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            version_dir,
            self.format,
            "errorifexists",
            list(partition_by) or None,
            **self.options,
        )


def save_table(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write a new snapshot of the table at the path and return it, read back from storage."""
    return StoredTable(df.sparkSession, path, format).replace(df)
