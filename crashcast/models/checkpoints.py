"""Training checkpoints that are resumed only when the settings and data match."""

import logging
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from crashcast.models.blocks import Arrays, decode, encode
from crashcast.sources import files
from crashcast.sources.store import find_latest_version, new_version

log = logging.getLogger(__name__)

# Well above the rounding error from a different summation order, and well below the effect of one changed label.
_CHECKSUM_TOLERANCE = {"rtol": 1e-12, "atol": 1e-6}


@dataclass(frozen=True)
class Checkpoints:
    """Checkpoint store at ``path``, validated against the estimator's ``settings`` and the data's ``checksums``."""

    spark: SparkSession
    path: str
    settings: str
    checksums: list[float]

    def save(self, arrays: Arrays, **extra_metadata: Any) -> None:
        """Save arrays and JSON-serializable metadata as the latest checkpoint."""
        metadata = {
            "settings": self.settings,
            "checksums": self.checksums,
            **extra_metadata,
        }
        with new_version(self.spark, self.path) as version_dir:
            files.write_json(self.spark, f"{version_dir}/progress.json", metadata)
            files.write_bytes(self.spark, f"{version_dir}/state.arrays", encode(arrays))

    def load(self) -> tuple[Arrays, dict[str, Any]] | None:
        """Return the latest checkpoint's arrays and metadata, or None if it is missing or its settings or data differ."""
        version_dir = find_latest_version(self.spark, self.path)
        if version_dir is None:
            return None
        metadata = files.read_json(self.spark, f"{version_dir}/progress.json")
        checksums = metadata.get("checksums", [])
        is_compatible = metadata["settings"] == self.settings and len(checksums) == len(
            self.checksums
        )
        if not (
            is_compatible
            and np.allclose(checksums, self.checksums, **_CHECKSUM_TOLERANCE)
        ):
            log.info(
                "The checkpoint %s was made with other settings or data; starting afresh",
                version_dir,
            )
            return None
        log.info("Resuming from %s", version_dir)
        return (
            decode(files.read_bytes(self.spark, f"{version_dir}/state.arrays")),
            metadata,
        )
