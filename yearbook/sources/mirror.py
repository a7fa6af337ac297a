"""A Parquet cache of the raw layer that avoids reparsing each JSON snapshot on every run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.schemas import RAW_OBSERVATIONS
from yearbook.sources.folder import Folder
from yearbook.sources.layers import RawLayer
from yearbook.sources.versions import VersionLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawMirror:
    """An incrementally refreshed Parquet copy of the raw layer.

    The transform reads the full history on every run, so JSON parsing would dominate its runtime.
    The mirror tracks the fingerprint of each converted day. New or changed days are converted on
    the next read, and deleted days are excluded.
    """

    root: Folder
    raw: RawLayer

    def read(self) -> DataFrame:
        """Refresh the mirror and return the same rows as the raw layer."""
        versions = VersionLog(self.root)
        fingerprints = self.raw.landings()
        latest_version = versions.latest()
        manifest = versions.read(latest_version) if latest_version else {}
        stale_days = sorted(
            day
            for day, fingerprint in fingerprints.items()
            if fingerprint not in manifest
        )
        if stale_days:
            converted_paths = self._convert(
                stale_days, versions.new_folder_name(latest_version + 1)
            )
            manifest |= {
                fingerprints[day]: converted_paths.get(day) for day in stale_days
            }
            manifest = {
                fingerprint: manifest[fingerprint]
                for fingerprint in fingerprints.values()
            }
            versions.publish(latest_version + 1, manifest)
        log.info("parsed %d of %d raw snapshots", len(stale_days), len(fingerprints))
        paths = filter(
            None, (manifest[fingerprint] for fingerprint in fingerprints.values())
        )
        return RAW_OBSERVATIONS.read(
            self.root.spark, *((self.root / path).uri for path in paths)
        )

    def _convert(self, days: list[date], folder_name: str) -> dict[date, str]:
        """Write ``days`` to a new Parquet folder and return each non-empty day's relative path."""
        folder = self.root / folder_name
        df = self.raw.read().filter(F.col("ingest_date").isin(days))
        df.withColumn("day", F.col("ingest_date")).write.partitionBy("day").parquet(
            folder.uri
        )
        return {
            day: f"{folder_name}/day={day}"
            for day in days
            if (folder / f"day={day}").exists()
        }
