"""Snapshot archives stored as one pretty-printed JSON file per feed and day."""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators import snapshots
from yearbook.operators.snapshots import SNAPSHOT_NAME
from yearbook.runtime import (
    default_settings,
    materialize,
    observe_metrics,
    register_module_by_value,
)
from yearbook.sources.folder import Folder

log = logging.getLogger(__name__)
register_module_by_value(__name__)

_URI_SAFE = "/:@=+,;$&!*'()"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class ArchiveScan:
    """The files and records of an archive, as returned by ``snapshots.parse_files``."""

    parsed: DataFrame
    record_count: int

    @property
    def files(self) -> DataFrame:
        return self.parsed.filter(F.isnull("record")).drop("record")

    @property
    def records(self) -> DataFrame:
        return snapshots.extract_records(self.parsed)

    @property
    def unreadable_files(self) -> DataFrame:
        return self.files.filter(F.col("status") == "unreadable").select(
            "path", "ingest_date"
        )

    @property
    def problems(self) -> DataFrame:
        """Files whose ``problem`` is ``unreadable`` or ``undated`` (no valid date in the path)."""
        status = F.col("status")
        is_undated = (status != "ignored") & F.isnull("ingest_date")
        problem = (
            F.when(status == "unreadable", status)
            .when(is_undated, "undated")
            .alias("problem")
        )
        return self.files.select("path", "ingest_date", problem).dropna(
            subset="problem"
        )


@dataclass(frozen=True)
class Archive:
    """Reads ``year=/month=/day=/data.json`` files at any depth under ``root``.

    Each file is read by a single task. A file over Spark's 2 GiB limit fails the job.
    """

    root: Folder

    def scan(self, report_folder: Folder | None = None) -> ArchiveScan:
        """Parse each file once and append any ``problems``, timestamped, to ``report_folder``."""
        files_df = self._whole_files().select(
            F.col("_metadata.file_path").alias("uri"), "value"
        )
        files_df = files_df.union(self._blank_files()).select(
            self._path(F.col("uri")), "value"
        )
        status = F.when(F.isnull("record"), F.col("status"))
        parsed_df, metrics = observe_metrics(
            snapshots.parse_files(files_df.toDF("path", "content")),
            records=F.count("record"),
            unreadable=F.count_if(status == "unreadable"),
            undated=F.count_if(status.isin("ok", "empty") & F.isnull("ingest_date")),
        )
        scan = ArchiveScan(materialize(parsed_df, "archive"), metrics.get["records"])
        log.info("read %d archived records", scan.record_count)
        problem_counts = metrics.get["unreadable"], metrics.get["undated"]
        if any(problem_counts):
            log.warning(
                "%d snapshot files are unreadable and %d are undated", *problem_counts
            )
        if any(problem_counts) and report_folder:
            report_problems(scan.problems, report_folder)
            log.warning("they are listed in %s", report_folder)
        return scan

    def _blank_files(self) -> DataFrame:
        """List zero-byte files (failed uploads) on the executors, as Spark's reader skips them."""
        spark = self.root.spark
        uri = _to_arrow_uri(self.root)
        try:
            FileSystem.from_uri(uri)
        except (OSError, pa.ArrowException) as exc:
            log.warning("files of no bytes cannot be listed in %s: %s", self.root, exc)
            return spark.createDataFrame([], "uri string, content string")
        folders_df = spark.range(0, 1, 1, 1).mapInArrow(
            partial(_list_subfolders, uri), "folder string"
        )
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )
        names_df = repartitioned_df.mapInArrow(
            partial(_find_empty_snapshots, uri), "name string"
        )
        prefix = quote(self.root.qualified(), _URI_SAFE)
        return names_df.select(F.concat_ws("/", F.lit(prefix), "name"), F.lit(""))

    def _whole_files(self) -> DataFrame:
        """Read each snapshot file as one row. Listing is batched to avoid one task per folder."""
        spark = self.root.spark
        with default_settings(
            spark,
            {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
        ):
            return spark.read.text(
                self.root.uri,
                wholetext=True,
                recursiveFileLookup=True,
                pathGlobFilter=SNAPSHOT_NAME,
            )

    def _path(self, uri: Column) -> Column:
        """Normalize a URI for reporting. Spark emits both ``scheme:///`` and ``scheme:/``."""
        return F.regexp_replace(uri, r"\A(\w+):///", "$1:/")


@dataclass(frozen=True)
class RestoredArchive(Archive):
    """An archive unpacked from a table of files. Files are reported by their original paths."""

    @classmethod
    def unpack(cls, files_df: DataFrame, root: Folder) -> RestoredArchive:
        """Write each row's ``content`` to its relative ``path`` under ``root`` on the executors.

        Task retries are idempotent: they write the same bytes to the same paths.
        """
        write_files = partial(_write_files, _to_arrow_uri(root))
        counts_df = files_df.select("path", "content").mapInArrow(write_files, "n long")
        log.info(
            "unpacked %d files into %s", counts_df.agg(F.sum("n")).first()[0] or 0, root
        )
        return cls(root)

    def _path(self, uri: Column) -> Column:
        decoded_uri = F.url_decode(
            F.replace(super()._path(uri), F.lit("+"), F.lit("%2B"))
        )
        relative_path = F.substr(decoded_uri, F.lit(len(self.root.qualified()) + 2))
        return F.url_decode(F.translate(relative_path, "~", "%"))


def report_problems(problems_df: DataFrame, report_folder: Folder) -> int:
    """Append timestamped ``path``, ``ingest_date`` and ``problem`` rows and return their count."""
    report_df, metrics = observe_metrics(
        problems_df.withColumn("found_at", F.current_timestamp()), n=F.count("*")
    )
    report_df.write.mode("append").parquet(report_folder.uri)
    return metrics.get["n"]


# Characters to escape in stored names: prefixes that hide a file or allow path traversal, slashes
# that create an empty path segment, and any character that is special in URIs or glob patterns.
_UNSAFE_PATH_PATTERN = re.compile(r"(?:\A|(?<=/))[._/]|/\Z|[^\w./=-]", re.ASCII)


def encode_file_name(path: str) -> str:
    """Reversibly encode ``path`` as a safe relative file name. Safe paths are unchanged."""
    return _UNSAFE_PATH_PATTERN.sub(
        lambda match: "".join(f"~{byte:02X}" for byte in match[0].encode()), path
    )


def _to_arrow_uri(folder: Folder) -> str:
    return quote(re.sub(r"\As3[an]:", "s3:", folder.qualified()), safe="/:@")


def _list_subfolders(
    root_uri: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the folders at the first depth that has several, so tasks can list them in parallel."""
    fs, root = FileSystem.from_uri(root_uri)
    folders = [root]
    while len(folders) == 1 and not posixpath.basename(folders[0]).startswith("day="):
        entries = fs.get_file_info(FileSelector(folders[0]))
        folders = [entry.path for entry in entries if entry.type == FileType.Directory]
    yield pa.record_batch({"folder": pa.array(folders, pa.string())})


def _find_empty_snapshots(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the paths of zero-byte snapshots under each folder, relative to the root."""
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        empty_files = [
            quote(posixpath.relpath(entry.path, root), _URI_SAFE)
            for folder in batch["folder"].to_pylist()
            for entry in fs.get_file_info(FileSelector(folder, recursive=True))
            if entry.size == 0 and entry.base_name == SNAPSHOT_NAME
        ]
        yield pa.record_batch({"name": pa.array(empty_files, pa.string())})


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            target_path = f"{root}/{encode_file_name(path)}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(target_path, compression=None) as file:
                file.write(content.as_buffer())
        yield pa.record_batch({"n": [batch.num_rows]})
