"""The star schema, stored as four Parquet tables that are updated in one atomic commit."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators import constraints
from yearbook.operators.merge import union_all
from yearbook.runtime import run_concurrently, observe_metrics
from yearbook.schemas import FACT, FACT_KEY, STAR_TABLES, Star, Table
from yearbook.sources.folder import Folder
from yearbook.sources.versions import VersionLog


@dataclass(frozen=True)
class StarVersion:
    """A published version of the star schema.

    ``folders`` holds each table's paths, relative to the warehouse unless the table was adopted.
    ``last_id`` is the highest fact ID ever assigned, which prevents reuse of deleted IDs; it is
    None until adopted facts are first modified. ``marks`` holds progress markers for jobs that must
    resume exactly where the published data ends.
    """

    number: int
    folders: Mapping[str, list[str]]
    last_id: int | None = 0
    marks: Mapping[str, str] = field(default_factory=dict)


class Warehouse:
    """Versioned storage for the star schema. Readers see only committed transactions."""

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark
        self.versions = VersionLog(root)

    def exists(self) -> bool:
        return self.versions.latest() > 0

    def create(self) -> None:
        """Create the four empty tables if the warehouse does not exist."""
        if not self.exists():
            transaction = StarTransaction(
                self, StarVersion(0, {table.name: [] for table in STAR_TABLES})
            )
            transaction.write(transaction.stored)
            self.versions.publish(1, asdict(transaction.next_version()))

    def adopt(self, paths: Mapping[Table, Sequence[str]]) -> None:
        """Register existing Parquet tables as version 1 without copying or modifying them."""
        folders = {
            table.name: [Folder(self.spark, path).qualified() for path in paths[table]]
            for table in STAR_TABLES
        }
        self.versions.publish(1, asdict(StarVersion(1, folders, last_id=None)))

    def last_id(self, version: StarVersion | None = None) -> int:
        """Return the highest fact ID assigned as of ``version`` (default: latest)."""
        version = version or self.version()
        if version.last_id is not None:
            return version.last_id
        facts = self.read_folders(FACT, version.folders[FACT.name])
        return max(facts.agg(F.max(FACT.key)).first()[0] or 0, 0)

    def version(self, version_number: int | None = None) -> StarVersion:
        """Return the version with the given number (default: latest)."""
        version_number = version_number or self.versions.latest()
        if not version_number:
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        return StarVersion(**self.versions.read(version_number))

    def read(self, version: StarVersion | None = None) -> Star:
        """Read all four tables as of ``version`` (default: latest)."""
        folders = (version or self.version()).folders
        return {
            table: self.read_folders(table, folders[table.name])
            for table in STAR_TABLES
        }

    def paths(self, version: StarVersion | None = None) -> dict[Table, list[str]]:
        """Return each table's folder URIs for a version, readable by any Parquet tool."""
        folders = (version or self.version()).folders
        return {
            table: list(map(self._uri, folders[table.name])) for table in STAR_TABLES
        }

    def begin(self) -> StarTransaction:
        """Begin a transaction from the latest version."""
        return StarTransaction(self, self.version())

    def fact_bytes(self) -> int:
        """Return the storage size of the latest fact table in bytes."""
        return sum(Folder(self.spark, path).size_bytes() for path in self.paths()[FACT])

    def begin_for(
        self, indicators: DataFrame, buckets: int | None = None
    ) -> StarTransaction:
        """Begin a transaction on the given indicators' facts. It must not delete dimension rows.

        Facts are hash-partitioned by indicator into ``buckets`` folders, and unaffected buckets are
        neither read nor rewritten. Facts stored in any other layout are fully rewritten once. The
        default bucket count is derived from the fact table size.
        """
        base = self.version()
        layout = (
            FactBuckets(buckets) if buckets else FactBuckets.for_size(self.fact_bytes())
        )
        untouched_folders = layout.untouched(base.folders[FACT.name], indicators)
        return StarTransaction(self, base, layout, untouched_folders)

    def restore(self, version_number: int) -> StarVersion:
        """Roll back by republishing an earlier version. No data is copied.

        IDs assigned since that version are not reused, because readers may have seen them.
        """
        latest_version = self.version()
        restored = replace(
            self.version(version_number),
            number=latest_version.number + 1,
            last_id=latest_version.last_id,
        )
        for path in chain(*self.paths(restored).values()):
            if not Folder(self.spark, path).exists():
                raise FileNotFoundError(
                    f"version {version_number} needs {path}, which is gone"
                )
        self.versions.publish(restored.number, asdict(restored))
        return restored

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders not needed by the retained versions or an open transaction."""
        return self.versions.unused(
            keep_versions, [self.root / t.name for t in STAR_TABLES]
        )

    def read_folders(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return table.read(self.spark, *map(self._uri, paths))

    def _uri(self, path: str) -> str:
        return path if ":" in path else (self.root / path).uri


@dataclass(frozen=True)
class FactBuckets:
    """Hash partitioning of facts by indicator. Folder names encode the bucket ``count``."""

    count: int

    @classmethod
    def for_size(
        cls, stored_bytes: int, bucket_bytes: int = 64 * 1024**2
    ) -> FactBuckets:
        """Choose a bucket count by size, in powers of four since resizing rewrites all facts."""
        counts = [4**power for power in range(2, 8)]
        return cls(
            next((n for n in counts if stored_bytes <= n * bucket_bytes), counts[-1])
        )

    @property
    def column(self) -> str:
        return f"bucket_of_{self.count}"

    def number(self) -> Column:
        return F.pmod(F.xxhash64("indicator_key"), F.lit(self.count))

    def untouched(self, folders: Sequence[str], indicators: DataFrame) -> list[str]:
        """Return the folders that cannot contain facts for any of the given indicators."""
        affected_buckets = indicators.agg(F.collect_set(self.number())).first()[0]
        untouched_partitions = {
            f"{self.column}={bucket}"
            for bucket in set(range(self.count)) - set(affected_buckets)
        }
        return [
            path for path in folders if path.rpartition("/")[2] in untouched_partitions
        ]


class StarTransaction:
    """A write-audit-publish transaction: new folders become visible only if all constraints pass.

    A failed or abandoned transaction needs no rollback, because no version references its folders.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        base: StarVersion,
        buckets: FactBuckets | None = None,
        untouched_facts: Sequence[str] = (),
    ):
        self.warehouse = warehouse
        self.base = base
        self.row_counts: dict[Table, int] = {}
        self._buckets = buckets
        self._untouched_facts = list(untouched_facts)
        self._next_last_id = base.last_id
        affected_folders = sorted(set(base.folders[FACT.name]) - set(untouched_facts))
        self._before = {**base.folders, FACT.name: affected_folders}
        self._after = dict(self._before)

    @cached_property
    def stored(self) -> Star:
        """The rows this transaction may overwrite, as of its base version."""
        return self._read(self._before)

    @cached_property
    def last_id(self) -> int:
        """The highest fact ID assigned before this transaction."""
        return self.warehouse.last_id(self.base)

    def current(self) -> Star:
        """Read the rows in this transaction's scope, including its uncommitted writes."""
        return self._read(self._after)

    def write(self, tables: Star) -> None:
        """Write the new contents of the given tables without publishing them.

        Raises ``ConstraintViolationError`` on a not-null or length violation.
        """
        writes = (partial(self._write, table, df) for table, df in tables.items())
        run_concurrently(self.warehouse.spark, *writes)

    def next_version(self, marks: Mapping[str, str] | None = None) -> StarVersion:
        return StarVersion(
            number=self.base.number + 1,
            folders={
                **self._after,
                FACT.name: self._untouched_facts + self._after[FACT.name],
            },
            last_id=self._next_last_id,
            marks={**self.base.marks, **(marks or {})},
        )

    def publish(self, marks: Mapping[str, str] | None = None) -> StarVersion:
        """Validate unique and foreign keys on the written files, then commit the new version."""
        star = self.current()
        violations = constraints.count_key_violations(star, list(self.row_counts))
        constraints.enforce(union_all([violations, *self._orphaned_facts(star)]))
        version = self.next_version(marks)
        self.warehouse.versions.publish(version.number, asdict(version))
        return version

    def _orphaned_facts(self, star: Star) -> Iterator[DataFrame]:
        """Yield orphan counts for unchanged facts. Only deleted dimension keys need checking."""
        for dimension in () if FACT in self.row_counts else self.row_counts:
            deleted_df = self.stored[dimension].join(
                star[dimension], dimension.key, "left_anti"
            )
            if not deleted_df.isEmpty():
                yield constraints.count_orphan_violations(
                    star[FACT], FACT, dimension, deleted_df
                )

    def _read(self, folders: Mapping[str, list[str]]) -> Star:
        return {t: self.warehouse.read_folders(t, folders[t.name]) for t in STAR_TABLES}

    def _write(self, table: Table, df: DataFrame) -> None:
        path = f"{table.name}/{VersionLog.new_folder_name(self.base.number + 1)}"
        folder = self.warehouse.root / path
        df, partition_cols = table.conform(df), []
        metrics = {
            "rows": F.count("*"),
            "broken": F.count_if(constraints.violates_row_rule(table)),
        }
        if table is FACT:
            df, partition_cols = self._lay_out_facts(df)
            metrics["last_id"] = F.max(FACT.key)
        df, observation = observe_metrics(df, **metrics)
        df.write.partitionBy(*partition_cols).parquet(folder.uri)

        written_paths = [path]
        if partition_cols:
            written_paths = [
                f"{path}/{bucket}" for bucket in folder.names() if "=" in bucket
            ]
        metric_values = observation.get
        if metric_values["broken"]:
            # As in a database, enforce constraints only on inserted or updated rows.
            changed_df = self.warehouse.read_folders(table, written_paths).subtract(
                self.stored[table]
            )
            constraints.enforce(constraints.count_row_violations(changed_df, table))
        if table is FACT:
            self._next_last_id = max(self.last_id, metric_values["last_id"] or 0)
        self.row_counts[table] = metric_values["rows"]
        self._after[table.name] = written_paths

    def _lay_out_facts(self, facts: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return facts sorted by key for Parquet data skipping, and their partition columns."""
        if not self._buckets:
            return facts.sortWithinPartitions(*FACT_KEY), []
        bucket_col = self._buckets.column
        rebalanced_df = facts.withColumn(bucket_col, self._buckets.number()).hint(
            "rebalance", bucket_col
        )
        return rebalanced_df.sortWithinPartitions(bucket_col, *FACT_KEY), [bucket_col]
