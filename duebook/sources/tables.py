"""Incrementally loaded Parquet tables, stored in versioned folders.

Each change has a label that acts as an idempotency key: a committed label is not applied again. A job that
writes to several tables can therefore recover from an interruption by retrying its last step.
"""

import datetime
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.functions.dates import is_date_in, month_index
from duebook.operators.relational import get_latest_records, matching
from duebook.sources.versions import Version, VersionedFolder


class _VersionedTable:
    """Base class for versioned tables, optionally partitioned by a numeric expression derived from the keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_expr: Column | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self._part = partition_expr
        self._folder = VersionedFolder(spark, path)

    def has(self, label: str) -> bool:
        """Return whether a change with this label has been committed."""
        return any(version.label == label for version in self._folder.committed())

    def _live(self, before: str | None = None) -> list[Version]:
        """Return the table's active versions, either now or just before the commit labelled ``before``."""
        versions = list(
            takewhile(lambda version: version.label != before, self._folder.committed())
        )
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.is_full),
            default=0,
        )
        return versions[snapshot_index:]

    def _scan(
        self, versions: Sequence[Version], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given versions with a ``version`` column, optionally filtered to the keys in ``like``."""
        paths = [version.path for version in versions]
        if like is None or not paths:
            return self._scan_paths(paths)
        if self._part is not None:
            target_partitions = {
                f"part={row[0]}" for row in like.select(self._part).distinct().collect()
            }
            patterns = (f"version={version.number}/part=*" for version in versions)
            partition_paths = (
                path for pattern in patterns for path in self._folder.matching(pattern)
            )
            paths = [
                path
                for path in partition_paths
                if path.rpartition("/")[2] in target_partitions
            ]
        return matching(self._scan_paths(paths), like, self.keys)

    def _scan_paths(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, version int"
        if not paths:
            # limit(0) tells the optimiser the relation is empty, so it can eliminate joins with a new table.
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
            .drop("part")
        )

    def _write(self, df: DataFrame, label: str, is_full: bool) -> str:
        df = df.select(*self.columns)
        with self._folder.new_version(is_full, label) as path:
            if self._part is None:
                df.write.parquet(path)
            else:
                rebalanced_df = df.withColumn("part", self._part).hint(
                    "rebalance", "part"
                )
                rebalanced_df.sortWithinPartitions(
                    "part", *self.keys
                ).write.partitionBy("part").parquet(path)
        return path

    def _commit(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` unless ``label`` is already committed, and return the rows stored under that label."""
        path = next(
            (
                version.path
                for version in self._folder.committed()
                if version.label == label
            ),
            None,
        )
        return self._scan_paths([path or self._write(df, label, is_full=False)]).select(
            *self.columns
        )


class LogTable(_VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and return the stored rows. Idempotent per label."""
        return self._commit(df, label)

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, or only those appended before the commit labelled ``before``."""
        return self._scan(self._live(before)).select(*self.columns)


class MonthlyLog(LogTable):
    """An append-only table that supports lookups by ``keys``, one of which is the ``month`` column.

    Rows are partitioned into ranges of ``months_per_part`` months (must not change later) and sorted by key, so a
    batch reads only the partitions it affects. Small files are compacted after ``max_changes`` appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        month: str,
        months_per_part: int = 1,
        max_changes: int = 50,
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            keys,
            F.floor((month_index(month) - 1) / months_per_part),
        )
        self.max_changes = max_changes

    def append(self, df: DataFrame, label: str) -> DataFrame:
        if len(self._live()) > self.max_changes and not self.has(label):
            self._write(self.read(), "compacted", is_full=True)
        return super().append(df, label)

    def earlier_rows(self, label: str, like: DataFrame) -> DataFrame:
        """Return the rows appended before ``label`` whose keys match a row in ``like``."""
        return self._scan(self._live(before=label), like).select(*self.columns)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    For each key, reads return the row with the highest ``precedence``, which defaults to the last one written.
    Reads merge the upserts since the last full snapshot, and after ``max_changes`` upserts the table is
    compacted into a new snapshot. If ``buckets`` is set, rows are hash-partitioned by key and lookups read only
    the matching buckets. The bucket count must not change later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: str = "version",
        max_changes: int = 20,
        buckets: int | None = None,
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            keys,
            F.pmod(F.xxhash64(*keys), buckets) if buckets else None,
        )
        self.precedence = precedence
        self.max_changes = max_changes

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the stored rows. Idempotent per label."""
        if len(self._live()) > self.max_changes and not self.has(label):
            self.compact()
        return self._commit(df, label)

    def compact(self) -> None:
        """Merge all upserts into a full snapshot that any Parquet reader can use directly."""
        self._write(self.read(), "compacted", is_full=True)

    def read(
        self, before: str | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of now or just before the label ``before``, optionally filtered to the keys in ``like``."""
        versions = self._live(before)
        if len(versions) < 2:
            return self._scan(versions, like).select(*self.columns)
        if like is None and self.precedence == "version":
            # Upserts always supersede the large base version, so avoid shuffling it for a few changes.
            changes_df = get_latest_records(
                self._scan(versions[1:]), self.keys, "version"
            )
            unchanged_df = self._scan(versions[:1]).join(
                changes_df, self.keys, "left_anti"
            )
            return unchanged_df.unionByName(changes_df).select(*self.columns)
        return get_latest_records(
            self._scan(versions, like), self.keys, self.precedence
        ).select(*self.columns)


class MonthlyTable(_VersionedTable):
    """A table partitioned by month, where a write replaces only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str, month: str) -> None:
        super().__init__(spark, path, schema)
        self.month = month

    def replace_months(
        self, df: DataFrame, months: Sequence[datetime.date] | None
    ) -> None:
        """Overwrite the given months with their rows from ``df``, or the whole table if ``months`` is ``None``."""
        if months is not None:
            df = df.filter(is_date_in(self.month, months))
        with self._folder.new_version(is_full=months is None) as path:
            df.select(*self.columns).hint("rebalance", self.month).write.partitionBy(
                self.month
            ).parquet(path)
            # A month that is now empty still needs a partition folder, or reads would return its stale rows.
            for month in months or ():
                self._folder.make_folder(f"{path}/{self.month}={month}")

    def read(self) -> DataFrame:
        """Read each month partition from the latest version that contains it."""
        versions = self._live()
        if len(versions) < 2:
            return self._scan(versions).select(*self.columns)
        latest_path_by_month = {
            path.rpartition("=")[2]: path
            for version in versions
            for path in self._folder.matching(
                f"version={version.number}/{self.month}=*"
            )
        }
        return self._scan_paths(list(latest_path_by_month.values())).select(
            *self.columns
        )
