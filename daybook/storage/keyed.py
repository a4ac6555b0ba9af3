"""Merge-on-read upserts on plain Parquet that write only the changed rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_extract, struct
from pyspark.sql.types import StructType

from daybook.operators.versions import latest_rows
from daybook.runtime import conform_to_schema, empty_frame
from daybook.schemas import LONG, build_schema
from daybook.storage import folders
from daybook.storage.buckets import compute_num_buckets, read_bucketed, write_bucketed

# Leaves each task headroom for its bucket's incoming rows, which may outnumber the stored rows.
SNAPSHOT_BUCKET_ROWS = 400_000
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class KeyedFolder:
    """A table with one row per ``key``, stored as a snapshot plus later changes that are merged on read.

    Each write goes to a new version folder and is committed only once Spark writes its ``_SUCCESS``
    marker, so an interrupted write is invisible and safe to retry. After ``max_changes`` upserts, the
    changes are compacted into a new snapshot; older versions are left to the storage retention
    policy. Only one writer may run at a time, and keys must not be null.

    Set ``bucketed`` for large tables. Each snapshot's bucket count is then based on its size and reused
    for its changes, so reads and lookups do not shuffle the stored data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    max_changes: int = 64
    bucketed: bool = False

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_versions, change_versions = self._live_versions()
        snapshot_df = self._scan("snapshots", snapshot_versions).drop("version")
        if not change_versions:
            return snapshot_df
        changes_df = self._scan("changes", change_versions)
        unchanged_df = self._matching(snapshot_df, changes_df, "left_anti")
        if len(change_versions) > 1:
            changes_df = latest_rows(changes_df, self.key, "version")
        return unchanged_df.unionByName(changes_df.drop("version")).select(
            *self.schema.names
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which is evaluated twice."""
        scans = map(self._scan, ("snapshots", "changes"), self._live_versions())
        snapshot_df, changes_df = (
            self._matching(df, keys_df, "left_semi") for df in scans
        )
        return latest_rows(
            snapshot_df.unionByName(changes_df), self.key, "version"
        ).select(*self.schema.names)

    def with_stored(
        self, df: DataFrame, columns: Sequence[str], latest_by: str
    ) -> DataFrame:
        """Return the latest row per key in ``df``, with the table's current ``columns`` in a ``stored`` struct.

        ``stored`` is null for new keys. ``df`` is shuffled once to match the table's bucketing, and
        upserting the result reuses that partitioning.
        """
        key = list(self.key)
        stored_struct = struct(*columns)
        snapshot_df, changes_df = map(
            self._scan, ("snapshots", "changes"), self._live_versions()
        )
        return (
            self._latest(df, latest_by, self._buckets())
            .join(snapshot_df.select(*key, stored_struct.alias("_old")), key, "left")
            .join(
                latest_rows(changes_df, key, "version").select(
                    *key, stored_struct.alias("_changed")
                ),
                key,
                "left",
            )
            .select(*df.columns, coalesce("_changed", "_old").alias("stored"))
        )

    def reset(self, df: DataFrame, latest_by: str | None = None) -> None:
        """Overwrite the table with ``df``. For duplicate keys, pass ``latest_by``; its highest value is kept."""
        version, num_buckets = self._next_version(), None
        if self.bucketed:
            num_buckets = compute_num_buckets(df, SNAPSHOT_BUCKET_ROWS)
            folders.create(
                self.spark, f"{self._folder('layouts', version)}/buckets={num_buckets}"
            )
        if latest_by:
            df = self._latest(df, latest_by, num_buckets)
        self._write(self._folder("snapshots", version), df, num_buckets)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the rows as written."""
        path = self._folder("changes", self._next_version())
        self._write(path, df, self._buckets())
        if len(self._live_versions()[1]) >= self.max_changes:
            self.reset(self.read())
        return self.spark.read.schema(self.schema).parquet(path)

    def _latest(
        self, df: DataFrame, latest_by: str, num_buckets: int | None
    ) -> DataFrame:
        """Keep the latest row per key. Deduplicating within buckets saves a shuffle in later joins and writes."""
        return latest_rows(
            df.repartition(num_buckets, *self.key) if num_buckets else df,
            self.key,
            latest_by,
        )

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        """Semi or anti join on the key. Bucketed tables use a shuffle hash join to avoid sorting stored rows."""
        keys_df = keys_df.select(*self.key)
        return stored_df.join(
            keys_df.hint("shuffle_hash") if self._buckets() else keys_df,
            list(self.key),
            how,
        )

    def _write(self, path: str, df: DataFrame, num_buckets: int | None) -> None:
        df = conform_to_schema(df, self.schema)
        if num_buckets:
            write_bucketed(
                df,
                folders.qualify_path(self.spark, path),
                self.key,
                num_buckets,
                **_SUCCESS_MARKER_OPTIONS,
            )
        else:
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        schema = build_schema(self.schema, version=LONG)
        root = folders.qualify_path(self.spark, f"{self.path}/{kind}")
        if not versions:
            return empty_frame(self.spark, schema)
        if num_buckets := self._buckets():
            version_col = regexp_extract(
                "_metadata.file_path", r"version=(\d+)/[^/]*$", 1
            ).cast("long")
            df = read_bucketed(self.spark, root, self.schema, self.key, num_buckets)
            return df.filter(version_col.isin(versions)).withColumn(
                "version", version_col
            )
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(self._folder(kind, version) for version in versions))

    def _buckets(self) -> int | None:
        """Return the current snapshot's bucket count, or ``None`` if there is no bucketed snapshot."""
        versions = self._finished("snapshots", after=0)[-1:] if self.bucketed else []
        return next(
            (
                n
                for v in versions
                for n in self._numbers(self._folder("layouts", v), "buckets")
            ),
            None,
        )

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest committed snapshot version, if any, and the change versions committed after it."""
        snapshot_versions = self._finished("snapshots", after=0)[-1:]
        return snapshot_versions, self._finished(
            "changes", after=max(snapshot_versions, default=0)
        )

    def _finished(self, kind: str, after: int) -> list[int]:
        newer_versions = sorted(
            version
            for version in self._numbers(f"{self.path}/{kind}")
            if version > after
        )
        return [
            v
            for v in newer_versions
            if folders.exists(self.spark, f"{self._folder(kind, v)}/_SUCCESS")
        ]

    def _next_version(self) -> int:
        versions_by_kind = (
            self._numbers(f"{self.path}/{kind}")
            for kind in ("layouts", "snapshots", "changes")
        )
        return max(max(versions, default=0) for versions in versions_by_kind) + 1

    def _numbers(self, path: str, prefix: str = "version") -> list[int]:
        names = folders.list_dir(self.spark, path)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"{prefix}=(\d+)", name))
        ]

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"
