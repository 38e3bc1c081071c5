"""A versioned Parquet table with atomic overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marketframe.sources.versions import VersionLog

# Compact this many consecutive versions of the same kind and level, so a long-running stream leaves few to read.
FOLD_COUNT = 16


class Version(NamedTuple):
    """A single write. ``folds`` is its compaction level: 0 for new rows, otherwise one more than its inputs' level."""

    number: int
    kind: str
    folds: int
    folder: str


class VersionedTable:
    """A versioned table stored at ``path``.

    Upserts require ``keys``, which must be non-null and uniquely identify a row. Changes are stored sorted
    by these keys, so a filter on the first key skips most of the data. Readers do not need to specify keys.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.keys = list(keys)
        self._versions = VersionLog(spark, path, "VersionedTable")
        self.path = self._versions.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.manifest() is not None

    def label(self) -> str | None:
        """Return the label identifying the last write's source data, or None unless it was a labelled ``replace``."""
        return (self._versions.manifest() or {}).get("label")

    def replace(self, rows: DataFrame, label: str | None = None) -> VersionedTable:
        """Overwrite the table with ``rows``."""
        return self._write(rows, "full", superseded=self.live_versions(), label=label)

    def append(self, rows: DataFrame) -> VersionedTable:
        """Append ``rows``. Their keys must never have been upserted."""
        return self._write(rows, "append")._fold()

    def upsert(
        self, rows: DataFrame, stale_rows: DataFrame | None = None
    ) -> VersionedTable:
        """Atomically upsert ``rows`` by key and delete any ``stale_rows`` whose keys are not in ``rows``."""
        if not self.keys:
            raise ValueError(f"an upsert into {self.path} needs the table's keys")
        changes = rows.withColumn("_removed", F.lit(False))
        if stale_rows is not None:
            changes = changes.join(stale_rows.select(*self.keys), self.keys, "full")
            changes = changes.selectExpr(*rows.columns, "_removed IS NULL AS _removed")
        return self._write(changes, "upsert")._fold()

    def replace_where(self, scope: Column, rows: DataFrame) -> VersionedTable:
        """Atomically upsert ``rows`` and delete all other rows matching the ``scope`` predicate."""
        return self.upsert(rows, self.read().filter(scope) if self.exists() else None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the result."""
        manifest = self._versions.required_manifest()
        versions = self.live_versions()
        self.keys = self.keys or manifest["keys"]
        base_versions = [version for version in versions if version.kind != "upsert"]
        upsert_versions = [version for version in versions if version.kind == "upsert"]
        if not upsert_versions:
            return self._scan(base_versions)
        changes = self._newest_changes(upsert_versions)
        upserted = changes.filter("NOT _removed").drop("_removed")
        return (
            upserted.unionByName(
                self._scan(base_versions).join(changes, self.keys, "left_anti")
            )
            if base_versions
            else upserted
        )

    def read_original(self) -> DataFrame:
        """Read the rows of the first committed version."""
        return self._scan(
            [self._version(self._versions.required_manifest()["original"], "full", 0)]
        )

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. All other version directories are historical."""
        return [
            self._version(*entry)
            for entry in (self._versions.manifest() or {}).get("live", [])
        ]

    def _version(self, version_number: int, kind: str, level: int) -> Version:
        return Version(
            version_number, kind, level, self._versions.folder(version_number)
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        level: int = 0,
        superseded: Sequence[Version] = (),
        label: str | None = None,
    ) -> VersionedTable:
        """Commit ``rows`` as a new version that replaces exactly the ``superseded`` versions."""
        retained_versions = [
            version[:3] for version in self.live_versions() if version not in superseded
        ]
        previous_manifest = self._versions.manifest() or {}
        version_number = self._versions.start()
        if self.keys and kind != "full":
            rows = (
                rows.repartitionByRange(*self.keys) if level else rows
            ).sortWithinPartitions(*self.keys)
        rows.write.parquet(self._versions.folder(version_number), mode="append")
        manifest = {
            "live": [*retained_versions, (version_number, kind, level)],
            "original": previous_manifest.get("original", version_number),
            "keys": self.keys or previous_manifest.get("keys", []),
            "schema": rows.drop("_removed").schema.jsonValue(),
            "label": label,
        }
        self._versions.finish(version_number, manifest)
        return self

    def _fold(self) -> VersionedTable:
        """Compact all trailing versions of the same kind and level once there are at least ``FOLD_COUNT``.

        An interrupted job can leave more than ``FOLD_COUNT`` of them.
        """
        while True:
            versions = self.live_versions()
            _, kind, level, _ = versions[-1]
            to_compact = list(
                takewhile(
                    lambda version: (version.kind, version.folds) == (kind, level),
                    reversed(versions),
                )
            )
            if len(to_compact) < FOLD_COUNT:
                return self
            self._write(
                (
                    self._newest_changes(to_compact)
                    if kind == "upsert"
                    else self._scan(to_compact)
                ),
                kind,
                level + 1,
                to_compact,
            )

    def _newest_changes(self, upsert_versions: list[Version]) -> DataFrame:
        changes = self._scan(upsert_versions, StructField("_removed", BooleanType()))
        if len(upsert_versions) == 1:
            return changes
        version_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {version_expr} DESC)"
        return (
            changes.selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )

    def _scan(self, versions: list[Version], *extra_fields: StructField) -> DataFrame:
        schema = StructType(
            [
                *StructType.fromJson(self._versions.required_manifest()["schema"]),
                *extra_fields,
            ]
        )
        return self.spark.read.schema(schema).parquet(
            *(version.folder for version in versions)
        )
