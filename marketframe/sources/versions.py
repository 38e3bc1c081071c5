"""A commit log of numbered, immutable directories. The latest manifest lists those that make up a table.

A write is committed when its manifest appears. Nothing is overwritten or deleted, so an interrupted
job leaves the table unchanged, even on an object store. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from marketframe.sources.filesystem import (
    exists,
    list_names,
    make_folder,
    read_small_file,
    write_small_file_atomically,
)

VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})")
MANIFEST = "_manifest.json"


class VersionLog:
    """Version log for a table of type ``kind``. Lists the directory once, then only checks for the next version."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark = spark
        self.kind = kind
        self.path = str(path).rstrip("/")
        self._started: list[int] | None = None
        self._newest: tuple[int, dict | None] = 0, None

    def folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def manifest(self) -> dict | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        for version in reversed(self._started_numbers()):
            if version <= self._newest[0]:
                break
            if (
                text := read_small_file(
                    self.spark, f"{self.folder(version)}/{MANIFEST}"
                )
            ) is not None:
                if (manifest := json.loads(text))["kind"] != self.kind:
                    raise ValueError(
                        f"{self.path} holds a {manifest['kind']}, not a {self.kind}"
                    )
                self._newest = version, manifest
        return self._newest[1]

    def required_manifest(self) -> dict:
        if (manifest := self.manifest()) is None:
            raise FileNotFoundError(f"no finished version of a table at {self.path}")
        return manifest

    def start(self) -> int:
        """Create the directory for a new version and return its version number."""
        version = (self._started_numbers() or [0])[-1] + 1
        make_folder(self.spark, self.folder(version))
        return version

    def finish(self, version: int, manifest: dict) -> None:
        write_small_file_atomically(
            self.spark,
            f"{self.folder(version)}/{MANIFEST}",
            json.dumps({"kind": self.kind} | manifest),
        )
        self._newest = version, manifest

    def _started_numbers(self) -> list[int]:
        if self._started is None:
            matches = map(
                VERSION_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)
            )
            self._started = [int(match[1]) for match in matches if match]
        while exists(
            self.spark, self.folder(next_version := (self._started or [0])[-1] + 1)
        ):
            self._started.append(next_version)
        return self._started
