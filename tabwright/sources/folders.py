"""Append-only versioned output folders: each write adds a version and nothing is deleted.

A job writes all its tables into a new version and then commits it by creating one marker file.
Readers see committed versions only, so an interrupted job leaves the previous version
current, and a rerun never mixes its files with those of the failed attempt::

    PATH/00000002-3f9c1a7e-batch-1/...        the version's tables
    PATH/_commits/00000002-3f9c1a7e-batch-1   its commit marker
    PATH/_attempts/number-2/...               commit attempts by version number, successful or not
    PATH/_attempts/label-batch-1/...          commit attempts by label

The attempts index the markers to check, so a stream never has to list its full history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.runtime import run_concurrently

DEFAULT_LABEL = "run"


@dataclass(frozen=True)
class Folder:
    """A folder of tables and small JSON metadata files on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        """Return a subfolder, which need not exist yet."""
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def create(self) -> str:
        """Create the folder and return its fully qualified path."""
        file_system, path = self._locate(self.path)
        file_system.mkdirs(path)
        return file_system.makeQualified(path).toString()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table from the folder."""
        return self.spark.read.load(self.path_of(name), "parquet", schema)

    def write(
        self, name: str, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Write a new Parquet table and return a DataFrame backed by the written files."""
        df.write.options(**options or {}).parquet(self.path_of(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the named tables concurrently."""
        return dict(
            run_concurrently(
                self.spark, lambda name: (name, self.write(name, tables[name])), tables
            )
        )

    def read_note(self, name: str) -> dict:
        """Read a JSON metadata file from the folder."""
        file_system, path = self._locate(self.path_of(name))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a new JSON metadata file, failing if it already exists."""
        file_system, path = self._locate(self.path_of(name))
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(metadata, indent=1).encode())
        finally:
            stream.close()

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        file_system, path = self._locate(self.path_of(name))
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._locate(self.path)
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def _locate(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Version(Folder):
    """One version of a job's output. The label identifies its input, such as a batch."""

    number: int
    label: str


class VersionedFolder:
    """The version history of a job's output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._commits = self.root.child("_commits")
        self._newest_seen: Version | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [self._version(name) for name in self._commits.names()]

    def numbered(self, number: int) -> Version | None:
        """Return the committed version with this number, if any. Numbers are consecutive from 1."""
        return self._committed(f"number-{number}")

    def latest(self) -> Version | None:
        """Find the latest committed version, if any, using exponential search."""
        step = 1
        while step:
            version = self.numbered(
                step + (self._newest_seen.number if self._newest_seen else 0)
            )
            self._newest_seen = version or self._newest_seen
            step = step * 2 if version else step // 2
        return self._newest_seen

    def current(self, description: str = "result") -> Version:
        """Return the latest committed version, or raise an error mentioning ``description``."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"No complete {description} has been saved in {self.root.path}."
            )
        return version

    def first(self, label: str) -> Version | None:
        """Return the oldest committed version with this label, if any."""
        return self._committed(f"label-{label}")

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self.first(label) is not None

    def read_all(self, name: str) -> DataFrame:
        """Union a table across versions, keeping only the latest version of each non-default label."""
        self.current(name)
        active_versions = {
            v.number if v.label == DEFAULT_LABEL else v.label: v
            for v in self.versions()
        }
        return self.root.spark.read.parquet(
            *(version.path_of(name) for version in active_versions.values())
        )

    @contextmanager
    def new_version(self, label: str = DEFAULT_LABEL) -> Iterator[Version]:
        """Yield an empty version and commit it if the block ends without an error."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        name = f"{number:08d}-{uuid.uuid4().hex[:8]}-{quote(label, safe='')}"
        yield self._version(name)
        for key in (f"number-{number}", f"label-{label}"):
            self._attempts(key).child(name).create()
        self._commits.write_note(name, {})

    def _attempts(self, key: str) -> Folder:
        return self.root.child(f"_attempts/{quote(key, safe='')}")

    def _committed(self, key: str) -> Version | None:
        return next(
            map(
                self._version, filter(self._commits.holds, self._attempts(key).names())
            ),
            None,
        )

    def _version(self, name: str) -> Version:
        number, _, label = name.split("-", 2)
        return Version(
            self.root.spark, self.root.path_of(name), int(number), unquote(label)
        )
