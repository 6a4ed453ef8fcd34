"""Versioned table storage with atomic commits, so an interrupted job cannot corrupt existing output.

Each run writes Parquet tables to a new version directory, then commits it by writing a small manifest:

    <path>/v000003/<table>/part-*.parquet
    <path>/v000003/_manifest.json

Readers use the highest version that has a manifest. Data is never overwritten, moved or deleted, so this is
also safe on object stores. Cleaning up old versions is the responsibility of the directory's owner.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starfit.session import run_concurrently

_MANIFEST = "_manifest.json"


@dataclass
class Version:
    """A set of tables committed together. `notes` holds JSON metadata on how they were produced."""

    spark: SparkSession
    path: str
    notes: dict[str, Any]
    schemas: dict[str, dict] = field(default_factory=dict)
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            f"{self.path}/{name}"
        )

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        df.write.parquet(f"{self.path}/{name}", partitionBy=partition_by)
        self.schemas[name] = df.schema.jsonValue()

    def write_all(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark,
            *(lambda item=item: self.write(*item) for item in tables.items()),
        )


class VersionedStore:
    """A directory of versions on any Hadoop-compatible file system. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = _HadoopFileSystem(spark, self.path)
        self._known: list[int] | None = None

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_number in reversed(self._numbers()):
            manifest_json = self._files.read(
                f"{self._folder(version_number)}/{_MANIFEST}"
            )
            if manifest_json is not None:
                yield Version(
                    self.spark,
                    self._folder(version_number),
                    **json.loads(manifest_json),
                )

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished output.")
        return version

    def read_all(self, name: str) -> DataFrame:
        """Read a table across all committed versions, for stores in which each version appends rows."""
        table_paths = [f"{version.path}/{name}" for version in self.versions()]
        return self.spark.read.schema(
            StructType.fromJson(self.current().schemas[name])
        ).parquet(*table_paths)

    def reusable(self, **notes: Any) -> Version | None:
        """Return the latest committed version if it matches the inputs and settings in `notes`, else None."""
        version = self.latest()
        expected_notes = json.loads(json.dumps(notes))
        return (
            version
            if version
            and all(version.notes.get(k) == v for k, v in expected_notes.items())
            else None
        )

    @contextmanager
    def draft(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version to write to. It becomes visible to readers only if the block exits without error."""
        version = Version(
            self.spark, self._folder(_next_version_number(self._numbers())), notes
        )
        yield version
        manifest = {
            "id": version.id,
            "notes": version.notes,
            "schemas": version.schemas,
        }
        self._files.publish(
            f"{version.path}/{_MANIFEST}", json.dumps(manifest, indent=1)
        )

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"

    def _numbers(self) -> list[int]:
        """Return the version numbers in use, ascending. Lists the directory once, then probes for newer versions."""
        if self._known is None:
            self._known = sorted(
                int(name[1:])
                for name in self._files.names(self.path)
                if re.fullmatch(r"v\d+", name)
            )
        while self._files.exists(self._folder(_next_version_number(self._known))):
            self._known.append(_next_version_number(self._known))
        return self._known


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new version under `path` and return a DataFrame that reads it back."""
    with VersionedStore(df.sparkSession, path).draft() as version:
        version.write("rows", df)
    return version.read("rows")


def load_table(spark: SparkSession, path: str, name: str = "rows") -> DataFrame:
    """Read a table from the latest committed version under `path`."""
    return VersionedStore(spark, path).current().read(name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, on any Hadoop-compatible file system."""
    return _HadoopFileSystem(spark, path).exists(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file under `path` is added, removed or modified. Reads only metadata."""
    files_df = spark.read.format("binaryFile").load(path)
    fingerprint_expr = "concat_ws(':', count(*), sum(length), bit_xor(xxhash64(path, length, modificationTime)))"
    return files_df.agg(expr(fingerprint_expr)).first()[0]


def _next_version_number(version_numbers: list[int]) -> int:
    return version_numbers[-1] + 1 if version_numbers else 1


class _HadoopFileSystem:
    """Hadoop FileSystem wrapper for the file operations a store needs beyond DataFrame I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def read(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Write a small file atomically, by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}.")
