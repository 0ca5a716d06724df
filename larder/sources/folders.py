"""Immutable, versioned output folders.

Each run writes a new numbered folder and adds a commit marker last. Readers use the latest committed
version, so an interrupted job never exposes partial output, and a job can read the data it is replacing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Label for a version that overwrites only the partitions it contains.
PATCH = "patch"

_FINISHED = "_FINISHED"
_VERSION_NAME = re.compile(r"v\d{8}-.+")


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible filesystem accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    def _call(self, method: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return getattr(
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()), method
        )(path)

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, so the catalog and all tasks resolve it identically."""
        return Folder(self.spark, self._call("makeQualified").toString())

    def exists(self) -> bool:
        return self._call("exists")

    def create(self) -> None:
        self._call("mkdirs")

    def touch(self, name: str) -> None:
        """Create an empty file in this folder."""
        (self / name)._call("createNewFile")

    def write_json(self, name: str, data: dict) -> None:
        """Write a small JSON file to this folder."""
        with closing((self / name)._call("create")) as stream:
            stream.write(bytearray(json.dumps(data).encode()))

    def read_json(self, name: str) -> dict | None:
        """Read a small JSON file from this folder, or return None if it doesn't exist."""
        if not (self / name).exists():
            return None
        with closing((self / name)._call("open")) as stream:
            return json.loads(stream.readAllBytes())

    def children(self) -> list[Folder]:
        """Return the direct children sorted by name, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in self._call("listStatus")
            )
        ]


@dataclass(frozen=True)
class VersionedFolder:
    """Version folders named `v<number>-<label>` under `root`. Concurrent writers are not supported."""

    root: Folder

    def started(self) -> list[Folder]:
        """Return all versions, including uncommitted ones, oldest first."""
        return [
            child
            for child in self.root.children()
            if _VERSION_NAME.fullmatch(child.name)
        ]

    def finished(self) -> Iterator[Folder]:
        """Iterate over committed versions, newest first."""
        return (
            version
            for version in reversed(self.started())
            if (version / _FINISHED).exists()
        )

    def latest(self) -> Folder | None:
        """Return the latest committed version, if any."""
        return next(self.finished(), None)

    def chain(self) -> list[Folder]:
        """Return the latest full version and its subsequent patches, oldest first."""
        chain = []
        for version in self.finished():
            chain.insert(0, version)
            if get_version_label(version) != PATCH:
                break
        return chain

    def unused(self) -> list[Folder]:
        """Return the versions, committed or not, that are fully superseded by later ones."""
        if not (chain := self.chain()):
            return []
        active_versions = {
            chain[0],
            *(partition.parent for partition in get_latest_partitions(chain)),
        }
        return [
            version
            for version in self.started()
            if version.name < chain[-1].name and version not in active_versions
        ]

    @contextmanager
    def writing(self, label: str = "full") -> Iterator[Folder]:
        """Yield a new version folder and commit it only if the block exits without an exception."""
        next_number = max(map(number_of, self.started()), default=0) + 1
        version = self.root / f"v{next_number:08d}-{label}"
        yield version
        version.touch(_FINISHED)


def number_of(version: Folder) -> int:
    """Return the version number, which is unique within its root folder."""
    return int(version.name[1:9])


def get_version_label(version: Folder) -> str:
    """Return the label from a version's folder name."""
    return version.name.partition("-")[2]


def get_latest_partitions(chain: list[Folder]) -> list[Folder]:
    """Return the latest folder for each `column=value` partition in a version chain."""
    return list(
        {
            child.name: child
            for version in chain
            for child in version.children()
            if "=" in child.name
        }.values()
    )
