"""Versioned storage with atomic replacement for saved models and other small outputs.

Each write goes to a new subdirectory and becomes current only once its commit marker exists.
Readers never see partial results, a job can read the version it is replacing, and a failed run
leaves the previous version in place. A writer that publishes repeatedly, such as a streaming
job, deletes its own older versions; versions from other runs are left to the storage retention
policy. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from skylag.sources.filesystem import FileSystem, join_path

_MARKERS_DIR = "_published"
# Retain a few superseded versions, since readers may still have them open.
_OWN_VERSIONS_TO_RETAIN = 5


class Version(NamedTuple):
    path: str
    details: dict


class VersionedFolder:
    """A directory of successive versions of one output, each with JSON metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._fs = FileSystem(spark, folder)
        self._own_versions: list[str] = []

    def latest(self) -> Version | None:
        name = self._latest_name()
        if name is None:
            return None
        return Version(
            join_path(self.folder, name),
            json.loads(self._fs.read_text(join_path(self.folder, _MARKERS_DIR, name))),
        )

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if none has been published."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return version

    def publish(
        self, metadata: dict, write_fn: Callable[[str], None] | None = None
    ) -> None:
        """Commit a new version with ``metadata``, first calling ``write_fn``, if given, to populate its directory."""
        previous_name = self._latest_name()
        version_number = int(previous_name.split("-")[1]) + 1 if previous_name else 1
        name = f"version-{version_number:09d}-{uuid.uuid4().hex[:8]}"
        if write_fn:
            write_fn(join_path(self.folder, name))
        staging_path = join_path(self.folder, _MARKERS_DIR, f"draft-{name}")
        self._fs.write_text(staging_path, json.dumps(metadata))
        self._fs.rename(staging_path, join_path(self.folder, _MARKERS_DIR, name))
        self._own_versions.append(name)
        if len(self._own_versions) > _OWN_VERSIONS_TO_RETAIN:
            oldest = self._own_versions.pop(0)
            self._fs.remove(join_path(self.folder, _MARKERS_DIR, oldest))
            self._fs.remove(join_path(self.folder, oldest))

    def _latest_name(self) -> str | None:
        markers_dir = join_path(self.folder, _MARKERS_DIR)
        if not self._fs.exists(markers_dir):
            return None
        return max(
            (
                file.name
                for file in self._fs.files(markers_dir)
                if file.name.startswith("version-")
            ),
            default=None,
        )
