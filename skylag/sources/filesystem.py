"""Folder and small-file operations via the Hadoop FileSystem API, supporting any path Spark can read."""

import re
from typing import NamedTuple

import pyarrow.fs
from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# Spark silently skips files with this suffix.
IGNORED_SUFFIX = "._COPYING_"
# Matches the output of Hadoop's FileStatus.toString(); directories have no length field.
_FILE_STATUS_PATTERN = re.compile(
    r"Status\{path=.*?/([^/]*); isDirectory=(\w+)(?:; length=(\d+))?.*?; modification_time=(\d+)",
    re.DOTALL,
)


class FileEntry(NamedTuple):
    name: str
    n_bytes: int
    modified: int = 0
    is_file: bool = True


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path."""
    return "/".join((folder.rstrip("/"), *names))


def without_wildcards(path: str) -> str:
    """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def spark_can_open(name: str) -> bool:
    """Return whether Spark's readers accept this file name; Hadoop parses text before a colon as a URI scheme."""
    return ":" not in name and not name.endswith(IGNORED_SUFFIX)


def get_arrow_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified location, which Hadoop does not percent-encode."""
    scheme, _, rest = location.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, join_path(root, path)


def is_mounted(location: str) -> bool:
    """Return whether a qualified location is on a local disk or mount, and so needs no storage client."""
    return location.startswith("file:")


def list_local_files(location: str) -> list[FileEntry]:
    """List a folder's entries, or return a single entry if the location is a file."""
    fs, path = get_arrow_filesystem(location)
    path_info = fs.get_file_info(path)
    file_infos = (
        [path_info]
        if path_info.is_file
        else fs.get_file_info(pyarrow.fs.FileSelector(path))
    )
    return [
        FileEntry(info.base_name, info.size or 0, info.mtime_ns, info.is_file)
        for info in file_infos
    ]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if is_instance_of(
            spark.sparkContext._gateway,
            self._fs,
            "org.apache.hadoop.fs.LocalFileSystem",
        ):
            # Avoid checksum files, which would appear in listings and cannot be created for every file name.
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme and the authority, if any."""
        return self._fs.makeQualified(self._path(path)).toString()

    def resolved(self, path: str) -> str:
        """Return the :meth:`qualified` form of an existing path, resolved through any mount table."""
        return self._fs.resolvePath(self._path(path)).toString()

    def files(self, folder: str) -> list[FileEntry]:
        """List a folder's top-level files, including hidden and empty ones."""
        return [entry for entry in self._list(folder) if entry.is_file]

    def subfolders(self, folder: str) -> list[str]:
        return [entry.name for entry in self._list(folder) if not entry.is_file]

    def _list(self, folder: str) -> list[FileEntry]:
        """List a folder. Hadoop listings are fetched from the JVM as one string, or per entry if parsing fails."""
        if is_mounted(location := self.qualified(folder)):
            return list_local_files(location)
        statuses = self._fs.listStatus(self._path(folder))
        matches = _FILE_STATUS_PATTERN.findall(
            self._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
        )
        if len(matches) == len(statuses):
            return [
                FileEntry(name, int(size or 0), int(mtime), is_dir == "false")
                for name, is_dir, size, mtime in matches
            ]
        return [
            FileEntry(
                s.getPath().getName(), s.getLen(), s.getModificationTime(), s.isFile()
            )
            for s in statuses
        ]

    def first_bytes(self, path: str, n_bytes: int) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def move(self, source: str, target: str) -> None:
        """Rename a path, creating the target's parent folder if needed."""
        self.make_folder(target.rpartition("/")[0])
        self.rename(source, target)

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Intended only for paths the caller has just created."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file; fails if it exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
