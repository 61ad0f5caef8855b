"""Lightweight metadata operations on any path accessible through the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

# Tasks commit their files directly to the destination. Only for new folders that are not read until the job succeeds.
UNPUBLISHED_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def escape_globs(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_hadoop_conf(spark: SparkSession) -> Any:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class StorePath:
    """A file or folder on a Hadoop filesystem. ``str()`` returns the fully qualified path without a trailing slash."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        is_local = path.startswith("file:")
        self._store = hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration() if is_local else get_hadoop_conf(spark)
        )
        self._path = self._store.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def physical_uri(self) -> str:
        """The URI on the underlying filesystem, with any ViewFs mount resolved."""
        if self._path.toUri().getScheme() != "viewfs":
            return self.uri
        ancestor, suffix = self._path, ""
        while not self._store.exists(ancestor):
            ancestor, suffix = (
                ancestor.getParent(),
                f"/{quote(ancestor.getName())}{suffix}",
            )
        return (
            self._store.resolvePath(ancestor).toUri().toASCIIString().rstrip("/")
            + suffix
        )

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        return self._store.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._store.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the folder's last glob match in sort order, or ``None``. Only that name is fetched from the JVM."""
        matches = self._store.globStatus(
            self._new_path(f"{escape_globs(str(self))}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def file_names(self, recursive: bool) -> Iterator[str]:
        """Iterate over file paths relative to the folder, optionally recursively, fetching one page at a time."""

        def iter_file_names(folder: Any, prefix: str) -> Iterator[str]:
            children = self._store.listStatusIterator(folder)
            while children.hasNext():
                child = children.next()
                if not child.isDirectory():
                    yield prefix + child.getPath().getName()
                elif recursive:
                    yield from iter_file_names(
                        child.getPath(), f"{prefix}{child.getPath().getName()}/"
                    )

        return iter_file_names(self._path, "") if self.exists() else iter(())

    def child_names(self) -> list[str]:
        children = self._store.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. Raise ``FileExistsError`` if the path exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._store.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the path. Use only on scratch folders created by this application."""
        self._store.delete(self._path, True)

    def read_text(self) -> str:
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        with closing(self._store.create(self._path, False)) as stream:
            stream.write(text.encode())

    def publish_as(self, target: StorePath) -> None:
        """Atomically rename this path to ``target``, which must not already exist."""
        self._store.mkdirs(target._path.getParent())
        if target.exists() or not self._store.rename(self._path, target._path):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot publish {self} as {target}"
            )
