"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop file systems, so any path that Spark can read is supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlake.session import unique_name

CONCURRENT_MOVES = 32
SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


@dataclass(frozen=True)
class DataFile:
    """Metadata for a listed file, including its full URI and its path relative to the listed directory."""

    uri: str
    relative_path: str
    size: int
    modified_ms: int

    @property
    def path(self) -> str:
        """The file's URI without the scheme and host."""
        return strip_scheme_and_host(self.uri)


def strip_scheme_and_host(uri: str) -> str:
    """Remove the scheme and host from a URI."""
    return re.sub(SCHEME_AND_HOST, "", uri)


def file_path_column() -> Column:
    """Return a column with each row's source file path, in the same format as :attr:`DataFile.path`."""
    encoded_path = F.regexp_replace("_metadata.file_path", SCHEME_AND_HOST, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that equivalent paths compare equal."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    statuses = filesystem.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM so that the listing takes two Py4J calls instead of several per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    return glob_paths(spark, folder, "*")


def list_data_files(spark: SparkSession, folder: str) -> Iterator[DataFile]:
    """Recursively list the files under ``folder``, skipping names that Spark hides (leading ``_`` or ``.``)."""
    filesystem, root = _resolve_hadoop_path(spark, folder)
    pending_dirs = [(root, "")] if filesystem.exists(root) else []
    while pending_dirs:
        parent, prefix = pending_dirs.pop()
        for status in filesystem.listStatus(parent):
            hadoop_path = status.getPath()
            uri = hadoop_path.toString()
            name = uri.rpartition("/")[2]
            if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
                continue
            if status.isDirectory():
                pending_dirs.append((hadoop_path, f"{prefix}{name}/"))
            else:
                yield DataFile(
                    uri, prefix + name, status.getLen(), status.getModificationTime()
                )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within its file system. Raise ``FileExistsError`` rather than overwrite the target."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    target_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    move_error = OSError(f"could not move {source} to {target}")
    try:
        moved = filesystem.mkdirs(target_path.getParent()) and filesystem.rename(
            source_path, target_path
        )
    except Py4JJavaError as exc:
        raise move_error from exc
    if not moved:
        # On file systems with atomic rename, the rename fails if a concurrent writer created the target first.
        raise FileExistsError(target) if filesystem.exists(target_path) else move_error


def move_all(
    spark: SparkSession, moves: Iterable[tuple[str, str]], missing_ok: bool = False
) -> int:
    """Run :func:`move` concurrently on lazily consumed (source, target) pairs, and return the number of pairs.

    With ``missing_ok``, sources that no longer exist are skipped.
    """

    def move_one(pair: tuple[str, str]) -> None:
        try:
            move(spark, *pair)
        except OSError:
            if not missing_ok or exists(spark, pair[0]):
                raise

    with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
        return sum(
            len(list(pool.map(move_one, batch)))
            for batch in batched(moves, CONCURRENT_MOVES)
        )


def move_into(spark: SparkSession, sources: Mapping[str, str], folder: str) -> None:
    """Move files into ``folder`` on the same file system. ``sources`` maps each file to its relative target path."""
    move_all(
        spark,
        (
            (source, f"{folder}/{relative_path}")
            for source, relative_path in sources.items()
        ),
    )


class TempDirectory:
    """A uniquely named temporary directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = unique_name(prefix)
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._hadoop_path = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._hadoop_path)

    def __enter__(self) -> TempDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._filesystem.delete(self._hadoop_path, True)


@lru_cache(maxsize=16)
def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
