"""File and directory helpers built on the Hadoop FileSystem API."""

import re
import uuid

from pyspark import SparkContext


def _resolve(sc: SparkContext, path: str):
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def qualify_path(sc: SparkContext, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every executor."""
    fs, hadoop_path = _resolve(sc, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(sc: SparkContext, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(sc, path)
    return fs.exists(hadoop_path)


def glob_paths(sc: SparkContext, directory: str, pattern: str) -> list[str]:
    """List the paths in `directory` that match a glob pattern."""
    fs, hadoop_path = _resolve(sc, f"{literal_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(sc: SparkContext, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve(sc, path)
    fs.mkdirs(hadoop_path)


def rename(sc: SparkContext, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _resolve(sc, path)
    if not fs.rename(hadoop_path, _resolve(sc, new_path)[1]):
        raise OSError(f"{path} couldn't be renamed to {new_path}")


class TemporaryFolder:
    """A temporary directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, sc: SparkContext, parent: str):
        self._system, self._location = _resolve(
            sc, f"{parent}/loadbay-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path: str = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
