"""Directory operations on any Hadoop-compatible file system. This module never deletes data."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Minimal Hadoop FileSystem wrapper used by tables and run folders."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, since the catalog resolves relative paths differently."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> set[str]:
        """List entry names, excluding those Spark ignores. Empty if the directory is missing."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return {
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "_."
        }

    def make(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {folder}")

    def move(self, source: str, target: str) -> None:
        """Move a directory to ``target``, which must not exist yet."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")
