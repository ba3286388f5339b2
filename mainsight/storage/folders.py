"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, relative_path: str) -> bool:
        return self._files.exists(self._below(relative_path))

    def file_count(self) -> int:
        """Count files recursively, including hidden and empty ones."""
        return self._files.getContentSummary(self._root).getFileCount()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern. Both the pattern and the paths are relative to this folder."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        matches = self._files.globStatus(self._path_class(f"{escaped_root}/{pattern}"))
        if matches is None:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path.removeprefix(f"{self.uri}/") for path in listing.splitlines()]

    def create_file(self, relative_path: str, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._below(relative_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._below(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _below(self, relative_path: str):
        return self._path_class(self._root, relative_path)
