"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Its ``path`` is absolute and includes the scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(path)
        self.system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.system.makeQualified(raw_path)
        self.path = self.location.toString()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self.system.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self.system.mkdirs(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """List the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self.system.globStatus(self._entry(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self.system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a new file atomically. Return ``False`` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self.system.rename(temp_path, self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
