"""Small-file I/O through the Hadoop FileSystem API, supporting any URI that Spark can read."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

# Prefix for in-progress writes. Spark ignores files and directories whose names start with an underscore.
STAGING_PREFIX = "_draft-"


def join_path(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


class SharedPath:
    """A file or directory on a file system shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid a Py4J call per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write this file atomically. Raises ``FileExistsError`` if it already exists."""

        def write(staging_path: str) -> None:
            stream = self.file_system.create(
                SharedPath(self._spark, staging_path).path, False
            )
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        if not self.create_once(write):
            raise FileExistsError(self.path.toString())

    def create_once(self, write: Callable[[str], object]) -> bool:
        """Atomically create this file or directory unless it exists. Returns whether it was created.

        ``write`` populates a sibling staging path that readers ignore, which is then renamed to this path.
        """
        if self.exists():
            return False
        staging_path = self._java("org.apache.hadoop.fs.Path")(
            self.path.getParent(), STAGING_PREFIX + uuid4().hex
        )
        write(staging_path.toString())
        if self.exists() or not self.file_system.rename(staging_path, self.path):
            raise OSError(f"could not create {self.path.toString()}")
        return True
