"""File system operations that Spark's DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        children = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        if not children:
            return []
        # Fetch all paths as a single string, "{path,path}", to avoid three JVM calls per entry.
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(children)
        return f",{listing[1:-1]}".split(f",{children[0].getParent()}/")[1:]

    def rename_to(self, target: HadoopPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.create()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def _class(self, name: str):
        return getattr(self._jvm, name)
