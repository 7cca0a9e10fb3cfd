"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage the session can write to.
"""

from __future__ import annotations

from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session is configured for. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """List the names of the immediate child files and folders in sorted order."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        jvm = self.spark._jvm
        entries = self._files.listStatus(self._location)
        paths = _java_class(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined = (
            _java_class(jvm, "scala.Predef").genericWrapArray(paths).mkString("//\n")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("//\n") if path)

    def make(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def make_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        folder = self / name
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.make().remove_at_exit()
        return folder

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on exit. Use only for folders this application created."""
        self._files.deleteOnExit(self._location)

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file inside the folder."""
        with closing(
            self._files.create(self._location.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file inside the folder."""
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
