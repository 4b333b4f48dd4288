"""File utilities for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the names of the entries in a subfolder."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def urls_under(self, name: str) -> list[str]:
        """Recursively list the file URLs under a subfolder, in sorted order."""
        urls = []
        for status in self._files.listStatus(self._child(name)):
            path = status.getPath()
            urls += (
                self.urls_under(f"{name}/{path.getName()}")
                if status.isDirectory()
                else [path.toUri().toString()]
            )
        return sorted(urls)

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. Raises `FileExistsError` if a conflict is detected."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        temp_path = self._child(temp_name)
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder under `parent`, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/ledgerlake-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def discard(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
