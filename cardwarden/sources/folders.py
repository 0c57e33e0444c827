"""Small control files and folder listings, accessed through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(str(location))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")

    def create(self) -> str:
        """Create the folder if it does not exist, and return its location."""
        self._fs.mkdirs(self._child(""))
        return self.location

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a text file, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        destination = self._child(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._child(source), destination
        ):
            error_type = FileExistsError if self._fs.exists(destination) else OSError
            raise error_type(f"cannot move {source} to {self.location}/{target}")

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits."""
        path = self._child(name)
        if self._fs.exists(path):
            raise FileExistsError(f"{self.location}/{name}")
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return f"{self.location}/{name}"
