"""Basic file operations on any Hadoop-compatible file system that the cluster can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def unlisted_files(self) -> list[tuple[str, int, int]]:
        """Return the name, length and modification time (ms) of the folder's files that Spark's file sources skip."""
        skipped_files = []
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            length = entry.getLen()
            if (
                not length or (name.startswith("_") and "=" not in name)
            ) and entry.isFile():
                skipped_files.append((name, length, entry.getModificationTime()))
        return skipped_files

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def create(self) -> None:
        """Create the folder, failing if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)
