"""Directories and small metadata files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API, on local disk or in an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return (
            self._files.exists(self._path)
            and self._files.getFileStatus(self._path).isFile()
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """List entry names, skipping those that Spark treats as hidden (``_`` or ``.`` prefix)."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def write_note(self, name: str, lines: list[str]) -> None:
        """Write text lines to a small metadata file, overwriting it if it exists."""
        stream = self._files.create(self._path_class(self._path, name), True)
        try:
            stream.write("\n".join([str(len(lines)), *lines, ""]).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> list[str] | None:
        """Return a metadata file's lines, or None if it is missing or only partially written."""
        if not self.has(name):
            return None
        stream = self._files.open(self._path_class(self._path, name))
        try:
            header, *lines = (
                bytes(stream.readAllBytes()).decode(errors="replace").split("\n")
            )
        finally:
            stream.close()
        return lines[:-1] if header == str(len(lines) - 1) else None
