"""Hadoop FileSystem helpers for inspecting paths and managing marker files."""

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the sizes in bytes of the files under this directory that match a glob pattern."""
        return [
            status.getLen()
            for status in self._system.globStatus((self / pattern)._path) or ()
        ]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small text file, or return an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not already exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot create {target.path}")

    def add_file(self, name: str, text: str) -> None:
        """Atomically add a file to this directory so that readers never see a partial write."""
        temp_file = self / f"_{name}"
        temp_file.write_text(text)
        temp_file.move_to(self / name)


class OwnFolder(Location):
    """A directory created and owned by this object. Only owned directories can be removed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self, first: str) -> None:
        """Delete the completion marker named by ``first``, then the rest of the directory."""
        self._system.delete((self / first)._path, False)
        self._system.delete(self._path, True)
