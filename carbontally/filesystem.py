"""Small-file I/O through the Hadoop FileSystem API, supporting any URI that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def data_files(self) -> dict[str, str]:
        """Recursively list the files Spark would read, mapping each URI to ``size:mtime``."""
        files = {}
        for status in self._fs.listStatus(self._path):
            uri = status.getPath().toString()
            if uri.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files |= Location(self.spark, uri).data_files()
            else:
                files[uri] = f"{status.getLen()}:{status.getModificationTime()}"
        return files

    def size(self) -> int:
        """Return the total size in bytes, or 0 if the path does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the URI, file count, total size and modification time."""
        summary = self._fs.getContentSummary(self._path)
        mtime = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{self.uri}:{summary.getFileCount()}:{summary.getLength()}:{mtime}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")

    def move_to(self, target: "Location") -> None:
        """Rename this path, or merge its data files into ``target`` if that directory exists."""
        if not target.exists():
            self._fs.mkdirs(target._path.getParent())
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"Could not move {self.uri} to {target.uri}")
        elif self._fs.getFileStatus(self._path).isFile():
            raise FileExistsError(target.uri)
        else:
            for name in self.children():
                if not name.startswith(("_", ".")):
                    child = Location(self.spark, f"{self.uri}/{name}")
                    child.move_to(Location(self.spark, f"{target.uri}/{name}"))


class ManagedFolder(Location):
    """A directory with a unique random name. The library never deletes any other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class ScratchFolder(ManagedFolder):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "carbontally")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
