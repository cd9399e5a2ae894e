"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)
