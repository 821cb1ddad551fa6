"""File system helpers that use the Hadoop API to support any storage Spark can write to."""

from pyspark.sql import SparkSession


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's folder name for a partition, with special characters escaped."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


class Location:
    """A file or folder on one of the session's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths."""
        statuses = self._system.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._system.deleteOnExit(self._path)
