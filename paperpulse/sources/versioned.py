"""A versioned Parquet table with atomic commits."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.operators.ranking import first_per_key
from paperpulse.sources.files import Location
from paperpulse.sources.workspace import unique_name

_COMMIT_MARKER = "_PUBLISHED"


class _Part(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class VersionedTable:
    """A merge-on-read table where each write goes to a new folder, committed by a marker file.

    An interrupted job leaves the previous version readable, and a new version can be computed from
    the one it replaces. Upserts store only the changed rows, which are merged on read until
    ``max_change_sets`` change sets accumulate and are compacted into a snapshot. Concurrent writers
    are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_change_sets: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_change_sets = max_change_sets

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.version for part in self._published()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        parts = self._parts_of(version)
        if not parts:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        snapshot_df = self.spark.read.parquet(parts[0].path)
        if len(parts) == 1:
            return snapshot_df
        changes_df = self.spark.read.parquet(*(part.path for part in parts[1:]))
        latest_df = first_per_key(changes_df, self.key, [F.desc("_version")]).drop(
            "_version"
        )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.unionByName(latest_df).select(*snapshot_df.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a full snapshot of the table."""
        self._publish(
            df, self.version() + 1 if version is None else version, "snapshot"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all matching rows. Its keys must be unique and non-null."""
        parts = self._parts_of(None)
        version = self.version() + 1 if version is None else version
        if not parts:
            self.replace(df, version)
            return
        changes_df = df.withColumn("_version", F.lit(version).cast("bigint"))
        self._publish(changes_df, version, "changes")
        if len(parts) >= self.max_change_sets:
            self.replace(self.read(), version)

    def superseded(self) -> list[str]:
        """Return the folders the latest version no longer needs, for a retention job to expire."""
        active_parts = self._parts_of(None)
        return [part.path for part in self._published() if part not in active_parts]

    def _publish(self, df: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:010d}_{unique_name(kind)}"
        df.write.parquet(folder)
        Location(self.spark, f"{folder}/{_COMMIT_MARKER}").touch()

    def _published(self) -> list[_Part]:
        parts = []
        for marker in Location(self.spark, f"{self.path}/*/{_COMMIT_MARKER}").matches():
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            version, kind, _ = folder.rsplit("/", 1)[-1].split("_")
            parts.append(_Part(int(version), kind == "snapshot", folder))
        return sorted(parts)

    def _parts_of(self, version: int | None) -> list[_Part]:
        """Return the latest snapshot and its subsequent change sets as of ``version``."""
        parts = [
            part
            for part in self._published()
            if version is None or part.version <= version
        ]
        start = max(
            (index for index, part in enumerate(parts) if part.is_snapshot), default=0
        )
        return parts[start:]
