"""Versioned Parquet tables that a failed write cannot corrupt.

Plain Parquet cannot be updated in place, so each version is written as a full snapshot to a new directory under
`data/`. A numbered commit file is then published under `_commits/`. It references that directory and stores the
job's state, so data and state are committed atomically. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.operators.schema import union_widened
from feedlake.sources.storage import Folder

State = Mapping[str, object]

# Scans split files only at row group boundaries. Small row groups let many tasks rewrite a single task's output.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """Metadata for a table version. Version 0 represents a table with no commits.

    `folder` is a relative path for data written by the table itself, so that the table can be relocated.
    """

    number: int = 0
    folder: str | None = None
    schema: dict | None = None
    state: State = field(default_factory=dict)


def _commit_path(version_number: int) -> str:
    return f"_commits/{version_number:012d}.json"


class VersionedTable:
    """A table pinned to its latest version when opened, and advanced only by commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self.version = self._newest_version()

    def _newest_version(self) -> Version:
        def is_missing(version_number: int) -> bool:
            return not self._folder.has(_commit_path(version_number))

        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            Version(**json.loads(self._folder.read_text(_commit_path(latest))))
            if latest
            else Version()
        )

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.version.number > 0

    def location(self) -> str:
        """Return this version's Parquet path. Other directories under `data/` are earlier versions or failed writes."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        data_dir = self.version.folder
        return f"{self.path}/{data_dir}" if data_dir.startswith("data/") else data_dir

    def read(self) -> DataFrame:
        """Read this version in a single scan. Later commits do not affect the returned DataFrame."""
        location = self.location()
        return self.spark.read.schema(StructType.fromJson(self.version.schema)).parquet(
            location
        )

    def adopt(self, parquet_path: str, state: State | None = None) -> None:
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        if self.exists:
            raise FileExistsError(f"There is a table at {self.path} already")
        schema = self.spark.read.parquet(parquet_path).schema
        self._commit(
            Folder(self.spark, parquet_path).address, schema.jsonValue(), state
        )

    def replace(self, df: DataFrame, state: State | None = None) -> None:
        """Write `df` as the next version. It may be derived from this table."""
        data_dir = f"data/{self.version.number + 1:012d}-{uuid.uuid4().hex}"
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self.path}/{data_dir}"
        )
        self._commit(data_dir, df.schema.jsonValue(), state)

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Union `df` with any existing rows, apply `combine` and commit the result as the next version."""
        self.replace(combine(union_widened(self.read(), df) if self.exists else df))

    def save_state(self, state: State) -> None:
        """Commit a new state without changing the data."""
        self._commit(self.version.folder, self.version.schema, state)

    def _commit(self, data_dir: str, schema: dict, state: State | None) -> None:
        version = Version(
            self.version.number + 1,
            data_dir,
            schema,
            self.version.state if state is None else state,
        )
        self._folder.make("_commits")
        self._folder.publish_text(
            _commit_path(version.number), json.dumps(asdict(version))
        )
        self.version = version


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the next version of the table at `path` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
