"""Table stores backed by a folder of Parquet tables or a database in the Spark catalog."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgeloom import files
from edgeloom.errors import TargetExistsError
from edgeloom.functions.names import quoted
from edgeloom.plans.parallel import map_concurrently


@dataclass(frozen=True)
class TableStore(ABC):
    """Named tables that can be read, created and appended to, but never overwritten."""

    spark: SparkSession

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        """Write the rows using the given Spark save mode."""

    def create(self, tables: Mapping[str, DataFrame]) -> None:
        """Create new tables concurrently. If any of them already exists, nothing is written."""
        existing_names = [name for name in tables if self.exists(name)]
        if existing_names:
            raise TargetExistsError(f"table {', '.join(existing_names)} already exists")
        map_concurrently(
            self.spark,
            lambda name: self._write(name, tables[name], "errorifexists"),
            tables,
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows matching the table's schema as new files; existing files are untouched."""
        self._write(name, rows, "append")


@dataclass(frozen=True)
class FolderTables(TableStore):
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    folder: str

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self._path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        rows.write.mode(mode).parquet(self._path(name))

    def _path(self, name: str) -> str:
        if "/" in name:
            raise ValueError(f"a table name can't hold a slash: {name}")
        return f"{self.folder}/{name}.parquet"


@dataclass(frozen=True)
class DatabaseTables(TableStore):
    """Tables stored in one database of the session catalog."""

    database: str = "default"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def _write(self, name: str, rows: DataFrame, mode: str) -> None:
        if mode == "append":
            rows.write.insertInto(self._qualified(name))
        else:
            rows.write.mode(mode).saveAsTable(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"
