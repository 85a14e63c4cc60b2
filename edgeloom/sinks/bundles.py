"""Groups of Parquet tables that are committed atomically.

A bundle is a folder with one subfolder per table and a manifest, which is written last to commit
it. A folder without a manifest is an incomplete write, and readers skip it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgeloom import files
from edgeloom.errors import GraphError, DataNotFoundError, TargetExistsError
from edgeloom.plans.combine import aggregate, union_labelled
from edgeloom.plans.parallel import map_concurrently

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Bundle:
    """A committed group of tables, with its metadata in ``facts``."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, dict]
    facts: Mapping[str, Any]

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        numbered_by: Mapping[str, str] | None = None,
        **facts: Any,
    ) -> Bundle:
        """Write the tables concurrently to a new folder, then write the manifest.

        ``partition_by`` optionally maps table names to a partition column.
        ``numbered_by`` optionally maps table names to an index column whose values are consecutive
        within each partition. ``facts["files"]`` then lists those tables' files in order, each with
        its ``name``, ``first`` index and number of ``rows``.
        """
        if files.list_names(spark, path):
            raise TargetExistsError(f"{path} isn't empty")

        def write_table(name: str) -> None:
            tables[name].write.parquet(
                f"{path}/{name}", partitionBy=(partition_by or {}).get(name)
            )

        map_concurrently(spark, write_table, tables)
        if numbered_by:
            facts["files"] = _list_ordered_files(spark, path, numbered_by)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        files.write_json(
            spark, f"{path}/{MANIFEST}", {"facts": facts, "schemas": schemas}
        )
        return cls(spark, path, schemas, facts)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Bundle:
        """Open the bundle stored at ``path``."""
        if not files.exists(spark, f"{path}/{MANIFEST}"):
            raise DataNotFoundError(f"nothing complete is stored at {path}")
        return cls(spark, path, **files.read_json(spark, f"{path}/{MANIFEST}"))

    def schema(self, name: str) -> StructType:
        """Return the schema of the named table."""
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        """Return a scan of the named table."""
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.path}/{name}")


def scan_bundles(bundles: Iterable[Bundle], name: str) -> DataFrame:
    """Return a single scan of the named table across all bundles that contain it."""
    matching_bundles = [bundle for bundle in bundles if name in bundle.schemas]
    if not matching_bundles:
        raise DataNotFoundError(f"no table {name} is stored")
    reader = matching_bundles[0].spark.read.schema(matching_bundles[0].schema(name))
    return reader.parquet(*(f"{bundle.path}/{name}" for bundle in matching_bundles))


def _list_ordered_files(
    spark: SparkSession, path: str, numbered_by: Mapping[str, str]
) -> dict[str, list[dict]]:
    indices_by_table = {
        table: spark.read.schema(f"{index_col} bigint")
        .parquet(f"{path}/{table}")
        .selectExpr("_metadata.file_name AS name", f"{index_col} AS number")
        for table, index_col in numbered_by.items()
    }
    file_ranges = aggregate(
        union_labelled("table", indices_by_table),
        ["table", "name"],
        first="min(number)",
        last="max(number)",
        rows="count(*)",
    )
    files_by_table = {table: [] for table in numbered_by}
    for table, name, first, last, row_count in sorted(
        file_ranges.collect(), key=lambda row: row["first"]
    ):
        if last - first + 1 != row_count:
            raise GraphError(
                f"file {name} of table {table} doesn't hold consecutive rows"
            )
        files_by_table[table].append({"name": name, "first": first, "rows": row_count})
    return files_by_table


class VersionedBundleStore:
    """A folder of versioned bundles. Concurrent writers are not supported.

    Publishing never modifies an earlier version, so an interrupted write leaves the latest
    committed version readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[int, Bundle] = {}

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        **facts: Any,
    ) -> Bundle:
        """Write the next version."""
        version = max(self._numbers(), default=0) + 1
        self._opened[version] = Bundle.write(
            self.spark,
            self._path(version),
            tables,
            partition_by,
            version=version,
            **facts,
        )
        return self._opened[version]

    def version(self, version: int) -> Bundle:
        """Return the bundle for a committed version."""
        if version not in self._opened:
            self._opened[version] = Bundle.open(self.spark, self._path(version))
        return self._opened[version]

    def is_empty(self) -> bool:
        """Return whether the store has no committed versions."""
        return next(self.newest_first(), None) is None

    def latest(self) -> Bundle:
        """Return the latest committed version."""
        for bundle in self.newest_first():
            return bundle
        raise DataNotFoundError(f"nothing complete is stored at {self.root}")

    def newest_first(self, before_version: int | None = None) -> Iterator[Bundle]:
        """Lazily open committed versions, newest first, optionally below ``before_version``."""
        versions = reversed(
            self._numbers() if before_version is None else range(1, before_version)
        )
        return map(self.version, filter(self._is_complete, versions))

    def history(self) -> list[Bundle]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.root)
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _is_complete(self, version: int) -> bool:
        manifest_path = f"{self._path(version)}/{MANIFEST}"
        return version in self._opened or files.exists(self.spark, manifest_path)

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"
