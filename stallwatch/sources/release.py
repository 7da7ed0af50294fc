"""Publish Parquet tables for downstream consumers, with names and paths that are stable across runs."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwatch.concurrency import run_concurrently
from stallwatch.folders import Folder

_MANIFEST_FILE = "_release.json"


class Release(Mapping[str, DataFrame]):
    """A set of tables at ``<output_dir>/<name>/<table>.parquet`` that is replaced as a unit.

    The layout matches a data folder, so both queries and reporting tools can read from ``path``. New tables are staged
    in a folder under ``_drafts``, which :meth:`publish` renames into place. The previous release moves to
    ``_replaced``; nothing is deleted. A job that stops before publishing leaves the published tables unchanged.

    Attributes:
        version: the number of times the release has been published.
        notes: the metadata last passed to :meth:`publish`.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.spark = spark
        self._folder = Folder(spark, output_dir)
        self._name = name
        self.path = self._folder.path_of(name)
        self._open()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Release:
        """Open the published release at ``path``."""
        output_dir, name = posixpath.split(path.rstrip("/"))
        release = cls(spark, output_dir or ".", name)
        if not release.version:
            raise FileNotFoundError(f"nothing is published at {path}")
        return release

    def __getitem__(self, table: str) -> DataFrame:
        return self._read(self._name, table, self._schemas[table])

    def __contains__(self, table: object) -> bool:
        return table in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._schemas))

    def __len__(self) -> int:
        return len(self._schemas)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to the draft and read it back. The result is readable until the draft is published."""
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.parquet(
            self._folder.path_of(f"{self._draft}/{table}.parquet"),
            partitionBy=list(partition_by),
        )
        self._drafted[table] = df.schema.jsonValue()
        return self._read(self._draft, table, self._drafted[table])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently with :meth:`write`."""
        return run_concurrently(
            self.spark, tables, lambda table: self.write(table, tables[table])
        )

    def publish(self, **notes: object) -> None:
        """Replace all published tables with the draft. An existing folder that is not a release is left untouched."""
        manifest = {
            "version": self.version + 1,
            "notes": notes,
            "tables": self._drafted,
        }
        self._folder.write_once(
            f"{self._draft}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
        )
        if self.version:
            self._folder.create("_replaced")
            self._folder.move(
                self._name,
                f"_replaced/{self._name}-v{self.version}-{uuid.uuid4().hex[:12]}",
            )
        self._folder.move(self._draft, self._name)
        self._open()

    def _open(self) -> None:
        manifest_path = f"{self._name}/{_MANIFEST_FILE}"
        manifest = (
            json.loads(self._folder.read_text(manifest_path))
            if self._folder.has(manifest_path)
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._schemas: dict[str, dict] = manifest.get("tables", {})
        self._draft, self._drafted = f"_drafts/{self._name}-{uuid.uuid4().hex[:12]}", {}

    def _read(self, folder: str, table: str, schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        df = self.spark.read.schema(schema).parquet(
            self._folder.path_of(f"{folder}/{table}.parquet")
        )
        return df.select(*schema.names)
