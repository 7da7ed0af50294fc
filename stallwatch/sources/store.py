"""Versioned Parquet store for the tables that incremental jobs persist between runs.

Every write goes to a new folder. Publishing adds a small JSON manifest to ``_versions`` that lists the folders of all
tables, so an interrupted job leaves the previous version intact. Files are never overwritten or deleted.

Tables that are updated by key are partitioned into hash buckets, and only the buckets containing the given keys are
read or written. Other rows in those buckets are skipped or copied without a shuffle.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stallwatch.folders import Folder
from stallwatch.operators.combine import create_empty_df
from stallwatch.operators.sieve import prefilter_by_keys
from stallwatch.operators.skew import lookup

# Bucket count for new tables. Aim for a few hundred MB per bucket.
BUCKETS_SETTING = "spark.stallwatch.buckets"
DEFAULT_BUCKETS = 16

# Each patch adds a file to its bucket. After this many patches, the next one compacts the bucket.
_MAX_PATCHES = 3

_VERSION_FOLDER_PATTERN = re.compile(r"v\d+-[0-9a-f]{12}")


@dataclass
class _TableMetadata:
    """A table's manifest entry. ``parts`` maps each bucket or appended batch to its folder, relative to the store.

    ``patches`` counts the updates to each bucket since its last compaction.
    """

    schema: dict
    parts: dict[str, str]
    bucket_by: str | None
    buckets: int
    patches: dict[str, int] = field(default_factory=dict)

    def bucket(self) -> Column:
        return pmod(xxhash64(self.bucket_by), lit(self.buckets))


class Store(Mapping[str, DataFrame]):
    """A snapshot of the tables in an output folder, as of the latest version when the store was opened.

    Writes are visible to this instance immediately, and to other readers after :meth:`publish`; previously read
    DataFrames are unaffected. A store supports one writer at a time: publishing fails if another published first.

    Attributes:
        version: the published version of this snapshot, or 0 for a new store.
        notes: the metadata passed to :meth:`publish`, such as the last batch that a stream applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = Folder(spark, self.folder.path_of("_versions"))
        latest_file = self._versions.last_match("*.json")
        manifest = (
            json.loads(self._versions.read_text(latest_file)) if latest_file else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name, self._tables[name].parts)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def read(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, using a null-safe semi join. ``keys`` must include the bucket column."""
        return lookup(self.candidates(name, keys), keys, keys.columns, "left_semi")

    def candidates(self, name: str, keys: DataFrame) -> DataFrame:
        """Like :meth:`read`, but may return a few false positives. Saves a shuffle when a join follows anyway."""
        return prefilter_by_keys(
            self._scan(name, self._buckets_of(name, keys)), keys
        ).candidates

    def replace(
        self, name: str, rows: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return the stored result."""
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        table = _TableMetadata(rows.schema.jsonValue(), {}, bucket_by, num_buckets)
        table.parts = self._write(name, table, rows)
        self._tables[name] = table
        return self[name]

    def branch(self, name: str, source: str, columns: Sequence[str]) -> None:
        """Create a shallow clone of ``source`` with only ``columns``, which must include the bucket column.

        The two tables share files until either changes.
        """
        schema = self[source].select(*columns).schema.jsonValue()
        self._tables[name] = _TableMetadata(
            **asdict(self._tables[source]) | {"schema": schema}
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to an unbucketed table, creating it if it does not exist."""
        if name in self:
            self._tables[name].parts |= self._write(name, self._tables[name], rows)
        else:
            self.replace(name, rows)

    def overwrite(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Replace the stored rows matching ``keys`` with ``rows``, each of which must match one of ``keys``.

        If the table does not exist, it is created and bucketed by the first column of ``keys``.
        """
        if name not in self:
            self.replace(name, rows, keys.columns[0])
        elif affected_buckets := self._buckets_of(name, keys):
            table = self._tables[name]
            existing_df = self._scan(name, affected_buckets)
            updates_df = rows.select(
                *(
                    col(column.name).cast(column.dataType)
                    for column in existing_df.schema
                )
            )
            candidates_df, unmatched_df = prefilter_by_keys(existing_df, keys)
            patch_df = lookup(candidates_df, keys, keys.columns, "left_anti").union(
                updates_df
            )
            patch_counts = {
                part: table.patches.get(part, 0) + 1 for part in affected_buckets
            }
            if max(patch_counts.values()) <= _MAX_PATCHES:
                new_parts = self._write(name, table, patch_df, in_place=unmatched_df)
            else:
                new_parts = self._write(name, table, patch_df.union(unmatched_df))
                patch_counts = dict.fromkeys(affected_buckets, 0)
            table.patches |= patch_counts
            table.parts = {
                part: folder
                for part, folder in table.parts.items()
                if part not in affected_buckets
            } | new_parts

    def upsert(self, name: str, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert or replace rows by key. ``rows`` is evaluated several times, so it should be cheap to compute."""
        self.overwrite(name, rows.select(*key_columns), rows)

    def forget(self, *names: str) -> None:
        """Drop these tables from the next version, without deleting their files."""
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }

    def publish(self, **notes: object) -> None:
        """Atomically commit all writes since the last version, together with ``notes``."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes | notes,
            "tables": {name: asdict(self._tables[name]) for name in self},
        }
        self._versions.write_once(
            f"{manifest['version']:012d}.json", json.dumps(manifest).encode()
        )
        self.version, self.notes = manifest["version"], manifest["notes"]

    def locations(self, name: str) -> list[str]:
        """Return a table's current data folders, which any Parquet reader can open."""
        return [
            self.folder.path_of(folder) for folder in self._tables[name].parts.values()
        ]

    def unused_locations(self) -> list[str]:
        """Return folders orphaned by old versions or aborted runs. Safe to delete while no job or reader is active."""
        version_dirs = [
            f"{name}/{entry}"
            for name in self
            for entry in self.folder.names(name)
            if _VERSION_FOLDER_PATTERN.fullmatch(entry)
        ]
        data_dirs = [
            folder
            for version_dir in version_dirs
            for folder in self._buckets_in(version_dir).values() or [version_dir]
        ]
        in_use = {
            folder for table in self._tables.values() for folder in table.parts.values()
        }
        return [
            self.folder.path_of(folder) for folder in data_dirs if folder not in in_use
        ]

    def _buckets_of(self, name: str, keys: DataFrame) -> set[str]:
        return {
            f"_bucket={row[0]}"
            for row in keys.select(self._tables[name].bucket()).distinct().collect()
        }

    def _buckets_in(self, folder: str) -> dict[str, str]:
        return {
            entry: f"{folder}/{entry}"
            for entry in self.folder.names(folder)
            if entry.startswith("_bucket=")
        }

    def _write(
        self,
        name: str,
        table: _TableMetadata,
        rows: DataFrame,
        in_place: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write ``rows`` to a new folder and return the new parts.

        ``in_place`` rows come directly from the table's files, so they are already bucketed and skip the shuffle.
        """
        folder = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        if not table.bucket_by:
            rows.write.parquet(self.folder.path_of(folder))
            return {str(len(table.parts)): folder}
        # Rebalance to avoid small files while still splitting skewed buckets across tasks.
        output_df = rows.withColumn("_bucket", table.bucket()).hint(
            "rebalance", "_bucket"
        )
        if in_place is not None:
            output_df = output_df.union(in_place.withColumn("_bucket", table.bucket()))
        output_df.write.parquet(self.folder.path_of(folder), partitionBy="_bucket")
        return self._buckets_in(folder)

    def _scan(self, name: str, parts: Iterable[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        paths = [
            self.folder.path_of(table.parts[part])
            for part in sorted(parts)
            if part in table.parts
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )
