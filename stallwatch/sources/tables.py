"""Readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamReader

from stallwatch.sources.schemas import INPUT_TABLES

# Text formats fail fast on a malformed record or header. Use `csv_exports` for exports that may contain them.
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
}
FILE_FORMATS = tuple(_READ_OPTIONS)

# Maximum bytes of new files per micro-batch, which limits the work lost on failure.
BATCH_BYTES_SETTING = "spark.stallwatch.batchBytes"
DEFAULT_BATCH_BYTES = 64 << 30


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of tables opened on first access, so a job requires only the tables it reads."""

    def __init__(self, names: Collection[str], open_table: Callable[[str], DataFrame]):
        self._names, self._open_table = names, open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open_table(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> LazyTables:
    """Lazily read the input tables at ``<folder>/<table>.<format>``, each a file or a directory.

    Explicit schemas avoid a schema inference job. A table's file listing is fixed when it is opened, so all
    DataFrames derived from it see the same snapshot.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )

    def open_table(name: str) -> DataFrame:
        reader = spark.read.schema(INPUT_TABLES[name]).options(
            **_READ_OPTIONS[file_format]
        )
        return reader.load(f"{folder}/{name}.{file_format}", file_format)

    return LazyTables(INPUT_TABLES, open_table)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores files over a week older than the newest one, which can skip copied files.
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream of its existing files, followed by any new ones."""
    # The glob pattern allows the path to be either a single file or a directory.
    return (
        create_stream_reader(spark)
        .schema(INPUT_TABLES[name])
        .parquet(f"{folder}/{{{name}}}.parquet")
    )


def list_table_files(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> DataFrame:
    """List the file paths and versions of the given Parquet tables. See :func:`get_file_versions`."""
    return get_file_versions(
        spark.read.load([f"{folder}/{name}.parquet" for name in names], "binaryFile")
    )


def get_file_versions(files_df: DataFrame) -> DataFrame:
    """Return each file's ``path`` and a ``version`` that changes on rewrite, without reading file contents."""
    return files_df.select(
        "path", xxhash64("length", "modificationTime").alias("version")
    )


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint that changes when a row is inserted, deleted or updated."""
    count, digest = rows.agg(
        F.count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(28, 0)"))
    ).first()
    return f"{count} rows, digest {digest}"
