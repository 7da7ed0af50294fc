"""Read CSV exports from a folder.

The folder contains either an archive, ``landing_files.parquet``, or CSV files whose relative path starts with their
table name, such as ``sellers.csv``, ``order_items_0042.csv.gz`` or ``order_items/2018-03.csv``.

Files of any size use Spark's CSV reader. Since fields may contain line breaks, files are not splittable: a single task
streams each file, one record at a time. Spark's reader drops NUL characters inside quotes.
"""

from __future__ import annotations

import csv
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    instr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
    xxhash64,
)

from stallwatch.concurrency import run_concurrently
from stallwatch.folders import Folder
from stallwatch.operators.combine import union_by_name
from stallwatch.sources.csv_records import join_fields, parse_csv_texts
from stallwatch.sources.schemas import RAW_TABLES
from stallwatch.sources.tables import (
    get_file_versions,
    list_table_files,
    read_tables,
    create_stream_reader,
    read_table_stream,
)

_ARCHIVE_TABLE = "landing_files"
_CSV_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz}",
}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Line separator auto-detection would also rewrite CRLF inside quotes, so split on LF and strip the trailing CR later.
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "misshapen",
}


class _HeaderLayout(NamedTuple):
    """Files that share a header. ``starts_blank`` is true if a line containing only a CR precedes the header."""

    header: list[str]
    starts_blank: bool
    paths: list[str]


class Exports:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._is_archive = self._folder.has(f"{_ARCHIVE_TABLE}.parquet")

    def files(self) -> DataFrame:
        """Return one row per export, with ``file_name``, ``target_table`` and the columns :meth:`records` needs."""
        if self._is_archive:
            return read_tables(self._spark, self._folder.path)[_ARCHIVE_TABLE]
        return self._listing().select(*self._origin(), "_metadata.file_path")

    def watch(self) -> DataFrame:
        """Return a streaming DataFrame of incoming exports, with the same columns as :meth:`files`."""
        if self._is_archive:
            return read_table_stream(self._spark, self._folder.path, _ARCHIVE_TABLE)
        listing = create_stream_reader(self._spark).load(
            self._folder.path, "binaryFile", _LISTING_SCHEMA, **_CSV_LISTING_OPTIONS
        )
        return listing.select(*self._origin(), "_metadata.file_path")

    def versions(self) -> DataFrame:
        """Return the CSV or archive file versions. See :func:`~stallwatch.sources.tables.get_file_versions`."""
        if self._is_archive:
            return list_table_files(self._spark, self._folder.path, [_ARCHIVE_TABLE])
        return get_file_versions(self._listing())

    def records(self, files: DataFrame) -> DataFrame:
        """Read a subset of :meth:`files` into the record format defined in :mod:`~stallwatch.sources.csv_records`."""
        if self._is_archive:
            return parse_csv_texts(files)
        layouts = self._layouts(
            [row.file_path for row in files.select("file_path").collect()]
        )
        headers = self._spark.createDataFrame(
            [(path, layout.header) for layout in layouts for path in layout.paths],
            "file_path string, header array<string>",
        )
        header_records = files.join(headers, "file_path", "left").withColumns(
            {
                "record_number": lit(0),
                "fields": col("header"),
                "record_text": join_fields(col("header")),
            }
        )
        return union_by_name(
            [header_records.drop("file_path"), *map(self._further_records, layouts)]
        )

    def _layouts(self, paths: list[str]) -> list[_HeaderLayout]:
        """Group files by a hash of their header line, since Spark applies one schema to all files in a read."""
        line = col("value")
        lines = self._spark.read.text(list(map(_escape_glob, paths)), lineSep="\n")
        lines = lines.filter(
            (col("_metadata.file_block_start") == 0) & (line != "")
        ).select(
            "_metadata.file_path", line, monotonically_increasing_id().alias("position")
        )
        header_signatures = lines.groupBy("file_path").agg(
            min_by(xxhash64(line), when(line != "\r", col("position"))),
            min_by(line == "\r", "position"),
        )
        groups: dict[tuple[int, bool], list[str]] = {}
        for path, header_hash, starts_blank in header_signatures.collect():
            if header_hash is not None:
                groups.setdefault((header_hash, starts_blank), []).append(path)
        headers = run_concurrently(
            self._spark, [group[0] for group in groups.values()], self._header
        )
        return [
            _HeaderLayout(headers[group[0]], starts_blank, group)
            for (_, starts_blank), group in groups.items()
        ]

    def _header(self, path: str) -> list[str]:
        [first_field], header_text = self._rows([path], width=1, header=False).first()
        return (
            [first_field or ""]
            if header_text is None
            else next(csv.reader([header_text.lstrip("\ufeff\n")]))
        )

    def _further_records(self, layout: _HeaderLayout) -> DataFrame:
        df = self._rows(layout.paths, len(layout.header), header=True)
        header = lit(layout.header)
        if layout.starts_blank:
            df = df.filter(join_fields(col("fields")) != join_fields(header))
        return df.select(
            *self._origin(),
            header.alias("header"),
            (monotonically_increasing_id() + 1).alias("record_number"),
            when(col("misshapen").isNull(), col("fields")).alias("fields"),
            coalesce(btrim("misshapen", lit("\r\n")), join_fields(col("fields"))).alias(
                "record_text"
            ),
        )

    def _rows(self, paths: list[str], width: int, header: bool) -> DataFrame:
        """Read each record's ``fields``. If the field count is not ``width``, ``misshapen`` holds the raw text."""
        field_names = [f"field{i}" for i in range(width)]
        schema = ", ".join(f"{name} string" for name in [*field_names, "misshapen"])
        df = self._spark.read.csv(
            list(map(_escape_glob, paths)), schema, header=header, **_CSV_READ_OPTIONS
        )
        is_blank = col(field_names[0]).eqNullSafe("\r") & (
            coalesce("misshapen", lit("")) == ""
        )
        fields = array(*field_names[:-1], regexp_replace(field_names[-1], r"\r\z", ""))
        return df.filter(~is_blank).select(fields.alias("fields"), "misshapen")

    def _listing(self) -> DataFrame:
        return self._spark.read.load(
            self._folder.path, "binaryFile", **_CSV_LISTING_OPTIONS
        )

    def _origin(self) -> list[Column]:
        """Return columns for the source file's relative path and its target table ('' if no table matches)."""
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        prefix = f"{self._folder.absolute_path()}/"
        name = substr(path, instr(path, prefix) + len(prefix))
        return [
            name.alias("file_name"),
            regexp_extract(name, f"^({'|'.join(RAW_TABLES)})", 1).alias("target_table"),
        ]


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(uri))
