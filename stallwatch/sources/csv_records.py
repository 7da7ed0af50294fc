"""Parse, validate and cast CSV records using only built-in Spark expressions.

Files are comma-separated with a header row, LF or CRLF line endings, and an optional BOM and trailing newline. Quoted
fields may contain commas, line breaks and doubled quotes. Empty lines are skipped, empty fields are null, and
whitespace is not trimmed.

Each record is a row with ``file_name``, ``target_table``, the file's ``header``, ``record_number``, ``record_text`` and
``fields``, which may be null if the field count is wrong. The header is record 0, so every file has at least one row.
Data records have consecutive positive numbers within each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
    zip_with,
)

from stallwatch.functions.exact import MONEY
from stallwatch.operators.skew import lookup
from stallwatch.sources.schemas import (
    CATEGORY_LOOKUP,
    INTEGER,
    RAW_TABLES,
    REJECTED_RECORDS,
    TIMESTAMP,
)

# Possessive quantifiers never backtrack, so these run in linear time and constant stack on fields of any length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BOM_PATTERN = r"\A\uFEFF"

# Required format per type. A cast alone would also accept padding, exponents, partial dates and fractions of a cent.
_TYPE_PATTERNS = {
    INTEGER: r"[+-]?\d+",
    MONEY: r"[+-]?(?=\.?\d)\d*(?:\.\d{0,2}0*)?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def parse_csv_texts(files: DataFrame) -> DataFrame:
    """Parse records from exports stored in a ``file_text`` column, which Spark's CSV reader cannot read."""
    records = regexp_extract_all(
        regexp_replace("file_text", _BOM_PATTERN, ""), lit(_RECORD_PATTERN), 0
    )
    return (
        files.select("file_name", "target_table", records.alias("records"))
        .withColumn("header", _split_fields(get("records", 0)))
        .select("file_name", "target_table", "header", posexplode_outer("records"))
        .withColumnsRenamed({"pos": "record_number", "col": "record_text"})
        .fillna({"record_number": 0})
        .withColumn("fields", _split_fields(col("record_text")))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each record, adding either ``values`` (strings in table column order) or a ``reject_reason``.

    Columns are matched by name: extra columns are ignored and missing columns are null. Only the category lookup
    requires an exact header match. ``record_text`` is kept only for rejected records.
    """
    table = col("target_table")
    header = col("header")
    column_names = _lookup_by_target_table(
        {name: schema.names for name, schema in RAW_TABLES.items()}
    )
    column_types = _lookup_by_target_table(
        {
            name: [c.dataType.simpleString() for c in schema]
            for name, schema in RAW_TABLES.items()
        }
    )

    def get_field(name: Column) -> Column:
        return get("fields", array_position(header, name).cast("int") - 1)

    first_invalid_index = (
        array_position(
            zip_with("values", column_types, _is_invalid_for_type), True
        ).cast("int")
        - 1
    )
    reason = (
        when(column_names.isNull(), "unknown table")
        .when(
            (table == CATEGORY_LOOKUP) & ~header.eqNullSafe(column_names),
            "wrong header",
        )
        .when(is_header(), None)
        .when(
            ~array_size("fields").eqNullSafe(array_size(header)),
            "wrong number of fields",
        )
        .otherwise(concat(lit("unreadable "), get(column_names, first_invalid_index)))
    )
    return (
        records.withColumn(
            "values",
            transform(
                transform(column_names, get_field), lambda text: when(text != "", text)
            ),
        )
        .withColumn("reject_reason", reason)
        .select(
            "file_name",
            "target_table",
            col("record_number").cast("bigint"),
            "reject_reason",
            when(is_rejected(), col("record_text")).alias("record_text"),
            when(is_loaded(), col("values")).alias("values"),
        )
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records of a materialized ``validated_df``, numbered per file from 1 after the header."""
    file_offsets = (
        validated_df.filter(~is_header())
        .groupBy("file_name")
        .agg(F.min("record_number").alias("first"))
    )
    record_number = when(is_header(), 0).otherwise(
        col("record_number") - col("first") + 1
    )
    rejected_df = lookup(
        validated_df.filter(is_rejected()), file_offsets, "file_name", "left"
    )
    return rejected_df.withColumn("record_number", record_number).select(
        *REJECTED_RECORDS.names
    )


def typed_columns(table: str) -> list[Column]:
    """Return expressions that cast the ``values`` of validated records to a raw table's schema."""
    return [
        get("values", i).cast(column.dataType).alias(column.name)
        for i, column in enumerate(RAW_TABLES[table])
    ]


def is_header() -> Column:
    return col("record_number") == 0


def is_rejected() -> Column:
    return col("reject_reason").isNotNull()


def is_loaded() -> Column:
    return ~is_header() & ~is_rejected()


def join_fields(fields: Column) -> Column:
    """Serialize ``fields`` as a CSV record, quoting only where needed."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(record, ",")
    )


def _lookup_by_target_table(items_by_table: dict[str, list[str]]) -> Column:
    """Return the list for the row's ``target_table`` as an array column."""
    return coalesce(
        *(
            when(col("target_table") == name, lit(items))
            for name, items in items_by_table.items()
        )
    )


def _is_invalid_for_type(value: Column, type_name: Column) -> Column:
    """Return true if ``value`` is invalid for its type, and false or null otherwise."""
    type_checks = [
        when(
            type_name == dtype.simpleString(),
            ~value.rlike(rf"\A{pattern}\z") | value.try_cast(dtype).isNull(),
        )
        for dtype, pattern in _TYPE_PATTERNS.items()
    ]
    return value.isNotNull() & coalesce(*type_checks)
