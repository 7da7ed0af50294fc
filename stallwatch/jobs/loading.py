"""Load CSV exports into typed tables, with a quarantine table and a per-file load report."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stallwatch.functions.exact import coalesce_zero
from stallwatch.operators.combine import union_by_name
from stallwatch.operators.skew import lookup
from stallwatch.scratch import temporary
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.csv_records import (
    validate_records,
    is_header,
    is_loaded,
    is_rejected,
    get_rejected_records,
    typed_columns,
)
from stallwatch.sources.release import Release
from stallwatch.sources.schemas import KEYED_TABLES, RAW_TABLES, get_primary_key

QUARANTINE = "quarantine"
LOAD_REPORT = "load_report"


def load_exports(exports: Exports, tables: Collection[str], release: Release) -> None:
    """Write the given raw tables, :data:`QUARANTINE` and :data:`LOAD_REPORT`, parsing each record once.

    Exports for other raw tables are skipped. Files that match no known table are quarantined.
    """
    table = col("target_table")
    files = exports.files().filter(
        ~table.isin([name for name in RAW_TABLES if name not in tables])
    )
    with temporary(
        validate_records(exports.records(files)),
        "records",
        partition_by=["target_table"],
    ) as validated:
        typed = {
            name: validated.filter((table == name) & is_loaded()).select(
                *typed_columns(name)
            )
            for name in tables
        }
        release.write_all(
            {
                **typed,
                QUARANTINE: get_rejected_records(validated),
                LOAD_REPORT: _build_load_report(validated),
            }
        )


def enforce_rules(loaded: Mapping[str, DataFrame], release: Release) -> None:
    """Apply data quality rules to the raw tables, writing valid records and quarantining the rest.

    Exact duplicates in keyed tables are deduplicated. Records with a null key are quarantined, as are all conflicting
    records for a key, since there is no way to tell which is correct. Order items require an order ID and a seller ID,
    and review scores must be null or between 1 and 5.
    """
    rules = {
        "order_items": (
            "null key",
            col("order_id").isNotNull() & col("seller_id").isNotNull(),
        ),
        "order_reviews": (
            "score out of range",
            coalesce(col("review_score").between(1, 5), lit(True)),
        ),
    }
    tables = {name: loaded[name] for name in RAW_TABLES}
    tables |= {
        name: _drop_conflicting_keys(loaded[name], get_primary_key(name))
        for name in KEYED_TABLES
    }
    valid = release.write_all(
        tables
        | {name: loaded[name].filter(is_valid) for name, (_, is_valid) in rules.items()}
    )

    rejected = [
        _to_quarantine_rows(loaded[name].filter(~is_valid), name, lit(reason))
        for name, (reason, is_valid) in rules.items()
    ]
    for name in KEYED_TABLES:
        key = get_primary_key(name)
        key_reason = when(col(key).isNull(), "null key").otherwise("conflicting key")
        rejected.append(
            _to_quarantine_rows(
                lookup(loaded[name], valid[name].select(key), key, "left_anti"),
                name,
                key_reason,
            )
        )
    release.write(QUARANTINE, union_by_name(rejected))


def _build_load_report(validated: DataFrame) -> DataFrame:
    return validated.groupBy("file_name", "target_table").agg(
        count_if(is_loaded()).alias("loaded_rows"),
        count_if(is_rejected() & ~is_header()).alias("rejected_rows"),
        coalesce_zero(F.sum(array_size(F.filter("values", isnull)))).alias(
            "null_values"
        ),
    )


def _drop_conflicting_keys(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, dropping null keys and keys with conflicting records.

    A key's records are identical if their min equals their max, which needs one shuffle and allows partial aggregation.
    """
    payload = struct(*(name for name in records.columns if name != key))
    keyed_records = records.filter(col(key).isNotNull())
    min_max = keyed_records.groupBy(key).agg(
        F.min(payload).alias("least"), F.max(payload).alias("greatest")
    )
    return min_max.filter(col("least") == col("greatest")).select(key, "least.*")


def _to_quarantine_rows(records: DataFrame, table: str, reason: Column) -> DataFrame:
    return records.select(
        lit(table).alias("target_table"),
        reason.alias("reject_reason"),
        to_json(struct(*records.columns), {"ignoreNullFields": "false"}).alias(
            "record_text"
        ),
    )
