"""Maintain each seller's tier history as validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallwatch.analysis.trends import MONTH, tier_periods
from stallwatch.functions.tiers import Thresholds
from stallwatch.operators.changes import is_deletion, row_changes
from stallwatch.scratch import temporary
from stallwatch.sources.store import Store

MONTHS = "seller_months"
HISTORY = "tier_history"


def merge_months(
    store: Store,
    seller_months: DataFrame,
    thresholds: Thresholds,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Restate the months in ``[start, end)`` from their complete aggregates, and publish the tier history.

    Monthly aggregates are stored per seller, so orders from other months are not needed. Restated months are fully
    replaced, so a seller missing from one has its row for that month deleted. Periods are recomputed only for sellers
    whose aggregates changed, so merging the same month again writes nothing.
    """
    start_date, end_date = (
        lit(day.isoformat()).cast("date")
        for day in (start or date.min, end or date.max)
    )
    is_restated = (col(MONTH) >= start_date) & (col(MONTH) < end_date)
    incoming = seller_months.filter(is_restated)
    existing = (
        store[MONTHS].filter(is_restated) if MONTHS in store else incoming.limit(0)
    )
    with temporary(
        row_changes(existing, incoming.to(existing.schema), ["seller_id", MONTH]),
        "months",
    ) as changes:
        store.overwrite(
            MONTHS,
            changes.select("seller_id", MONTH),
            changes.filter(~is_deletion()).drop("change_type"),
        )
        changed_sellers = changes.select("seller_id")
        store.overwrite(
            HISTORY,
            changed_sellers,
            tier_periods(store.read(MONTHS, changed_sellers), thresholds),
        )
    store.publish()
