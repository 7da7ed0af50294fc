"""Bucketed lookup tables for enriching order batches, precomputed from the large static tables.

Order items are pre-aggregated by order and seller, and reviews to one score per order. Each batch then reads only the
buckets for its own orders and customers, avoiding a full scan of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallwatch.concurrency import run_concurrently
from stallwatch.plans.marketplace import Marketplace
from stallwatch.sources.store import Store

_KEYS = {
    "subtotals": "order_id",
    "categorised_subtotals": "order_id",
    "stg_reviews": "order_id",
    "customers": "customer_id",
}


def persist_lookups(store: Store, market: Marketplace, *names: str) -> Marketplace:
    """Persist the named relations and return a marketplace that reads them from the store."""

    def write_lookup(name: str) -> DataFrame:
        return store.replace(name, market.relation(name), bucket_by=_KEYS[name])

    return market.using(**run_concurrently(store.spark, names, write_lookup))


def look_up(store: Store, orders: DataFrame) -> dict[str, DataFrame]:
    """Return join candidates for ``orders`` from each persisted lookup table. Non-matching rows may be included."""
    persisted = [name for name in _KEYS if name in store]
    return run_concurrently(
        store.spark,
        persisted,
        lambda name: store.candidates(name, orders.select(_KEYS[name])),
    )
