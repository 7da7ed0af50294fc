"""Maintain the current orders table from updates that may be duplicated or arrive out of order."""

from __future__ import annotations

from collections import ChainMap
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallwatch.operators.changes import (
    VERSION_COLUMNS,
    get_latest_versions,
    filter_newer_versions,
)
from stallwatch.operators.sieve import prefilter_by_keys
from stallwatch.plans.marketplace import Marketplace
from stallwatch.scratch import materialize
from stallwatch.sources.schemas import MARKET_ORDERS, ORDER_UPDATES
from stallwatch.sources.store import Store
from stallwatch.sources.tables import fingerprint

ORDERS = "current_orders"
LAST_CHANGES = "last_changed_orders"
BATCHES = 3

_CARRIED_UPDATES = "carried_updates"


class ChangedOrders(NamedTuple):
    before: DataFrame
    after: DataFrame


def initialize_orders(store: Store, orders: DataFrame) -> None:
    """Write the initial orders table with null versions, so that any update supersedes them.

    If the table already exists, its applied updates are carried over to the next :func:`apply_updates` call.
    """
    if ORDERS in store:
        store.replace(
            _CARRIED_UPDATES,
            _with_carried_updates(
                store, store[ORDERS].filter(col("update_id").isNotNull())
            ),
        )
    null_versions = {
        name: lit(None).cast(ORDER_UPDATES[name].dataType) for name in VERSION_COLUMNS
    }
    store.replace(ORDERS, orders.withColumns(null_versions), bucket_by="order_id")


def apply_updates(store: Store, updates: DataFrame) -> ChangedOrders:
    """Upsert versions newer than the stored ones, and return the changed orders before and after the upsert.

    Each order is stored with its version, so stale and duplicate updates are ignored.
    The result is therefore independent of batching and arrival order.
    """
    updates = _with_carried_updates(store, updates)
    existing = (
        store.read(ORDERS, updates.select("order_id").distinct())
        if ORDERS in store
        else updates.limit(0)
    )
    changed = store.replace(
        LAST_CHANGES, filter_newer_versions(get_latest_versions(updates), existing)
    )
    store.upsert(ORDERS, changed, ["order_id"])
    store.forget(_CARRIED_UPDATES)
    return ChangedOrders(existing.join(changed, "order_id", "left_semi"), changed)


def merge_in_batches(
    store: Store, updates: DataFrame, num_batches: int = BATCHES
) -> None:
    """Apply a backlog of updates in batches by ``update_id`` range, publishing after each batch.

    A rerun with identical IDs resumes after the last published batch. Any other backlog is applied from the start.
    """
    update_ids = _with_carried_updates(store, updates).select("update_id")
    min_id, max_id = update_ids.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    backlog_fingerprint = fingerprint(update_ids)
    batch_width = (max_id - min_id) // num_batches + 1
    can_resume = (
        store.notes.get("backlog") == backlog_fingerprint
        and _CARRIED_UPDATES not in store
    )
    for start_id in range(
        store.notes["next_update_id"] if can_resume else min_id, max_id + 1, batch_width
    ):
        apply_updates(
            store,
            updates.filter(
                col("update_id").between(
                    start_id, min(start_id + batch_width - 1, max_id)
                )
            ),
        )
        store.publish(
            backlog=backlog_fingerprint, next_update_id=start_id + batch_width
        )


def current_orders(store: Store) -> DataFrame:
    return store[ORDERS].select(
        *MARKET_ORDERS.names, col("update_id").alias("last_update_id")
    )


def corrected_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the orders with all updates applied, without persisting a table."""
    latest_versions = get_latest_versions(updates).select(*orders.columns)
    return orders.join(latest_versions, "order_id", "left_anti").unionByName(
        latest_versions
    )


def corrected_market(market: Marketplace, updates: DataFrame) -> Marketplace:
    """Return a marketplace built on :func:`corrected_orders`. ``market`` should have precomputed facts and subtotals.

    Updates do not modify line items, and each order's facts are independent of other orders, so only the facts of
    updated orders are recomputed. The seller layers and the marts are derived from all orders.
    """
    orders = market.raw["market_orders"]
    subtotals = market.categorised_subtotals
    latest_versions = materialize(
        get_latest_versions(updates).select(*orders.columns), "versions"
    )
    updated_ids = latest_versions.select("order_id")
    updated_market = Marketplace(
        {
            "market_orders": latest_versions,
            "order_reviews": prefilter_by_keys(
                market.raw["order_reviews"], updated_ids
            ).candidates,
        },
        categorised_subtotals=prefilter_by_keys(subtotals, updated_ids).candidates,
        customers=prefilter_by_keys(
            market.customers, latest_versions.select("customer_id")
        ).candidates,
    )
    candidates, unaffected = prefilter_by_keys(market.int_order_facts, updated_ids)
    facts = unaffected.unionByName(
        candidates.join(updated_ids, "order_id", "left_anti")
    ).unionByName(updated_market.int_order_facts)
    raw = ChainMap({"market_orders": corrected_orders(orders, updates)}, market.raw)
    return Marketplace(
        raw, market.thresholds, categorised_subtotals=subtotals, int_order_facts=facts
    )


def _with_carried_updates(store: Store, updates: DataFrame) -> DataFrame:
    return (
        updates.unionByName(store[_CARRIED_UPDATES])
        if _CARRIED_UPDATES in store
        else updates
    )
