"""Incremental refreshes of the order facts and the seller scorecard.

A refresh publishes the orders and all derived tables atomically, so an interrupted run has no effect and is safe to
retry. Refreshes are also idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stallwatch.functions.exact import mean_score
from stallwatch.functions.tiers import Thresholds
from stallwatch.jobs.lookups import persist_lookups, look_up
from stallwatch.jobs.order_updates import ORDERS, apply_updates, initialize_orders
from stallwatch.operators.changes import (
    UNCHANGED,
    is_deletion,
    compute_aggregate_deltas,
    row_changes,
    with_change_type,
)
from stallwatch.operators.combine import union_by_name
from stallwatch.operators.facts import FACT_COLUMNS
from stallwatch.operators.sellers import SELLER_AGGREGATE_COLUMNS, roll_up_aggregates
from stallwatch.plans.marketplace import Marketplace
from stallwatch.scratch import temporary
from stallwatch.sources.store import Store

FACTS = "order_facts"
INITIAL_FACTS = "starting_facts"
SELLER_TOTALS = "seller_tallies"
SCORECARD = "scorecard"
TIER_CHANGES = "tier_changes"

_INITIAL_REVIEW_TOTALS = "starting_stars"
_INCREMENTAL_REVIEW_TOTALS = "later_stars"


def initialize_facts(store: Store, market: Marketplace) -> None:
    initialize_orders(store, market.raw["market_orders"])
    review_totals = store.replace(
        _INITIAL_REVIEW_TOTALS,
        _aggregate_review_totals(market.raw["order_reviews"]),
        "order_id",
    )
    store.replace(_INCREMENTAL_REVIEW_TOTALS, review_totals.limit(0), "order_id")
    market = persist_lookups(store, market, "categorised_subtotals", "customers").using(
        stg_reviews=_average_review_scores(review_totals)
    )
    store.replace(
        FACTS,
        market.int_order_facts.withColumn("change_type", lit(UNCHANGED)),
        "order_id",
    )
    store.branch(INITIAL_FACTS, FACTS, FACT_COLUMNS)


def refresh_facts(
    store: Store, updates: DataFrame, incremental_reviews: DataFrame
) -> None:
    """Recompute facts only for orders changed by an update or by a review that has not been applied yet.

    ``incremental_reviews`` must contain every review missing from the initial facts. ``change_type`` is always relative
    to the initial facts, regardless of how many refreshes have run since.
    """
    _, updated_orders = apply_updates(store, updates)
    with temporary(
        row_changes(
            store[_INCREMENTAL_REVIEW_TOTALS],
            _aggregate_review_totals(incremental_reviews),
            ["order_id"],
        ),
        "stars",
    ) as review_changes:
        changed_ids = union_by_name(
            [updated_orders.select("order_id"), review_changes.select("order_id")]
        )
        if changed_ids.isEmpty():
            return
        store.overwrite(
            _INCREMENTAL_REVIEW_TOTALS,
            review_changes.select("order_id"),
            review_changes.filter(~is_deletion()),
        )
        scores = _average_review_scores(
            union_by_name(
                store.candidates(name, changed_ids)
                for name in (_INITIAL_REVIEW_TOTALS, _INCREMENTAL_REVIEW_TOTALS)
            )
        )
        with temporary(store.read(ORDERS, changed_ids), "orders") as orders:
            facts = Marketplace(
                {"market_orders": orders}, stg_reviews=scores, **look_up(store, orders)
            ).int_order_facts
            store.overwrite(
                FACTS,
                changed_ids,
                with_change_type(
                    store.candidates(INITIAL_FACTS, changed_ids), facts, ["order_id"]
                ),
            )
    store.publish()


def initialize_scorecard(store: Store, market: Marketplace) -> None:
    initialize_orders(store, market.raw["market_orders"])
    market = persist_lookups(store, market, "subtotals", "stg_reviews")
    market = market.using(
        seller_tallies=store.replace(SELLER_TOTALS, market.seller_tallies, "seller_id")
    )
    _write_scorecard(
        store, market.mart_seller_risk.withColumn("previous_tier", col("risk_tier"))
    )


def refresh_scorecard(store: Store, updates: DataFrame, thresholds: Thresholds) -> None:
    """Apply order updates to the scorecard, and record the sellers whose tier differs from their initial tier.

    Each changed order's old version is subtracted from its sellers' aggregates and its new version is added, so the
    cost scales with the number of changed orders rather than the affected sellers' history. Shares and ranks depend
    on all sellers, so they are then recomputed from the aggregates.
    """
    changed_orders = apply_updates(store, updates)
    if changed_orders.after.isEmpty():
        return
    lookups = look_up(store, changed_orders.after)
    before, after = (
        Marketplace({"market_orders": orders}, thresholds, **lookups).seller_tallies
        for orders in changed_orders
    )
    accumulate(
        store,
        SELLER_TOTALS,
        compute_aggregate_deltas(
            before, after, ["seller_id"], SELLER_AGGREGATE_COLUMNS
        ),
        ["seller_id"],
    )

    scorecard = Marketplace(
        {}, thresholds, seller_tallies=store[SELLER_TOTALS]
    ).mart_seller_risk
    _write_scorecard(
        store,
        scorecard.join(
            store[SCORECARD].select("seller_id", "previous_tier"), "seller_id", "left"
        ),
    )
    store.publish()


def accumulate(
    store: Store, table: str, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add deltas (one row per key) to a stored aggregate table. Return the affected keys, which are also persisted."""
    stored_deltas = store.replace(f"last_added_{table}", deltas)
    affected_keys = stored_deltas.select(*key)
    aggregate_columns = [name for name in stored_deltas.columns if name not in key]
    existing = [store.read(table, affected_keys)] if table in store else []
    store.overwrite(
        table,
        affected_keys,
        roll_up_aggregates(
            union_by_name([*existing, stored_deltas]), key, aggregate_columns
        ),
    )
    return affected_keys


def _aggregate_review_totals(reviews: DataFrame) -> DataFrame:
    scored_reviews = reviews.dropna(subset=["order_id", "review_score"])
    return scored_reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("stars"), count("*").alias("scores")
    )


def _average_review_scores(stars: DataFrame) -> DataFrame:
    return stars.groupBy("order_id").agg(
        mean_score(F.sum("stars"), F.sum("scores")).alias("avg_review_score")
    )


def _write_scorecard(store: Store, scorecard: DataFrame) -> None:
    tier_changes = store.replace(SCORECARD, scorecard).filter(
        ~col("risk_tier").eqNullSafe(col("previous_tier"))
    )
    store.replace(
        TIER_CHANGES,
        tier_changes.select("seller_id", "previous_tier", "risk_tier", "total_revenue"),
    )
