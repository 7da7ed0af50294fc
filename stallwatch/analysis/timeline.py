"""Point-in-time analyses of seller risk and the open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from stallwatch.functions.delivery import (
    CANCELED,
    DELIVERED,
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    is_delivered,
    is_late,
)
from stallwatch.functions.exact import (
    MONEY_TOTAL,
    RATE,
    mean_score,
    money_sum,
    coalesce_zero,
    rate,
)
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import (
    HIGH,
    WATCH,
    Thresholds,
    is_high_risk,
    revenue_at_risk,
    tier_from_metrics,
)
from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.combine import union_by_name
from stallwatch.operators.ranking import with_running_sums
from stallwatch.operators.sellers import filter_with_seller, aggregate_facts_by_seller
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize

_ANSWERED_AT = "review_answer_timestamp"
_RUNNING_TOTAL_COLUMNS = (
    "delivered_orders",
    "late_orders",
    "reviewed_orders",
    "score_total",
)


def tier_at_purchase(
    orders: DataFrame, reviews: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each attributed order with its seller's metrics and tier as of just before the purchase.

    Deliveries and reviews become events that update the seller's running totals. Purchases are unioned with those
    events and sort first on timestamp ties. This avoids joining each order to its seller's history.
    """
    orders = materialize(orders, "attributed-orders")
    delivered = orders.filter(is_delivered())
    deliveries = delivered.select(
        "seller_id",
        col(DELIVERED_AT).alias("moment"),
        lit(1).alias("delivered_orders"),
        is_late().cast("int").alias("late_orders"),
    )
    purchases = orders.dropna(subset=PURCHASED_AT).select(
        "order_id",
        "seller_id",
        col("total_revenue").alias("order_value"),
        col(PURCHASED_AT).alias("moment"),
    )
    events = union_by_name(
        [
            purchases,
            deliveries,
            materialize(_score_changes(delivered, reviews), "score-changes"),
        ]
    )
    events = events.fillna(0, list(_RUNNING_TOTAL_COLUMNS)).withColumn(
        "is_news", col("order_id").isNull()
    )
    totals = with_running_sums(
        events,
        "seller_id",
        to_date("moment"),
        ["moment", "is_news"],
        _RUNNING_TOTAL_COLUMNS,
    )
    metrics = totals.filter(~col("is_news")).select(
        "order_id",
        "seller_id",
        "order_value",
        "delivered_orders",
        coalesce_zero(rate(col("late_orders"), col("delivered_orders")))
        .cast(RATE)
        .alias("late_delivery_rate"),
        mean_score(col("score_total"), col("reviewed_orders")).alias(
            "avg_review_score"
        ),
    )
    return metrics.withColumn("known_tier", tier_from_metrics(thresholds))


def _score_changes(delivered: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the deltas in each order's mean score over time. Reviews before delivery take effect at delivery."""
    valid_reviews = reviews.select("order_id", "review_score", _ANSWERED_AT).dropna()
    joined = lookup(
        valid_reviews,
        delivered.select("order_id", "seller_id", DELIVERED_AT),
        "order_id",
    )
    events = joined.groupBy(
        "order_id", "seller_id", greatest(DELIVERED_AT, _ANSWERED_AT).alias("moment")
    ).agg(F.sum("review_score").alias("new_stars"), count("*").alias("new_scores"))
    events = events.withColumns(
        {"stars": col("new_stars"), "scores": col("new_scores")}
    )
    totals = with_running_sums(
        events, "order_id", to_date("moment"), ["moment"], ["stars", "scores"]
    )
    previous_mean = mean_score(
        col("stars") - col("new_stars"), col("scores") - col("new_scores")
    )
    return totals.select(
        "seller_id",
        "moment",
        previous_mean.isNull().cast("int").alias("reviewed_orders"),
        (mean_score(col("stars"), col("scores")) - coalesce_zero(previous_mean)).alias(
            "score_total"
        ),
    )


def open_order_backlog(orders: DataFrame, tiered_sellers: DataFrame) -> DataFrame:
    """Return the end-of-day count and value of open and overdue attributed ``orders``, by date and tier.

    Undelivered orders stay open indefinitely. Canceled orders and delivered orders without a delivery timestamp are
    excluded. Each interval emits +1 on its start date and -1 on its end date, so cost is independent of its length.
    """
    purchased, promised, delivered = (
        col(name).cast("date") for name in (PURCHASED_AT, PROMISED_AT, DELIVERED_AT)
    )
    status = col("order_status")
    is_excluded = status.eqNullSafe(CANCELED) | (
        status.eqNullSafe(DELIVERED) & delivered.isNull()
    )
    eligible_orders = orders.filter(purchased.isNotNull() & ~is_excluded)
    tiered_orders = lookup(
        eligible_orders, tiered_sellers.select("seller_id", "risk_tier"), "seller_id"
    )

    def build_interval_events(kind: str, start: Column) -> list[Column]:
        end = when(
            delivered.isNotNull() & start.isNotNull(), greatest(start, delivered)
        )
        return [
            struct(lit(kind), day.alias("day"), lit(sign))
            for day, sign in ((start, 1), (end, -1))
        ]

    due_date = when(promised.isNotNull(), greatest(purchased, promised))
    events = array(
        *build_interval_events("open", purchased),
        *build_interval_events("overdue", due_date),
    )
    deltas = (
        tiered_orders.select(
            "risk_tier",
            "total_revenue",
            inline(events).alias("kind", "calendar_date", "sign"),
        )
        .dropna(subset="calendar_date")
        .groupBy("risk_tier", "calendar_date", "kind", "sign")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("total_revenue")).alias("value"),
        )
    )
    deltas = materialize(deltas, "backlog-changes")

    day = col("calendar_date")
    dimensions = deltas.filter("kind = 'open' AND sign = 1").agg(
        collect_set("risk_tier").alias("tiers"),
        sequence(F.min(day), F.max(day)).alias("days"),
    )
    date_spine = dimensions.select("tiers", explode("days").alias("calendar_date"))
    date_spine = date_spine.select(day, explode("tiers").alias("risk_tier"))
    window = Window.partitionBy("risk_tier").orderBy(day)
    metrics = [
        coalesce_zero(F.sum(when(col("kind") == kind, col(name))).over(window))
        .cast(dtype)
        .alias(f"{kind}_{name}")
        for kind in ("open", "overdue")
        for name, dtype in (("orders", "bigint"), ("value", MONEY_TOTAL))
    ]
    return (
        date_spine.join(deltas, date_spine.columns, "left")
        .select(*date_spine.columns, *metrics)
        .distinct()
    )


def onboarding_risk(
    categorised_deliveries: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compare sellers rated HIGH overall with those rated HIGH on leaving WATCH, by category of first delivery."""
    columns = [
        "order_id",
        "seller_id",
        DELIVERED_AT,
        CATEGORY,
        "is_late",
        "avg_review_score",
        "total_revenue",
    ]
    facts = materialize(
        filter_with_seller(categorised_deliveries).select(*columns), "deliveries"
    )
    tier = Performance.of_row().tier(thresholds)

    # Spark also applies the row number limit before the shuffle, so no task receives all of a large seller's orders.
    row_num = row_number().over(
        Window.partitionBy("seller_id").orderBy(DELIVERED_AT, "order_id")
    )
    first_orders = facts.withColumn("place", row_num).filter(
        col("place") <= max(thresholds.min_orders, 1)
    )
    initial = first_orders.groupBy("seller_id").agg(
        min_by(CATEGORY, "place").alias("category_en"),
        *Performance.of_orders(thresholds).tallies(),
    )
    initial = initial.select(
        "seller_id",
        "category_en",
        tier.alias("check"),
        col("total_revenue").alias("early_value"),
    )
    sellers = (
        aggregate_facts_by_seller(facts, thresholds)
        .withColumn("risk_tier", tier)
        .join(initial, "seller_id")
    )

    is_flagged = col("check") == HIGH
    post_onboarding_revenue = col("total_revenue") - col("early_value")
    return sellers.groupBy("category_en").agg(
        count("*").alias("sellers"),
        count_if(col("check") != WATCH).alias("checked_sellers"),
        count_if(is_flagged).alias("flagged_sellers"),
        count_if(is_high_risk()).alias("high_risk_sellers"),
        count_if(is_flagged & is_high_risk()).alias("caught_sellers"),
        money_sum(revenue_at_risk()).alias("value_at_risk"),
        money_sum(when(is_flagged & is_high_risk(), post_onboarding_revenue)).alias(
            "avoidable_value"
        ),
    )
