"""Customer retention and exposure by seller risk tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
)

from stallwatch.functions.delivery import PURCHASED_AT, days_between, purchase_month
from stallwatch.functions.exact import rate
from stallwatch.functions.performance import Performance
from stallwatch.functions.statistics import distinct_sketch
from stallwatch.functions.tiers import Thresholds
from stallwatch.operators.sellers import filter_with_seller
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize

RETURN_DAYS = 90


def tiered_purchases(deliveries: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the customer, purchase time, late flag and seller tier for deliveries that have a seller.

    The narrow projection is materialized once and reused for both seller scoring and the output rows.
    """
    columns = [
        "order_id",
        "customer_id",
        "seller_id",
        PURCHASED_AT,
        "is_late",
        "avg_review_score",
    ]
    purchases = materialize(
        filter_with_seller(deliveries).select(*columns), "purchases"
    )
    tiers = purchases.groupBy("seller_id").agg(
        Performance.of_orders(thresholds).tier(thresholds).alias("risk_tier")
    )
    return lookup(purchases.filter(col(PURCHASED_AT).isNotNull()), tiers, "seller_id")


def repeat_purchases(
    purchases: DataFrame, orders: DataFrame, within_days: int = RETURN_DAYS
) -> DataFrame:
    """Compute repeat purchase rates by the month, seller tier and lateness of each customer's first delivered order.

    Any later order within ``within_days`` counts as a repeat, regardless of status. Orders are pre-aggregated to one
    row per customer and day before the join, which limits skew from high-volume customers.
    """
    first_order = F.min(struct(PURCHASED_AT, "order_id", "risk_tier", "is_late"))
    first_orders = (
        purchases.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *(
                first_order[name].alias(name)
                for name in (PURCHASED_AT, "risk_tier", "is_late")
            )
        )
    )
    customer_days = orders.groupBy(
        "customer_id", col(PURCHASED_AT).cast("date").alias("day")
    ).agg(F.max(PURCHASED_AT).alias("last_that_day"))
    is_repeat = (col("last_that_day") > col(PURCHASED_AT)) & (
        days_between(PURCHASED_AT, "day") <= within_days
    )
    cohort_cols = ["cohort_month", "risk_tier", "is_late"]
    by_customer = (
        first_orders.join(customer_days, "customer_id", "left")
        .withColumn("cohort_month", purchase_month())
        .groupBy("customer_id", *cohort_cols)
        .agg(bool_or(is_repeat).alias("returned"))
    )
    customer_count = count("*")
    returning_count = count_if("returned")
    return by_customer.groupBy(*cohort_cols).agg(
        customer_count.alias("customers"),
        returning_count.alias("returning_customers"),
        rate(returning_count, customer_count).alias("return_rate"),
    )


def customer_exposure(purchases: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per tier.

    Distinct counts are not additive across months, but HLL sketches are mergeable, so one pass computes both metrics.
    """
    monthly = purchases.groupBy(
        "risk_tier", purchase_month().alias("order_year_month")
    ).agg(
        count("*").alias("order_count"), distinct_sketch("customer_id").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("risk_tier").orderBy("order_year_month")
    )
    return monthly.select(
        "risk_tier",
        "order_year_month",
        "order_count",
        hll_sketch_estimate("sketch").alias("monthly_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_customers"),
    )
