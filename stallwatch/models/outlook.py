"""Rate estimates for sellers that have too few orders to be rated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, struct, try_divide, var_pop, when

from stallwatch.functions.tiers import Thresholds

# Maps each expected rate column to the order count used as its numerator.
EXPECTED_RATE_COUNT_COLUMNS = {
    "expected_late_rate": "late_delivery_count",
    "expected_low_rating_rate": "low_rated_orders",
}


def estimate_watch_seller_rates(
    seller_aggregates: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Estimate empirical Bayes rates for WATCH sellers by shrinking their observed rates towards a prior.

    The prior is the beta distribution with the mean and variance of the rated sellers' rates. The higher that variance,
    the more weight a new seller's own orders get. ``seller_aggregates`` is read twice.
    """
    order_count = col("delivered_orders")
    is_rated = order_count >= thresholds.min_orders
    priors = struct(
        *(
            _estimate_beta_prior(try_divide(count_col, order_count)).alias(count_col)
            for count_col in EXPECTED_RATE_COUNT_COLUMNS.values()
        )
    )
    watch_sellers = seller_aggregates.filter(~is_rated).withColumn(
        "priors", seller_aggregates.filter(is_rated).agg(priors).scalar()
    )

    def posterior_mean(count_col: str) -> Column:
        mean = col(f"priors.{count_col}.mean")
        strength = col(f"priors.{count_col}.strength")
        return when(
            strength > 0, (col(count_col) + strength * mean) / (order_count + strength)
        ).otherwise(mean)

    return watch_sellers.select(
        "seller_id",
        "delivered_orders",
        *(
            posterior_mean(count_col).alias(name)
            for name, count_col in EXPECTED_RATE_COUNT_COLUMNS.items()
        ),
    )


def _estimate_beta_prior(rate: Column) -> Column:
    """Return an aggregate of the prior's mean m and its strength m(1 - m) / variance - 1, a pseudo-count of orders.

    The strength uses an equivalent formula without the subtraction, so rounding error cannot turn a true 0 nonzero.
    """
    strength = try_divide(avg(rate * (1 - rate)), var_pop(rate))
    return struct(avg(rate).alias("mean"), strength.alias("strength"))
