"""Delivery expressions derived from order status and timestamps. All are time zone independent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, trunc, when

# The only order statuses the logic depends on. Matching is exact, so 'Delivered' and 'cancelled' do not match.
DELIVERED = "delivered"
CANCELED = "canceled"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def has_status(status: str) -> Column:
    return col("order_status") == status


def is_delivered() -> Column:
    """Return whether the order has both the delivered status and a delivery timestamp."""
    return has_status(DELIVERED) & col(DELIVERED_AT).isNotNull()


def purchase_month() -> Column:
    return trunc(col(PURCHASED_AT).cast("date"), "month")


def days_between(start_column: str, end_column: str) -> Column:
    """Return the number of calendar days between two timestamp columns, ignoring the time of day."""
    return datediff(col(end_column).cast("date"), col(start_column).cast("date"))


def is_late() -> Column:
    """Return whether the order was delivered after its estimated delivery date, or null if there is no estimate.

    Estimates are stored as midnight, so comparing timestamps would mark deliveries on the estimated date as late.
    """
    return days_between(PROMISED_AT, DELIVERED_AT) > 0


def days_late() -> Column:
    """Return an order fact's delay in days: 0 if on time or early, null if there is no estimate."""
    days_early = col("delivery_days_vs_estimate").cast("int")
    return when(days_early >= 0, 0).otherwise(-days_early)
