"""Platform health report: headline KPIs, revenue by risk tier and the monthly GMV trend."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    last_day,
    lead,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from stallwatch.functions.exact import (
    MONEY_TOTAL,
    money_sum,
    coalesce_zero,
    percent,
    safe_divide,
)
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import Thresholds, is_high_risk, revenue_at_risk
from stallwatch.operators.combine import concat_columns


class Period(NamedTuple):
    """An inclusive range of purchase months, each represented by its first day."""

    first_month: date
    last_month: date


DEFAULT_PERIOD = Period(date(2018, 1, 1), date(2018, 6, 1))


def platform_kpis(
    monthly_metrics: DataFrame, tiered_sellers: DataFrame, period: Period | None = None
) -> DataFrame:
    """Compute platform KPIs from performance aggregates that cover all order facts and include ``order_year_month``.

    ``period`` filters GMV, review score and on-time rate. It does not affect the risk KPIs: tiers reflect a seller's
    full history, and value at risk is a share of all-time GMV.
    """
    if period:
        monthly_metrics = monthly_metrics.filter(
            col("order_year_month").between(*period)
        )
    return concat_columns(
        monthly_metrics.agg(*_sales_kpi_columns()),
        tiered_sellers.agg(*_risk_kpi_columns()),
    )


def compute_all_time_kpis(
    seller_metrics: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute all-time :func:`platform_kpis` in one aggregation. ``seller_metrics`` must include the null seller."""
    tier = when(col("seller_id").isNotNull(), Performance.of_row().tier(thresholds))
    return seller_metrics.withColumn("risk_tier", tier).agg(
        *_sales_kpi_columns(), *_risk_kpi_columns()
    )


def _sales_kpi_columns() -> list[Column]:
    performance = Performance.summed()
    return [
        performance.total_revenue.alias("gmv"),
        *performance.columns("avg_review_score", "on_time_pct"),
    ]


def _risk_kpi_columns() -> list[Column]:
    """Return the risk KPI aggregates. Every order with revenue has a seller, so seller revenue sums to all-time GMV."""
    return [
        count("seller_id").alias("sellers"),
        count_if(is_high_risk()).alias("high_risk_sellers"),
        money_sum(revenue_at_risk()).alias("value_at_risk"),
        percent(money_sum(revenue_at_risk()), money_sum("total_revenue")).alias(
            "value_at_risk_pct"
        ),
    ]


def value_by_risk_tier(tiered_sellers: DataFrame) -> DataFrame:
    seller_count = count("*")
    revenue = money_sum("total_revenue")
    return tiered_sellers.groupBy("risk_tier").agg(
        seller_count.alias("sellers"),
        revenue.alias("total_revenue"),
        safe_divide(revenue, seller_count, MONEY_TOTAL).alias("avg_revenue"),
    )


def tier_distribution(tiered_sellers: DataFrame) -> DataFrame:
    """Return seller count and percentage per tier, largest first. The unpartitioned window covers only four rows."""
    counts = tiered_sellers.groupBy("risk_tier").agg(count("*").alias("sellers"))
    share = percent(
        col("sellers"), F.sum("sellers").over(Window.partitionBy()), DecimalType(4, 1)
    )
    labelled = counts.select(
        lit("tier_distribution").alias("check_type"),
        "risk_tier",
        "sellers",
        share.alias("pct"),
    )
    return labelled.orderBy(desc("sellers"), "risk_tier")


def calendar_dimension(facts: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day, from the first purchase month through the last."""
    date_range = facts.agg(
        sequence(F.min("order_year_month"), last_day(F.max("order_year_month"))).alias(
            "days"
        )
    )
    return date_range.select(explode("days").alias("calendar_date")).select(
        "calendar_date",
        year("calendar_date").alias("year"),
        month("calendar_date").alias("month"),
        trunc("calendar_date", "month").alias("month_start"),
    )


def monthly_value_trend(facts: DataFrame) -> DataFrame:
    """Return order count and GMV per purchase month, filling missing months with zeros.

    Gaps are filled by exploding each month with orders up to the next such month, so the facts are scanned once and
    the window covers only one row per month.
    """
    monthly_totals = (
        facts.filter(col("order_year_month").isNotNull())
        .groupBy(col("order_year_month").alias("month"))
        .agg(count("*").alias("orders"), money_sum("total_revenue").alias("value"))
    )
    range_end = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), "month"
    )
    month_ranges = monthly_totals.withColumn(
        "span", sequence("month", range_end, expr("INTERVAL 1 MONTH"))
    )
    has_orders = col("order_year_month") == col("month")
    return month_ranges.withColumn("order_year_month", explode("span")).select(
        "order_year_month",
        coalesce_zero(when(has_orders, col("orders"))).alias("order_count"),
        coalesce_zero(when(has_orders, col("value"))).cast(MONEY_TOTAL).alias("gmv"),
    )
