"""Publish a consistent reporting snapshot and the report tables derived from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import NumericType

from stallwatch.concurrency import run_concurrently
from stallwatch.functions.exact import MONEY_TOTAL
from stallwatch.functions.performance import Performance
from stallwatch.functions.tiers import DEFAULT_THRESHOLDS
from stallwatch.operators.combine import union_by_name, build_summary_rows
from stallwatch.plans.marketplace import MARTS, Marketplace
from stallwatch.reports import deep_dive, distribution, health
from stallwatch.sources.release import Release

SNAPSHOT_DATASETS = ("int_order_facts", *MARTS)

# Partition by month so that date slicers benefit from partition pruning.
PARTITIONING = {"int_order_facts": ["order_year_month"]}


def write_relations(
    market: Marketplace, names: Sequence[str], release: Release
) -> Marketplace:
    """Write the relations concurrently without publishing, and return a marketplace backed by the written tables."""

    def write_relation(name: str) -> DataFrame:
        return release.write(name, market.relation(name), PARTITIONING.get(name, ()))

    return market.using(**run_concurrently(release.spark, names, write_relation))


def export_snapshot(market: Marketplace, release: Release) -> None:
    """Publish the order facts and the four marts atomically. Readers see the previous snapshot until then."""
    market = write_relations(market.sharing_attribution(), ["int_order_facts"], release)
    write_relations(market.sharing("int_seller_metrics"), MARTS, release)
    release.publish()


def describe_snapshot(snapshot: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's row count and total revenue, for reconciliation across datasets."""

    def describe_dataset(name: str) -> DataFrame:
        total_revenue = (
            F.sum("total_revenue")
            if "total_revenue" in snapshot[name].columns
            else lit(None)
        )
        return snapshot[name].agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            total_revenue.cast(MONEY_TOTAL).alias("total_revenue"),
        )

    return union_by_name(map(describe_dataset, SNAPSHOT_DATASETS))


def report_tables(
    snapshot: Mapping[str, DataFrame],
    period: health.Period,
    category: str | None = None,
) -> dict[str, DataFrame]:
    """Build all tables for the three report pages, using only the five snapshot datasets."""
    facts, scorecard, concentration, category_risk, sample = (
        snapshot[name] for name in SNAPSHOT_DATASETS
    )
    monthly_totals = facts.groupBy("order_year_month").agg(
        *Performance.of_orders(DEFAULT_THRESHOLDS).tallies()
    )
    ranks = distribution.correlation_ranks(sample)
    return {
        "calendar_dimension": health.calendar_dimension(facts),
        "platform_kpis": health.platform_kpis(monthly_totals, scorecard),
        "platform_kpis_for_period": health.platform_kpis(
            monthly_totals, scorecard, period
        ),
        "value_by_risk_tier": health.value_by_risk_tier(scorecard),
        "monthly_value_trend": health.monthly_value_trend(facts),
        "review_score_distribution": distribution.review_score_distribution(sample),
        "review_by_late_band": distribution.review_by_late_band(sample),
        "pareto_cutoffs": distribution.pareto_cutoffs(concentration),
        "correlation_ranks": ranks,
        "spearman_correlation": distribution.spearman_correlation(ranks),
        "risk_scatter": deep_dive.risk_scatter(scorecard, facts, category),
        "category_tier_heatmap": deep_dive.category_tier_heatmap(category_risk),
        "high_risk_sellers": deep_dive.high_risk_sellers(scorecard, facts, category),
    }


def refresh_reports(
    snapshot: Release,
    reports: Release,
    period: health.Period = health.DEFAULT_PERIOD,
    category: str | None = None,
) -> None:
    """Replace all report tables atomically, recording the snapshot version they were built from."""
    reports.write_all(report_tables(snapshot, period, category))
    reports.publish(snapshot_version=snapshot.version)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and sum of every numeric column, so consumers can verify completeness."""

    def summarize_column(table: str, column: str) -> dict:
        return {
            "table_name": table,
            "column_name": column,
            "row_count": count("*"),
            "null_count": count_if(col(column).isNull()),
            "column_total": F.sum(column).cast("double"),
        }

    return union_by_name(
        build_summary_rows(
            df,
            [
                summarize_column(name, field.name)
                for field in df.schema
                if isinstance(field.dataType, NumericType)
            ],
        )
        for name, df in tables.items()
    )
