"""Entry points for the batch jobs.

Each job stores its tables in ``output_dir`` and resumes from any state there. Without one, it uses a scratch directory
that is removed when the application exits. An incremental job is reinitialized if its source tables have changed.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stallwatch.analysis.trends import MONTH, seller_months
from stallwatch.functions.delivery import PURCHASED_AT, start_of_day
from stallwatch.functions.tiers import DEFAULT_THRESHOLDS, Thresholds
from stallwatch.jobs import (
    loading,
    order_updates,
    refresh,
    scoring,
    snapshot,
    tier_history,
)
from stallwatch.operators.combine import union_by_name
from stallwatch.plans.marketplace import Marketplace
from stallwatch.reports.health import DEFAULT_PERIOD, Period
from stallwatch.scratch import resolve_output_folder, temporary
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.release import Release
from stallwatch.sources.schemas import CATEGORY_LOOKUP, SHOP_TABLES
from stallwatch.sources.store import Store
from stallwatch.sources.tables import fingerprint, list_table_files, read_tables

LAST_FULL_BUILD = date(2018, 8, 1)
TRADING_PERIOD = Period(date(2017, 1, 1), date(2018, 8, 1))


def load_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into the seven raw tables, and return the loaded, rejected and null counts per file."""
    loaded = Release(spark, resolve_output_folder(spark, output_dir), "loaded")
    loading.load_exports(Exports(spark, data_dir), SHOP_TABLES, loaded)
    loaded.publish()
    return loaded[loading.LOAD_REPORT].filter(col("target_table").isin(*SHOP_TABLES))


def load_category_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the category translations, quarantining malformed records and files with an invalid header."""
    loaded = Release(spark, resolve_output_folder(spark, output_dir), "lookup")
    loading.load_exports(Exports(spark, data_dir), [CATEGORY_LOOKUP], loaded)
    loaded.publish()
    return loaded[CATEGORY_LOOKUP]


def csv_to_seller_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load and audit the CSV exports, build and validate all layers, and return the seller scorecard."""
    return scoring.score_exports(
        spark, data_dir, resolve_output_folder(spark, output_dir), thresholds
    ).mart_seller_risk


def csv_to_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = TRADING_PERIOD,
    category: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the snapshot and report tables from the CSV exports, and return control totals of the published tables."""
    folder = resolve_output_folder(spark, output_dir)
    return snapshot.control_totals(
        scoring.report_on_exports(spark, data_dir, folder, period, category, thresholds)
    )


def export_report_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish the order facts and marts as one snapshot, and return each published dataset's row count and revenue."""
    published = Release(spark, resolve_output_folder(spark, output_dir), "snapshot")
    snapshot.export_snapshot(Marketplace.open(spark, data_dir, thresholds), published)
    return snapshot.describe_snapshot(published)


def refresh_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
    category: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish a snapshot, rebuild the report tables from it, and return each published table's row count."""
    folder = resolve_output_folder(spark, output_dir)
    published = Release(spark, folder, "snapshot")
    reports = Release(spark, folder, "reports")
    snapshot.export_snapshot(Marketplace.open(spark, data_dir, thresholds), published)
    snapshot.refresh_reports(published, reports, period, category)
    return union_by_name(
        table.agg(lit(name).alias("report_table"), count("*").alias("row_count"))
        for name, table in reports.items()
    )


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all order updates in batches to a stored copy of the orders, and return the current orders."""
    raw = read_tables(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output_dir))
    source_files = list_table_files(spark, data_dir, ["market_orders"])
    _initialize_store(
        store,
        lambda: order_updates.initialize_orders(store, raw["market_orders"]),
        source_files,
    )
    order_updates.merge_in_batches(store, raw["order_updates"])
    return order_updates.current_orders(store)


def refresh_order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = LAST_FULL_BUILD,
) -> DataFrame:
    """Refresh the stored order facts with the order updates and the reviews not answered before ``since``."""
    raw = read_tables(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output_dir))
    reviews = raw["order_reviews"].drop("review_comment_message")
    answered_at = col("review_answer_timestamp")
    initial_reviews = reviews.filter(answered_at < start_of_day(since))
    market = Marketplace(ChainMap({"order_reviews": initial_reviews}, raw))
    source_files = list_table_files(
        spark,
        data_dir,
        ["market_orders", "order_items", "products", CATEGORY_LOOKUP, "customers"],
    )
    _initialize_store(
        store,
        lambda: refresh.initialize_facts(store, market),
        source_files,
        initial_reviews,
    )
    refresh.refresh_facts(
        store,
        raw["order_updates"],
        reviews.filter(answered_at.isNull() | (answered_at >= start_of_day(since))),
    )
    return store[refresh.FACTS]


def refresh_seller_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored scorecard with the order updates, and return it with each seller's initial tier."""
    market = Marketplace.open(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output_dir))
    source_files = list_table_files(
        spark, data_dir, ["market_orders", "order_items", "order_reviews"]
    )
    _initialize_store(
        store, lambda: refresh.initialize_scorecard(store, market), source_files
    )
    refresh.refresh_scorecard(store, market.raw["order_updates"], market.thresholds)
    return store[refresh.SCORECARD]


def seller_tier_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Merge new and restated months into the stored tier history, the latest month last, and return all periods.

    Stored months before the month of ``since`` are treated as final, and their orders are not reprocessed.
    """
    market = Marketplace.open(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output_dir))
    start = since.replace(day=1) if since and store.version else None
    deliveries = (
        market.deliveries.filter(col(PURCHASED_AT) >= start_of_day(start))
        if start
        else market.deliveries
    )
    with temporary(
        seller_months(deliveries, market.thresholds), "seller-months"
    ) as monthly_totals:
        latest_month = monthly_totals.agg(F.max(MONTH)).first()[0] or start
        tier_history.merge_months(
            store, monthly_totals, market.thresholds, start, end=latest_month
        )
        tier_history.merge_months(
            store, monthly_totals, market.thresholds, start=latest_month
        )
    return store[tier_history.HISTORY]


def _initialize_store(
    store: Store, write_initial_state: Callable[[], None], *sources: DataFrame
) -> None:
    """Publish a job's initial state, unless the store was already initialized from the same ``sources``."""
    fingerprints = list(map(fingerprint, sources))
    if store.notes.get("basis") != fingerprints:
        write_initial_state()
        store.publish(basis=fingerprints)
