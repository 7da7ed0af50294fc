"""Entry points for the models. Those that persist model artifacts write them to ``output_dir``, if one is given."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallwatch.models import (
    bootstrap,
    confidence,
    late_delivery,
    low_reviews,
    outlook,
    segments,
    seller_effects,
)
from stallwatch.operators.facts import with_customer_state
from stallwatch.plans.marketplace import Marketplace
from stallwatch.reports.distribution import correlation_ranks
from stallwatch.scratch import resolve_output_folder
from stallwatch.sources.release import Release


def low_review_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each delivery's low-review probability from its timing and value. Writes the ``coefficients`` table."""
    market = Marketplace.open(spark, data_dir)
    predictions, model = low_reviews.score_low_reviews(
        market.deliveries, market.thresholds
    )
    release = Release(spark, resolve_output_folder(spark, output_dir), "model")
    release.write("coefficients", model.coefficients(spark))
    release.publish()
    return predictions


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = late_delivery.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the late-delivery probability of orders purchased on or after ``cutoff``.

    Writes the ``coefficients`` and ``quality`` tables.
    """
    market = Marketplace.open(spark, data_dir)
    orders = with_customer_state(market.deliveries, market.customers)
    predictions, model = late_delivery.predict_lateness(
        orders, market.stg_sellers, cutoff
    )
    release = Release(spark, resolve_output_folder(spark, output_dir), "model")
    release.write_all(
        {
            "coefficients": model.coefficients(spark),
            "quality": late_delivery.evaluate_predictions(predictions),
        }
    )
    release.publish(cutoff=cutoff.isoformat())
    return predictions.drop("baseline_probability")


def watch_seller_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late rate and low-rating rate of each WATCH seller."""
    market = Marketplace.open(spark, data_dir).sharing("seller_tallies")
    return outlook.estimate_watch_seller_rates(market.seller_tallies, market.thresholds)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established sellers into four performance segments, returned alongside their risk tiers."""
    market = Marketplace.open(spark, data_dir)
    return segments.segment_sellers(market.tiered_sellers, market.thresholds)


def spearman_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between late rate and review score, with a 95% confidence interval."""
    return bootstrap.correlation_interval(
        correlation_ranks(Marketplace.open(spark, data_dir).mart_seller_correlation)
    )


def adjusted_seller_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's review score, controlling for product category and customer state."""
    return seller_effects.compute_adjusted_scores(
        Marketplace.open(spark, data_dir).int_order_facts
    )


def tier_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the confidence in each rated seller's tier, to distinguish clear cases from sampling noise."""
    market = Marketplace.open(spark, data_dir)
    return confidence.tier_confidence(market.deliveries, market.thresholds)
