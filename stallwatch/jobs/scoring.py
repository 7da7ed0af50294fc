"""End-to-end pipeline from CSV exports to marts and reports. Reruns skip layers that are up to date.

Each layer is a separate release in the output folder:

============  ====================================================================================
loaded        the typed raw tables, the malformed records and the per-file load report
audit         the key and null profiles of the loaded tables
raw           the valid and the quarantined records, usable as the data folder for any query
staging       the five staging relations and their validation
intermediate  the order facts (partitioned by purchase month), seller metrics and their validations
marts         the four marts and their validations
============  ====================================================================================
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallwatch.functions.tiers import DEFAULT_THRESHOLDS, Thresholds
from stallwatch.jobs.loading import enforce_rules, load_exports
from stallwatch.jobs.snapshot import SNAPSHOT_DATASETS, report_tables, write_relations
from stallwatch.plans.marketplace import (
    INTERMEDIATE,
    MARTS,
    RELATIONS,
    STAGING,
    Marketplace,
)
from stallwatch.quality import audits, validation
from stallwatch.reports.health import Period
from stallwatch.sources.csv_exports import Exports
from stallwatch.sources.release import Release
from stallwatch.sources.schemas import RAW_TABLES
from stallwatch.sources.tables import fingerprint

log = logging.getLogger(__name__)


def score_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Marketplace:
    """Build every missing or stale layer, and return a marketplace backed by the stored layers.

    A layer is up to date if it was published from the same input files and, where applicable, the same thresholds.
    """
    reader = Exports(spark, input_dir)
    inputs = {"exports": fingerprint(reader.versions())}

    def ensure_layer(name: str, build: Callable[..., None], *args: object) -> Release:
        release = Release(spark, output_dir, name)
        if release.notes == inputs:
            log.info("layer %s is up to date", name)
        else:
            log.info("building layer %s", name)
            build(*args, release)
            release.publish(**inputs)
        return release

    loaded = ensure_layer("loaded", load_exports, reader, RAW_TABLES)
    ensure_layer("audit", _audit, loaded)
    market = Marketplace(ensure_layer("raw", enforce_rules, loaded), thresholds)
    market = _with_stored_relations(ensure_layer("staging", _stage, market), market)

    # The remaining layers also depend on the thresholds.
    inputs["thresholds"] = repr(thresholds)
    market = _with_stored_relations(
        ensure_layer("intermediate", _roll_up, market), market
    )
    return _with_stored_relations(ensure_layer("marts", _score, market), market)


def report_on_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    period: Period,
    category: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Release:
    """Run :func:`score_exports`, then publish the snapshot and all report tables as one ``reports`` release."""
    market, reports = score_exports(spark, input_dir, output_dir, thresholds), Release(
        spark, output_dir, "reports"
    )
    market = write_relations(market, SNAPSHOT_DATASETS, reports)
    reports.write_all(
        report_tables(
            {name: market.relation(name) for name in SNAPSHOT_DATASETS},
            period,
            category,
        )
    )
    reports.publish(
        period=list(map(str, period)), category=category, thresholds=repr(thresholds)
    )
    return reports


def _audit(loaded: Release, release: Release) -> None:
    release.write_all(
        {
            "key_profile": audits.key_profile(loaded),
            "null_profile": audits.null_profile(loaded),
        }
    )


def _stage(market: Marketplace, release: Release) -> None:
    _validate(
        write_relations(market, STAGING, release), release, validation.validate_staging
    )


def _roll_up(market: Marketplace, release: Release) -> None:
    intermediate_market = market.sharing_attribution()
    for name in INTERMEDIATE:
        intermediate_market = write_relations(intermediate_market, [name], release)
    _validate(
        intermediate_market,
        release,
        validation.validate_order_facts,
        validation.validate_seller_metrics,
    )


def _score(market: Marketplace, release: Release) -> None:
    _validate(
        write_relations(market, MARTS, release),
        release,
        validation.validate_seller_risk,
        validation.validate_revenue_concentration,
        validation.validate_category_risk,
    )


def _validate(
    market: Marketplace,
    release: Release,
    *validators: Callable[[Marketplace], DataFrame],
) -> None:
    release.write_all(
        {validator.__name__: validator(market) for validator in validators}
    )


def _with_stored_relations(release: Release, market: Marketplace) -> Marketplace:
    return market.using(
        **{name: release[name] for name in RELATIONS if name in release}
    )
