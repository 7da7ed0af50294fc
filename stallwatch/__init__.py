"""Seller risk analytics for multi-seller marketplaces, built on Spark."""

from stallwatch.functions.tiers import Thresholds
from stallwatch.plans.marketplace import Marketplace
from stallwatch.session import build_session
from stallwatch.sources.release import Release
from stallwatch.sources.store import Store

__all__ = ["Marketplace", "Release", "Store", "Thresholds", "build_session"]
