"""The layered marketplace data model, from raw tables to marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stallwatch.functions.tiers import DEFAULT_THRESHOLDS, Thresholds
from stallwatch.operators import attribution, facts, marts, sellers, staging
from stallwatch.scratch import materialize
from stallwatch.sources.schemas import RAW_TABLES
from stallwatch.sources.tables import LazyTables, read_tables

STAGING = (
    "stg_reviews",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_sellers",
)
INTERMEDIATE = ("int_order_facts", "int_seller_metrics")
MARTS = (
    "mart_seller_risk",
    "mart_revenue_concentration",
    "mart_category_risk",
    "mart_seller_correlation",
)
RELATIONS = (*STAGING, *INTERMEDIATE, *MARTS)


class Marketplace:
    """Expose each relation in the model as an attribute whose query plan is built on first access.

    In addition to the eleven published :data:`RELATIONS`, there are narrower ones such as :attr:`deliveries`. Spark
    cannot eliminate an unused join to a raw table because it does not know the table's primary key, so queries should
    use the narrowest relation that has the columns they need.

    Args:
        raw: Raw tables keyed by name.
        thresholds: Thresholds used to assign risk tiers.
        precomputed: Precomputed relations keyed by attribute name, typically read from storage. Downstream relations
            are derived from these instead of from the raw tables.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        **precomputed: DataFrame,
    ):
        invalid_names = [
            name
            for name in precomputed
            if not isinstance(getattr(Marketplace, name, None), cached_property)
        ]
        if invalid_names:
            raise ValueError(f"not part of the model: {', '.join(invalid_names)}")
        self.raw = raw
        self.thresholds = thresholds
        self._known = precomputed
        vars(self).update(precomputed)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        file_format: str = "parquet",
    ) -> Marketplace:
        return cls(read_tables(spark, data_dir, file_format), thresholds)

    @classmethod
    def scored(cls, spark: SparkSession, data_dir: str) -> Marketplace:
        """Call :meth:`open` and materialize the seller metrics to keep the ranked marts' query plans small."""
        return cls.open(spark, data_dir).sharing("int_seller_metrics")

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> Marketplace:
        """Build the model from catalog tables, reusing any existing bucketing of order items by order."""
        return cls(
            LazyTables(RAW_TABLES, lambda name: spark.table(f"{database}.{name}")),
            thresholds,
        )

    def relation(self, name: str) -> DataFrame:
        return self.raw[name] if name in RAW_TABLES else getattr(self, name)

    def register_views(self, names: Iterable[str] = RELATIONS) -> None:
        """Register relations or raw tables as temporary views, replacing existing views with the same names.

        Views are lazy: nothing is computed or written here, and a SQL statement evaluates only the views it reads.
        """
        for name in names:
            self.relation(name).createOrReplaceTempView(name)

    # Copies of the model with precomputed relations

    def using(self, **precomputed: DataFrame) -> Marketplace:
        """Return a copy of the model that uses the given precomputed relations."""
        return Marketplace(self.raw, self.thresholds, **(self._known | precomputed))

    def sharing(self, name: str) -> Marketplace:
        """Return a copy of the model with the named relation materialized for reuse."""
        return self.using(**{name: materialize(self.relation(name), name)})

    def sharing_attribution(self) -> Marketplace:
        """Return a copy of the model with item subtotals materialized for reuse by both facts and metrics."""
        subtotals = self.categorised_subtotals
        if "categorised_subtotals" not in self._known:
            subtotals = materialize(subtotals, "subtotals")
        return self.using(
            categorised_subtotals=subtotals,
            subtotals=subtotals.drop(attribution.CATEGORY),
        )

    def split_by(self, column: str) -> tuple[Marketplace, DataFrame]:
        """Materialize seller aggregates by month or category, for callers that also need overall seller metrics.

        Returns a copy of the model whose seller relations roll up these aggregates, along with the aggregates
        themselves, in which orders without items have a null seller.
        """
        deliveries = (
            self.categorised_deliveries
            if column == attribution.CATEGORY
            else self.deliveries
        )
        aggregates = materialize(
            sellers.aggregate_sellers(
                self.order_parts, deliveries, self.thresholds, [column]
            ),
            "tallies",
        )
        seller_totals = sellers.roll_up_aggregates(
            sellers.filter_with_seller(aggregates),
            ["seller_id"],
            sellers.SELLER_AGGREGATE_COLUMNS,
        )
        return self.using(seller_tallies=seller_totals), aggregates

    # Staging

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stage_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["market_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["order_items"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(
            self.raw["products"], self.raw["product_category_translation"]
        )

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw["sellers"])

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw["customers"]

    # Order item subtotals and attribution

    @cached_property
    def subtotals(self) -> DataFrame:
        """Revenue per order and seller."""
        return attribution.compute_seller_subtotals(self.stg_order_items)

    @cached_property
    def category_subtotals(self) -> DataFrame:
        """Revenue per order, seller and category."""
        return attribution.category_subtotals(
            attribution.categorise_lines(self.stg_order_items, self.stg_products)
        )

    @cached_property
    def categorised_subtotals(self) -> DataFrame:
        """Revenue per order and seller, with the seller's top category in the order."""
        return attribution.compute_seller_subtotals_with_category(
            self.category_subtotals
        )

    @cached_property
    def order_parts(self) -> DataFrame:
        """:attr:`subtotals` joined to orders of any status. Rows without a matching order are dropped."""
        return self.subtotals.join(self.raw["market_orders"], "order_id")

    @cached_property
    def attributed_orders(self) -> DataFrame:
        """Raw orders of any status that have at least one item, with their primary seller and revenue."""
        return self.raw["market_orders"].join(
            attribution.attribute_orders(self.subtotals), "order_id"
        )

    # Order facts, from narrowest to fully joined. The first three also retain the `stg_orders` columns.

    @cached_property
    def outcomes(self) -> DataFrame:
        """Delivered orders with their delivery metrics and review score."""
        return facts.with_outcomes(self.stg_orders, self.stg_reviews)

    @cached_property
    def deliveries(self) -> DataFrame:
        """:attr:`outcomes` with the primary seller and order revenue."""
        return facts.with_attribution(
            self.outcomes, attribution.attribute_orders(self.subtotals)
        )

    @cached_property
    def categorised_deliveries(self) -> DataFrame:
        """:attr:`deliveries` with the order's category."""
        return facts.with_attribution(
            self.outcomes, attribution.attribute_orders(self.categorised_subtotals)
        )

    @cached_property
    def int_order_facts(self) -> DataFrame:
        return facts.order_facts(self.categorised_deliveries, self.customers)

    def stored_facts_or(self, fallback_name: str) -> DataFrame:
        """Return the order facts if precomputed, otherwise the named narrower relation, which is cheaper to compute."""
        return self.relation(
            "int_order_facts" if "int_order_facts" in self._known else fallback_name
        )

    # Sellers

    @cached_property
    def seller_tallies(self) -> DataFrame:
        """Exact counts and sums used to derive :attr:`int_seller_metrics`."""
        deliveries = sellers.filter_with_seller(self.stored_facts_or("deliveries"))
        return sellers.aggregate_sellers(self.order_parts, deliveries, self.thresholds)

    @cached_property
    def int_seller_metrics(self) -> DataFrame:
        return sellers.compute_seller_metrics(self.seller_tallies)

    @cached_property
    def delivering_sellers(self) -> DataFrame:
        """Count, late rate and review score of delivered orders per seller. May omit sellers with no deliveries."""
        if self._known.keys() & {"seller_tallies", "int_seller_metrics"}:
            return self.int_seller_metrics
        deliveries = sellers.filter_with_seller(self.stored_facts_or("deliveries"))
        return sellers.with_rates(
            sellers.aggregate_facts_by_seller(deliveries, self.thresholds)
        )

    @cached_property
    def tiered_sellers(self) -> DataFrame:
        """The seller scorecard without the shares and ranks that require a global sort."""
        return sellers.with_risk_tier(self.int_seller_metrics, self.thresholds)

    @cached_property
    def seller_categories(self) -> DataFrame:
        """Aggregates per seller and category, with the seller's overall risk tier."""
        return marts.seller_categories(
            self.stored_facts_or("categorised_deliveries"), self.thresholds
        )

    # Marts

    @cached_property
    def mart_seller_risk(self) -> DataFrame:
        return marts.seller_risk(self.tiered_sellers)

    @cached_property
    def mart_revenue_concentration(self) -> DataFrame:
        return marts.build_revenue_concentration(self.int_seller_metrics)

    @cached_property
    def mart_category_risk(self) -> DataFrame:
        return marts.category_risk(
            marts.aggregate_by_category_and_tier(self.seller_categories)
        )

    @cached_property
    def mart_seller_correlation(self) -> DataFrame:
        return marts.build_seller_correlation(self.delivering_sellers, self.thresholds)
