"""Predict at purchase time whether an order will be delivered late."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from stallwatch.functions.delivery import (
    DELIVERED_AT,
    PROMISED_AT,
    PURCHASED_AT,
    days_between,
    start_of_day,
)
from stallwatch.models.logistic import LogisticModel
from stallwatch.operators.combine import build_summary_rows
from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize

TRAINING_CUTOFF = date(2018, 5, 1)

FEATURES = ("seller_log_odds", "state_log_odds", "same_state", "promised_days")

# Prior weights, in orders, for smoothing late rates toward the global rate. Sellers vary widely, so a few orders are
# informative; states vary little, so it takes many orders to distinguish one from the average.
SELLER_PRIOR_ORDERS = 10
STATE_PRIOR_ORDERS = 150

MAX_PROMISED_DAYS = 90

_FOLDS = 10
_PENALTY = 1e-4


def predict_lateness(
    orders: DataFrame,
    sellers: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
    max_promised_days: int = MAX_PROMISED_DAYS,
) -> tuple[DataFrame, LogisticModel]:
    """Train on orders purchased and delivered before ``cutoff``, and score orders purchased on or after it.

    ``orders`` holds deliveries with the customer's state. The features are the target-encoded seller and customer
    state, a same-state shipment flag, and the promised delivery days. The result also includes
    ``baseline_probability``, the seller's unsmoothed late rate in the training set.

    Promised days are capped at ``max_promised_days`` so that a mistyped date cannot dominate the fit.
    """
    dataset = materialize(
        _assign_folds(orders, cutoff, max_promised_days), "lateness-cases"
    )
    is_training = col("fold").isNotNull()
    n_train, n_late = (
        dataset.filter(is_training).agg(count("*"), count_if("is_late")).first()
    )

    prior_rate = (n_late + 1) / (n_train + 2)
    by_seller = _out_of_fold_target_encoding(
        dataset, "seller_id", SELLER_PRIOR_ORDERS, prior_rate
    ).join(sellers, "seller_id", "left")
    seller_late_rate = when(col("seller_id").isNotNull(), col("late_fraction"))
    by_seller = by_seller.select(
        "seller_id",
        "fold",
        "seller_state",
        col("log_odds").alias("seller_log_odds"),
        coalesce(
            seller_late_rate, lit(n_late / n_train if n_train else prior_rate)
        ).alias("baseline_probability"),
    )
    by_state = _out_of_fold_target_encoding(
        dataset, "customer_state", STATE_PRIOR_ORDERS, prior_rate
    ).drop("late_fraction")
    by_state = materialize(
        by_state.withColumnRenamed("log_odds", "state_log_odds"), "state-records"
    )

    same_state = when(col("seller_state") == col("customer_state"), 1.0).otherwise(0.0)
    encoded = lookup(
        lookup(dataset, by_seller, ["seller_id", "fold"]),
        by_state,
        ["customer_state", "fold"],
    )
    encoded = materialize(
        encoded.withColumn("same_state", same_state).drop("seller_id"),
        "lateness-inputs",
    )

    model = LogisticModel.fit(
        encoded.filter(is_training), "is_late", FEATURES, _PENALTY
    )
    predictions = encoded.filter(~is_training).select(
        "order_id",
        "is_late",
        model.probability().alias("late_probability"),
        "baseline_probability",
    )
    return predictions, model


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and the baseline.

    AUC is null unless there are both late and on-time orders.
    """
    has_both_classes = predictions.select("is_late").distinct().count() == 2
    labelled = predictions.withColumn("label", col("is_late").cast("double"))

    def build_metrics(predictor: str, probability_col: str) -> dict[str, object]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, numBins=0
        )
        return {
            "predictor": predictor,
            "scored_orders": count("*"),
            "late_orders": count_if("is_late"),
            "area_under_roc": lit(
                evaluator.evaluate(labelled) if has_both_classes else None
            ).cast("double"),
            "mean_squared_error": avg((col(probability_col) - col("label")) ** 2),
        }

    return build_summary_rows(
        labelled,
        [
            build_metrics("model", "late_probability"),
            build_metrics("baseline", "baseline_probability"),
        ],
    )


def _assign_folds(orders: DataFrame, cutoff: date, max_promised_days: int) -> DataFrame:
    """Select the training and scoring orders, assigning a hash-based ``fold`` for training and null for scoring."""
    cutoff_ts = start_of_day(cutoff)
    is_training = (col(PURCHASED_AT) < cutoff_ts) & (col(DELIVERED_AT) < cutoff_ts)
    promised_days = greatest(
        lit(0), least(days_between(PURCHASED_AT, PROMISED_AT), lit(max_promised_days))
    )
    return orders.filter(
        col("is_late").isNotNull() & (is_training | (col(PURCHASED_AT) >= cutoff_ts))
    ).select(
        "order_id",
        "is_late",
        "seller_id",
        "customer_state",
        promised_days.cast("double").alias("promised_days"),
        when(is_training, pmod(xxhash64("order_id"), lit(_FOLDS))).alias("fold"),
    )


def _out_of_fold_target_encoding(
    dataset: DataFrame, key: str, prior_orders: int, prior_rate: float
) -> DataFrame:
    """Compute the smoothed log-odds and late rate per ``key`` and fold, from training orders in the *other* folds.

    Excluding an order's own fold prevents target leakage. Orders to be scored have a null fold, so they are encoded
    from the full training set without contributing to it.
    """
    counts = dataset.groupBy(key, "fold").agg(
        count("fold").alias("orders"),
        count_if(col("fold").isNotNull() & col("is_late")).alias("late"),
    )
    total, late = (
        F.sum(name).over(Window.partitionBy(key)) - col(name)
        for name in ("orders", "late")
    )
    odds = (late + prior_orders * prior_rate) / (
        total - late + prior_orders * (1 - prior_rate)
    )
    return counts.select(
        key,
        "fold",
        log(odds).alias("log_odds"),
        try_divide(late, total).alias("late_fraction"),
    )
