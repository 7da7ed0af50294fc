"""Logistic regression on a few named features, fitted with MLlib and scored as a native column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, exp, explode, lit

# Task completion order affects the low bits of floating-point sums. Rounding keeps refits on the same rows identical.
_SIGNIFICANT_DIGITS = 9
_MAX_STEPS = 25

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, features: Sequence[str], reg_param: float = 0.0
    ) -> LogisticModel:
        """Fit on rows with a non-null boolean ``label``. If there are none, the model always predicts 0.5.

        With few features, iteratively reweighted least squares (IRLS) needs far fewer passes than gradient methods.
        """
        labelled = df.filter(col(label).isNotNull()).select(
            col(label).cast("double").alias("label"), *features
        )
        if labelled.isEmpty():
            return cls(0.0, dict.fromkeys(features, 0.0))
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(labelled)
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-8, maxIter=_MAX_STEPS
        )
        model = regression.fit(assembled)
        if model.summary.numIterations >= _MAX_STEPS:
            log.warning(
                "the fit of %s did not converge in %d steps; its inputs may separate it",
                label,
                _MAX_STEPS,
            )
        intercept, *weights = (
            float(f"{c:.{_SIGNIFICANT_DIGITS}g}")
            for c in (model.intercept, *model.coefficients)
        )
        return cls(intercept, dict(zip(features, weights, strict=True)))

    def probability(self) -> Column:
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        terms = {"intercept": self.intercept, **self.weights}
        coefficient_map = create_map(
            *(lit(element) for term in terms.items() for element in term)
        )
        return spark.range(1, numPartitions=1).select(
            explode(coefficient_map).alias("term", "coefficient")
        )
