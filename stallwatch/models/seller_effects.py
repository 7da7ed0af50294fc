"""Seller effects on review scores, controlling for product category and customer state.

Scores are modelled by ridge regression on three crossed factors: seller, category and customer state. The fit runs on
cells: one row per combination of the three, with its ``orders`` count and its ``excess``, the sum of its scores'
deviations from the global mean.

Given the effects of the category and state levels, each seller's effect has a closed form, which eliminates the sellers
from the normal equations. The reduced system is solved by conjugate gradient, with one pass over the sellers per
iteration. Only vectors with one value per level are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    struct,
)

from stallwatch.operators.attribution import CATEGORY
from stallwatch.operators.sellers import filter_with_seller
from stallwatch.scratch import materialize, temporary

# Shrinks every effect towards 0 as if it had this many extra orders with the mean score.
RIDGE_PENALTY = 10.0

# The fit raises an error if either limit is exceeded.
MAX_LEVELS = 2_000_000
MAX_ITERATIONS = 500

_COVARIATES = (CATEGORY, "customer_state")
_TOLERANCE = 1e-11


def compute_adjusted_scores(
    facts: DataFrame, penalty: float = RIDGE_PENALTY, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute each reviewed seller's raw mean score and its score adjusted for category and customer state."""
    reviewed = filter_with_seller(facts).filter(col("avg_review_score").isNotNull())
    cells = reviewed.groupBy(
        "seller_id", *(_level(factor).alias(factor) for factor in _COVARIATES)
    ).agg(
        count("*").alias("orders"),
        F.sum(col("avg_review_score").cast("double")).alias("stars"),
    )
    cells = materialize(cells, "score-cells")
    global_mean = cells.agg(F.sum("stars") / F.sum("orders")).first()[0] or 0.0
    cells = cells.withColumn("excess", col("stars") - col("orders") * global_mean)

    order_count = F.sum("orders")
    levels = cells.select(
        explode(array(*_COVARIATES)).alias("level"), "orders"
    ).groupBy("level")
    levels = (
        levels.agg(order_count.alias("orders"))
        .limit(MAX_LEVELS + 1)
        .toArrow()
        .sort_by("level")
    )
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"there are more than {MAX_LEVELS} categories and states")

    indexed_cells = _map_levels_to_values(cells, levels, np.arange(len(levels)))
    seller_cells = collect_list(struct(*_COVARIATES, "orders", "excess")).alias("cells")
    with temporary(
        indexed_cells.groupBy("seller_id").agg(seller_cells).select("cells"),
        "seller-cells",
    ) as sellers:
        effects = _solve_conjugate_gradient(
            lambda x: penalty * x
            + _sum_residuals_by_level(sellers, penalty, x, with_excess=False),
            _sum_residuals_by_level(
                sellers, penalty, np.zeros(len(levels)), with_excess=True
            ),
            levels["orders"].to_numpy() + penalty,
            max_steps,
        )

    residual_sum = F.sum(col("excess") - col("orders") * sum(map(col, _COVARIATES)))
    return (
        _map_levels_to_values(cells, levels, effects)
        .groupBy("seller_id")
        .agg(
            order_count.alias("reviewed_orders"),
            (F.sum("stars") / order_count).alias("raw_score"),
            (global_mean + residual_sum / (order_count + penalty)).alias(
                "adjusted_score"
            ),
        )
    )


def _level(factor: str) -> Column:
    """Build a level key that is unique across all factors and values, including null and empty values."""
    return concat_ws("=", lit(factor), factor)


def _map_levels_to_values(
    cells: DataFrame, levels: pa.Table, values: np.ndarray
) -> DataFrame:
    """Replace each cell's category and state levels with the corresponding entries of ``values``."""
    lookup_df = broadcast(
        cells.sparkSession.createDataFrame(
            pa.table({"level": levels["level"], "value": values})
        )
    )
    for factor in _COVARIATES:
        cells = (
            cells.join(lookup_df.toDF(factor, "value"), factor)
            .drop(factor)
            .withColumnRenamed("value", factor)
        )
    return cells


def _sum_residuals_by_level(
    sellers: DataFrame, penalty: float, effects: np.ndarray, with_excess: bool
) -> np.ndarray:
    """Sum the cell residuals per level after partialling out the seller effects.

    A cell's response is its order count times the sum of its level effects, plus ``excess`` if ``with_excess`` is set.
    """

    def sum_partition_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(effects))
        for batch in batches:
            seller_idx = batch["cells"].value_parent_indices().to_numpy()
            category, state, orders, excess = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            response = (
                orders * (effects[category] + effects[state]) + with_excess * excess
            )
            residuals = (
                response
                - orders
                * (
                    np.bincount(seller_idx, response)
                    / (np.bincount(seller_idx, orders) + penalty)
                )[seller_idx]
            )
            sums += np.bincount(category, residuals, len(sums)) + np.bincount(
                state, residuals, len(sums)
            )
        yield pa.record_batch({"level": np.flatnonzero(sums), "part": sums[sums != 0]})

    level_sums = (
        sellers.mapInArrow(sum_partition_residuals, "level long, part double")
        .groupBy("level")
        .sum("part")
        .toArrow()
    )
    return np.bincount(level_sums[0].to_numpy(), level_sums[1].to_numpy(), len(effects))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite operator, preconditioned by its approximate ``diagonal``."""
    solution = np.zeros(len(rhs))
    direction = np.zeros(len(rhs))
    residual = rhs
    rho = np.inf
    for _ in range(max_steps):
        preconditioned = residual / diagonal
        if np.abs(preconditioned).max(initial=0) < _TOLERANCE:
            return solution
        direction = preconditioned + direction * (residual @ preconditioned / rho)
        rho = residual @ preconditioned
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError(
        f"the effects of categories and states did not converge in {max_steps} steps"
    )
