"""Mix sources to target weights using only DataFrame operations.

A source with a target of 1.4 times its word count contributes one full copy of every document. The remaining 0.4 is a
Pareto sample (Rosén, "On Sampling with Probability Proportional to Size", 1997): documents are ranked by the odds of a
random number divided by their inclusion odds, then selected in rank order until the sample reaches its fixed size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stallwatch.operators.skew import lookup
from stallwatch.scratch import materialize, temporary

WORD = r"[^\x20\x09-\x0D]+"

# Number of rank ranges per source. Only the range containing the sample cutoff is sorted.
_RANK_RANGES = 4096


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    Attributes:
        weights: a mapping of source to weight (0 for unlisted sources), or a sequence of weights cycled over the
            sources in code point order, nulls last.
        budget: total word count of the mix, as a multiple of the corpus word count.
        max_epochs: cap on a source's contribution, as a multiple of its word count. Any excess is redistributed to
            the other sources by weight.
        length_bias: the probability of an extra copy is proportional to a document's word count raised to this power.
        fixed_size: unit of each source's sample size. With ``words``, a source is within half a document of its
            target. With ``documents``, it yields exactly the expected document count and meets its target on average.
        seed: random seed. The same seed gives the same mix regardless of row order or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    length_bias: float = 0.5
    fixed_size: Literal["words", "documents"] = "words"
    seed: int = 0


def word_count(column: str = "text") -> Column:
    return coalesce(regexp_count(column, lit(WORD)), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Add each row's ``size``, its ``source_size`` and ``target``, its ``copies`` in the mix and the words ``taken``.

    ``size`` defaults to the word count of the full ``text``. Null is treated as its own source, and documents without
    words get zero copies. Rows with the same ``doc_id`` (including null), source and size get the same random number
    and are sampled together.

    The sample is defined by one rank cutoff per source, computed from sums that are pre-aggregated before any shuffle.
    Texts are only joined to that small table, and no source has to be sorted or held in a single task.
    """
    sized_docs = docs.withColumn(
        "size", word_count() if size is None else coalesce(size, lit(0)).cast("long")
    )
    with temporary(sized_docs.select("doc_id", "source", "size"), "sizes") as sizes:
        targets = materialize(_compute_source_targets(sizes, recipe), "targets")
        plan = materialize(
            lookup(
                targets, _compute_rank_cutoffs(sizes, targets, recipe), "source", "left"
            ),
            "mix",
        )

    joined = lookup(
        sized_docs.drop("target"),
        plan.select("source", struct("*").alias("target")),
        "source",
    )
    target = col("target")
    is_sampled = coalesce(
        _pareto_rank(_inclusion_probability(target, recipe), recipe)
        <= target["cutoff"],
        lit(False),
    )
    copies = when(
        col("size") > 0, target["whole_copies"] + is_sampled.cast("long")
    ).otherwise(0)
    mixed = joined.withColumns(
        {
            "source_size": target["source_size"],
            "copies": copies,
            "target": target["words"],
        }
    )
    return mixed.withColumn("taken", col("copies") * col("size"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, with a 1-based ``copy`` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _compute_source_targets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's target in ``words``, split into ``whole_copies`` and a ``remainder``.

    The unpartitioned windows only process one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Sum as exact decimals, since a floating-point sum would depend on row order.
        F.sum(_sampling_weight(recipe).cast("decimal(18, 0)") * col("size"))
        .cast("double")
        .alias("preferred_size"),
    )
    weight = col("weight")
    cap = col("source_size") * recipe.max_epochs
    sources = sources.withColumn("weight", _source_weight(recipe.weights))

    # Water-filling: sources reach their caps in this order. Each row computes a level (words per unit of weight)
    # assuming exactly the preceding sources are capped. A wrong assumption always underestimates, so take the maximum.
    fill_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = coalesce(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    uncapped_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(fill_window) + weight
    )
    level = try_divide(
        F.sum("source_size").over(global_window) * recipe.budget - capped_words,
        uncapped_weight,
    )
    sources = sources.withColumn("level", when(weight > 0, level).otherwise(0))
    sources = sources.withColumn(
        "words", least(cap, weight * F.max("level").over(global_window))
    )

    whole_copies = coalesce(floor(try_divide("words", "source_size")), lit(0))
    remainder = col("words") - whole_copies * col("source_size")
    return sources.withColumns(
        {"whole_copies": whole_copies, "remainder": remainder}
    ).drop("weight", "level")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _sampling_weight(recipe: Recipe) -> Column:
    return ceil(1e6 * F.pow(greatest("size", lit(1)), recipe.length_bias))


def _inclusion_probability(target: Column, recipe: Recipe) -> Column:
    """Return the probability of an extra copy, scaled so a source's expected sampled words equal its remainder."""
    return least(
        lit(1.0),
        try_divide(
            _sampling_weight(recipe) * target["remainder"], target["preferred_size"]
        ),
    )


def _pareto_rank(probability: Column, recipe: Recipe) -> Column:
    """Return q / (1 + q), where q is the ratio of random odds to inclusion odds. This preserves order within [0, 1]."""
    bits = shiftrightunsigned(
        xxhash64("doc_id", "source", "size", lit(recipe.seed)), 12
    )
    uniform = (bits + 0.5) / 2.0**52
    numerator = uniform * (1 - probability)
    return numerator / (numerator + (1 - uniform) * probability)


def _compute_rank_cutoffs(
    sizes: DataFrame, targets: DataFrame, recipe: Recipe
) -> DataFrame:
    """Compute each source's cutoff: the rank of the last document that is at least half within the quota."""
    sample_targets = targets.filter(col("remainder") > 0).select(
        "source", struct("*").alias("target")
    )
    probability = _inclusion_probability(col("target"), recipe)
    in_words = recipe.fixed_size == "words"
    ranked = lookup(sizes.filter(col("size") > 0), sample_targets, "source").select(
        "source",
        "target.remainder",
        _pareto_rank(probability, recipe).alias("rank"),
        (col("size") if in_words else lit(1)).alias("amount"),
        probability.cast("decimal(13, 12)").alias("inclusion"),
    )
    ranked = ranked.withColumn("range", floor(col("rank") * _RANK_RANGES))

    source_window = Window.partitionBy("source")
    ranges = ranked.groupBy("source", "remainder", "range").agg(
        F.sum("amount").alias("amount"),
        F.sum("inclusion").alias("inclusion"),
        F.max("rank").alias("last_rank"),
    )
    quota = (
        col("remainder")
        if in_words
        else F.round(F.sum("inclusion").over(source_window)).cast("double")
    )
    ranges = ranges.withColumns(
        {
            "room": quota
            - F.sum("amount").over(source_window.orderBy("range"))
            + col("amount"),
            "rank_before": lag("last_rank").over(source_window.orderBy("range")),
        }
    )
    last_range = F.max(struct("range", "room", "rank_before")).alias("last")
    cutoff_ranges = (
        ranges.filter(col("room") > 0)
        .groupBy("source")
        .agg(last_range)
        .select("source", "last.*")
    )

    candidates = lookup(
        ranked, materialize(cutoff_ranges, "ranges"), ["source", "range"]
    )
    rank_totals = candidates.groupBy("source", "room", "rank_before", "rank").agg(
        F.sum("amount").alias("amount")
    )
    within_quota = F.sum("amount").over(source_window.orderBy("rank")) - col(
        "amount"
    ) / 2 <= col("room")
    rank_totals = rank_totals.withColumn(
        "cutoff", when(within_quota, col("rank")).otherwise(col("rank_before"))
    )
    return rank_totals.groupBy("source").agg(F.max("cutoff").alias("cutoff"))
