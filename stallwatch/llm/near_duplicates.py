"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Groups are computed exactly, without enumerating the pairs within each group:

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Prune documents that share too few shingles with the corpus to have a match. This removes most documents.
3. Index the rest with :mod:`~stallwatch.llm.signatures` and verify each against the pivot (the most likely match) of
   each of its signatures. This connects a group of near duplicates in linear work.
4. For signatures that still span several groups, verify all pairs that could connect two of those groups.

To get the similar pairs themselves, use :func:`jaccard_join`, which verifies all candidates from the same index.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from stallwatch.llm.shingles import shared_tokens, with_set_summaries
from stallwatch.llm.signatures import POSTINGS_SCHEMA, Similarity
from stallwatch.llm.text import sanitize_text
from stallwatch.operators.components import connected_components
from stallwatch.operators.skew import lookup
from stallwatch.scratch import freeing_shuffles, materialize, temporary

# A signature's posting list is split into shards of roughly this size, each compared in its own task.
_HOLDERS_PER_SHARE = 256


class SimilarityGraph(NamedTuple):
    """Equivalence classes of documents with identical shingle sets, and the similarity links between classes.

    Attributes:
        members: each row's ``doc_id``, ``n_shingles`` and ``class_id``.
        links: ``class_id``, a higher ``other_class_id``, their ``n_common`` shingles and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarityGraph:
    """Return each similar pair of distinct shingle sets once. Duplicates share a class and are not expanded into pairs.

    A class is identified by its lowest ``doc_id``, with a hash replacing null or duplicate ids. A text that is null or
    has no words has no links and shares its class only with duplicates of its row. Other columns are dropped.

    The cost grows with the number of links, so use :func:`near_duplicate_groups` if only the groups are needed.
    """
    with _build_shingle_sets(
        _with_nodes(docs.select("doc_id", "text"), _find_ambiguous_ids(docs)),
        similarity,
    ) as (summaries, sets):
        with temporary(
            sets.mapInArrow(similarity.postings, POSTINGS_SCHEMA), "postings"
        ) as postings:
            candidates = _pairs_across_groups(
                _cross_group_postings(postings.withColumn("group", col("node")))
            )
            # Normalize the order, since two signatures may generate the same pair in opposite orders.
            ordered = candidates.withColumns(
                {"node": least("node", "other"), "other": greatest("node", "other")}
            )
            links = _verified(ordered.distinct(), sets, similarity).select(
                col("node").alias("class_id"),
                col("other").alias("other_class_id"),
                col("common").cast("long").alias("n_common"),
                (col("common") / col("either")).alias("jaccard"),
            )
            links = materialize(links, "links")
        classes = _distinct_sets(summaries).select(
            "set_digest", col("node").alias("first")
        )
        members = lookup(summaries, classes, "set_digest", "left").withColumn(
            "class_id", coalesce("first", "node")
        )
        return SimilarityGraph(
            materialize(members.select("doc_id", "n_shingles", "class_id"), "members"),
            links,
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles`` and ``component_id`` (lowest id in its connected component).

    A text that is null or has no words has no shingles and no links. Rows with a null or duplicate id are treated as
    regular documents and distinguished by their text. A group with only null ids has a null ``component_id``.
    Other columns are dropped.
    """
    members = _assign_groups(
        _with_nodes(docs.select("doc_id", "text"), _find_ambiguous_ids(docs)),
        similarity,
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "group").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest id in each of the :func:`near_duplicate_groups`, preserving all columns."""
    ambiguous_ids = _find_ambiguous_ids(docs)
    nodes = _with_nodes(docs, ambiguous_ids)
    lowest_id_node = min_by(
        "node", struct(col("doc_id").isNull(), "doc_id", "node")
    ).alias("node")
    members = _assign_groups(nodes, similarity)
    representatives = members.groupBy("group").agg(lowest_id_node).select("node")
    nodes_to_drop = materialize(
        members.select("node").subtract(representatives), "dropped"
    )

    # Only rows with a duplicate id can be identical, so limit the cost of dropDuplicates to those.
    deduplicated = lookup(
        nodes, ambiguous_ids.select("doc_id"), "doc_id"
    ).dropDuplicates(["node"])
    unique_nodes = nodes.filter(col("is_ambiguous").isNull()).unionByName(deduplicated)
    return unique_nodes.join(nodes_to_drop, "node", "left_anti").select("row.*")


def _find_ambiguous_ids(docs: DataFrame) -> DataFrame:
    ambiguous_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(col("doc_id").isNull() | (col("count") > 1))
    )
    return materialize(
        ambiguous_ids.select("doc_id", lit(True).alias("is_ambiguous")), "ambiguous"
    )


def _with_nodes(docs: DataFrame, ambiguous_ids: DataFrame) -> DataFrame:
    """Add a ``node`` key that identifies one text: the row's id, or a hash if the id is null or duplicated."""
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    node = when(col("is_ambiguous"), xxhash64("doc_id", sanitize_text())).otherwise(
        col("doc_id").cast("long")
    )
    return lookup(rows, ambiguous_ids, "doc_id", "left").withColumn("node", node)


@contextmanager
def _build_shingle_sets(
    nodes: DataFrame, similarity: Similarity
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield per-row set summaries and the tokens of the distinct sets that share enough shingles to have a match."""
    summaries = with_set_summaries(
        nodes.select("doc_id", "node", "text"), similarity.width
    ).drop("text")
    with freeing_shuffles(nodes.sparkSession), temporary(
        summaries, "summaries"
    ) as rows:
        [(total_shingles,)] = rows.agg(coalesce(F.sum("n_shingles"), lit(0))).collect()
        sets = shared_tokens(
            nodes,
            _distinct_sets(rows).select("node", "size"),
            similarity.width,
            total_shingles,
        )
        with temporary(
            sets.filter(_meets_threshold(size("tokens"), col("size"), similarity)),
            "sets",
        ) as candidate_sets:
            yield rows, candidate_sets


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return the ``set_digest``, lowest ``node`` and ``size`` of each distinct non-empty set."""
    non_empty = summaries.filter(col("n_shingles") > 0)
    return non_empty.groupBy("set_digest").agg(
        F.min("node").alias("node"), F.max("n_shingles").cast("int").alias("size")
    )


def _assign_groups(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, ``n_shingles`` and ``group`` (the root node of its component)."""
    with _build_shingle_sets(nodes, similarity) as (summaries, sets):
        groups = _with_groups(
            _distinct_sets(summaries), _find_component_roots(sets, similarity)
        ).select("set_digest", "group")
        members = lookup(summaries, groups, "set_digest", "left").withColumn(
            "group", coalesce("group", "node")
        )
        return materialize(members.drop("set_digest"), "members")


def _find_component_roots(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component."""
    with temporary(
        sets.mapInArrow(similarity.postings, POSTINGS_SCHEMA), "postings"
    ) as postings:
        roots = connected_components(
            _verified(_pairs_with_pivots(postings), sets, similarity).select(
                "node", "other"
            )
        )
        with temporary(
            _cross_group_postings(_with_groups(postings, roots)), "contested"
        ) as cross_group_postings:
            cross_group_links = _verified(
                _pairs_across_groups(cross_group_postings), sets, similarity
            )
            return connected_components(
                roots.union(cross_group_links.select("node", "other"))
            )


def _pairs_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each posting with its signature's pivot: the node most tolerant of differences (lowest size / reach)."""
    pivot_key = struct(col("size") / col("reach"), "node", "size", "reach")
    pivots = postings.groupBy("signature").agg(
        F.min(pivot_key).alias("other"), count("*").alias("holders")
    )
    pairs = lookup(postings, pivots.filter(col("holders") > 1), "signature")
    return _distinct_pairs(pairs.filter(col("node") != col("other.node")))


def _cross_group_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of signatures that span several groups, with the posting count and largest group of each."""
    group_counts = postings.groupBy("signature", "group").count()
    signature_stats = group_counts.groupBy("signature").agg(
        count("*").alias("groups"),
        F.sum("count").alias("holders"),
        F.max(struct("count", "group"))["group"].alias("largest"),
    )
    return lookup(
        postings, signature_stats.filter(col("groups") > 1).drop("groups"), "signature"
    )


def _pairs_across_groups(postings: DataFrame) -> DataFrame:
    """Pair each posting outside its signature's largest group with that signature's postings in other groups."""
    n_shards = ceil(col("holders") / _HOLDERS_PER_SHARE)
    replicated = postings.filter(col("group") != col("largest")).select(
        "signature",
        explode(sequence(lit(0), n_shards - 1)).alias("share"),
        struct("node", "size", "reach", "group").alias("other"),
    )
    salted = postings.withColumn("share", pmod(xxhash64("node"), n_shards))
    is_canonical_order = (col("group") == col("largest")) | (
        col("group") < col("other.group")
    )
    return _distinct_pairs(
        lookup(salted, replicated, ["signature", "share"]).filter(is_canonical_order)
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    size_filter = (col("size") <= col("other.reach")) & (
        col("other.size") <= col("reach")
    )
    return (
        pairs.filter(size_filter)
        .select("node", col("other.node").alias("other"))
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs that meet the threshold, with their intersection (``common``) and union (``either``) sizes.

    A shingle unique to one document cannot be in an intersection, so comparing shared tokens is sufficient.
    """
    joined = lookup(
        lookup(pairs, sets.toDF("other", "other_size", "other_tokens"), "other"),
        sets,
        "node",
    )
    intersection_size = size(array_intersect("tokens", "other_tokens"))
    union_size = col("size") + col("other_size") - intersection_size
    matches = joined.filter(_meets_threshold(intersection_size, union_size, similarity))
    return matches.select(
        "node", "other", intersection_size.alias("common"), union_size.alias("either")
    )


def _meets_threshold(part: Column, total: Column, similarity: Similarity) -> Column:
    return (
        part.cast("long") * similarity.ratio.denominator
        >= total.cast("long") * similarity.ratio.numerator
    )


def _with_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup(rows, roots, "node", "left")
        .withColumn("group", coalesce("root", "node"))
        .drop("root")
    )
