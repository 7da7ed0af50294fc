"""Approximate top-k maximum inner product search over balanced posting lists.

Based on Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021). Only the
centroids and their graph are held in memory; the posting lists are stored in a table. Vectors near a cluster boundary
are replicated to the adjacent clusters. A query traverses the graph to its nearest centroids, and probes only the lists
whose centroids are almost as close as the nearest one.

Clustering requires a distance metric, so each item is augmented with one dimension that raises its norm to the maximum
norm (Bachrach et al., 2014). A query's nearest neighbour is then the item with the largest inner product.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    size,
    xxhash64,
)

from stallwatch.llm.centroids import CentroidGraph, balanced_centroids
from stallwatch.llm.vectors import (
    Hits,
    most_common_shape,
    prune_duplicate_vectors,
    ids_and_matrix,
    search_in_blocks,
    packed_schema,
    ranked_hits,
    result_schema,
    scan_block,
    valid_vectors,
)
from stallwatch.llm.workers import (
    Batches,
    as_lists,
    map_batches,
    lengths_to_offsets,
    with_computed_columns,
)
from stallwatch.scratch import materialize
from stallwatch.sources.release import Release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a vector index.

    Attributes:
        list_size: target number of vectors per cluster, before replication.
        max_lists: maximum number of lists, bounding the graph's memory. Beyond it, lists grow and are read in blocks.
        sample_components: size of the sample used to fit the centroids, in components (vectors times dimensions).
        replicas: maximum number of lists that a vector is assigned to.
        replica_ratio: a vector is assigned only to centroids within this multiple of its minimum squared distance.
        block_components: approximate number of components a task holds at once, each for a list and for its queries.
    """

    list_size: int = 96
    max_lists: int = 16_384
    sample_components: int = 1 << 23
    replicas: int = 6
    replica_ratio: float = 1.3
    block_components: int = 1 << 17


@dataclass(frozen=True)
class Probe:
    """Limits a query to its ``lists`` nearest posting lists, pruning those beyond ``ratio`` times the minimum distance."""

    lists: int
    ratio: float


@dataclass(frozen=True)
class Router:
    """Assigns items to posting lists and selects the lists to probe for each query."""

    graph: CentroidGraph
    longest: float
    settings: IndexSettings

    def post(self, embeddings: pa.ListArray) -> tuple[pa.ListArray]:
        """Assign each vector to its nearest lists, skipping any closer to an already selected centroid than to the vector."""
        points = _augment_item_vectors(_to_matrix(embeddings), self.longest)
        list_ids, distances = self.graph.search(points, self.settings.replicas)
        is_selected = distances <= self.settings.replica_ratio * distances[:, :1]
        unit_centroids = _l2_normalize(self.graph.centroids[list_ids])
        point_similarity = np.einsum("pld,pd->pl", unit_centroids, points)
        for rank in range(1, list_ids.shape[1]):
            centroid_similarity = np.einsum(
                "pld,pd->pl", unit_centroids[:, :rank], unit_centroids[:, rank]
            )
            is_selected[:, rank] &= ~(
                is_selected[:, :rank]
                & (centroid_similarity > point_similarity[:, rank, None])
            ).any(axis=1)
        return (_to_list_array(list_ids, is_selected),)

    def select(self, probe: Probe, embeddings: pa.ListArray) -> tuple[pa.ListArray]:
        points = np.pad(_l2_normalize(_to_matrix(embeddings)), ((0, 0), (0, 1))).astype(
            np.float32
        )
        list_ids, distances = self.graph.search(points, probe.lists)
        return (
            _to_list_array(list_ids, distances / probe.ratio**2 <= distances[:, :1]),
        )


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their assigned posting lists (``cells``). An empty index has no router."""

    vectors: DataFrame
    router: Router | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by :meth:`save`. Only the graph (up to ``max_lists`` centroids) is read into memory."""
        release = Release.at(spark, path)
        if "graph" not in release:
            return cls(release["vectors"], None)
        nodes = release["graph"].toArrow().sort_by("cell")
        graph = CentroidGraph(
            *(np.stack(nodes[name].to_numpy()) for name in ("centroid", "neighbours"))
        )
        settings = IndexSettings(**release.notes["settings"])
        return cls(
            release["vectors"], Router(graph, release.notes["longest"], settings)
        )

    def save(self, output_dir: str, name: str = "index") -> str:
        """Publish the index for other applications, replacing any index of the same name, and return its path."""
        spark, metadata = self.vectors.sparkSession, {}
        release = Release(spark, output_dir, name)
        release.write("vectors", self.vectors)
        if self.router:
            centroids = self.router.graph.centroids
            neighbours = self.router.graph.neighbours
            nodes = {
                "cell": range(len(centroids)),
                "centroid": list(centroids),
                "neighbours": list(neighbours),
            }
            release.write("graph", spark.createDataFrame(pa.table(nodes)))
            metadata = {
                "longest": self.router.longest,
                "settings": asdict(self.router.settings),
            }
        release.publish(**metadata)
        return release.path

    def extended(self, vectors: DataFrame) -> VectorIndex:
        """Return this index with ``vectors`` added, or build a new index if it is empty. Invalid rows are dropped.

        Centroids are not refitted, so rebuild after adding many vectors or if their distribution drifts. Otherwise,
        searches must probe more and more lists to maintain recall.
        """
        if not self.router:
            return build_index(vectors)
        return VectorIndex(
            self.vectors.unionByName(_assign_cells(self._usable(vectors), self.router)),
            self.router,
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        sample_size: int = 256,
    ) -> tuple[Probe, float]:
        """Return the smallest probe reaching ``target_recall`` on up to ``sample_size`` queries, and its measured recall.

        Ground truth is computed by brute force in one pass over the index. The widest probe scans every list.
        """
        sample = (
            self._usable(queries)
            .dropDuplicates(["vec_id"])
            .orderBy(xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
        )
        if not len(sample):
            return Probe(1, 1.0), 1.0
        packed_hits = map_batches(
            self.vectors.drop("cells"),
            partial(_brute_force_search, k, sample),
            packed_schema("double"),
        )
        ground_truth = broadcast(
            ranked_hits(packed_hits, k, "double").select("query_id", "vec_id")
        )
        true_postings = self.vectors.join(ground_truth, "vec_id").select(
            "query_id", "vec_id", explode("cells").alias("cell")
        )
        expected = true_postings.distinct().toArrow().to_pandas()
        query_indices = expected["query_id"].map(
            {query_id: i for i, query_id in enumerate(sample["vec_id"].to_pylist())}
        )

        total_lists = len(self.router.graph.centroids)
        for probe in _widening_probes(total_lists):
            [cells] = self.router.select(probe, sample["embedding"].combine_chunks())
            is_probed = np.zeros((len(sample), total_lists), bool)
            is_probed[cells.value_parent_indices(), cells.values] = True
            by_neighbour = expected.assign(
                found=is_probed[query_indices.astype(int), expected["cell"]]
            ).groupby(["query_id", "vec_id"])
            measured_recall = (
                by_neighbour["found"].any().mean() if len(expected) else 1.0
            )
            if measured_recall >= target_recall:
                break
        log.info(
            "%s of %d lists has a recall of %.3f on %d queries",
            probe,
            total_lists,
            measured_recall,
            len(sample),
        )
        return probe, measured_recall

    def search(
        self, queries: DataFrame, k: int, probe: Probe | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

        If ``probe`` is omitted, :meth:`tune` selects one. Queries with fewer than ``k`` hits fall back to a full scan.
        """
        if not self.router:
            return queries.sparkSession.createDataFrame([], result_schema("double"))
        probe = probe or self.tune(queries, k)[0]
        queries = self._usable(queries)
        items = materialize(prune_duplicate_vectors(self.vectors, k), "items")
        hits = materialize(self._read_lists(queries, items, k, probe), "neighbours")
        complete_query_ids = hits.where(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        incomplete_queries = materialize(
            queries.join(complete_query_ids, "vec_id", "left_anti"), "short"
        )
        if incomplete_queries.isEmpty():
            return hits
        exhaustive_probe = Probe(len(self.router.graph.centroids), math.inf)
        complete_hits = hits.join(
            complete_query_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_hits.union(
            self._read_lists(incomplete_queries, items, k, exhaustive_probe)
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        dimension = self.router.graph.centroids.shape[1] - 1 if self.router else 0
        return (
            _filter_nonzero_vectors(queries)
            .where(size("embedding") == dimension)
            .drop("norm")
        )

    def _read_lists(
        self, queries: DataFrame, items: DataFrame, k: int, probe: Probe
    ) -> DataFrame:
        routed_queries = with_computed_columns(
            queries,
            col("embedding"),
            partial(self.router.select, probe),
            "cells array<int>",
        )
        query_cells, postings = (
            df.select("vec_id", "embedding", explode("cells").alias("cell"))
            for df in (materialize(routed_queries, "routes"), items)
        )
        block_counts = self._shares(query_cells), self._shares(postings)
        return ranked_hits(
            search_in_blocks(
                query_cells, postings, *block_counts, partial(scan_block, k), "double"
            ),
            k,
            "double",
        )

    def _shares(self, df: DataFrame) -> Column:
        """Return the number of blocks to split each list into. Collects at most ``max_lists`` counts to the driver."""
        rows_per_block = max(
            self.router.settings.block_components
            // self.router.graph.centroids.shape[1],
            1,
        )
        block_counts = [1] * len(self.router.graph.centroids)
        for cell, count in (
            df.groupBy("cell").count().where(col("count") > rows_per_block).collect()
        ):
            block_counts[cell] = math.ceil(count / rows_per_block)
        return from_json(lit(str(block_counts)), "array<int>")[col("cell")]


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index of all valid, nonzero vectors. See :mod:`~stallwatch.llm.vectors` for the validity rules."""
    dimension, count, max_norm = most_common_shape(_filter_nonzero_vectors(vectors))
    vectors = (
        _filter_nonzero_vectors(vectors)
        .where(size("embedding") == dimension)
        .drop("norm")
    )
    if not count:
        return VectorIndex(vectors, None)
    # Prefilter by hash so that each task does not send a full-size sample to the task that selects the lowest hashes.
    sample_size = max(settings.sample_components // dimension, 1)
    row_hash = xxhash64("vec_id", "embedding")
    sample = (
        vectors.where(pmod(row_hash, lit(count)) < 2 * sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )
    points = np.unique(
        _augment_item_vectors(ids_and_matrix(sample)[1], max_norm), axis=0
    )
    num_lists = min(
        math.ceil(count / settings.list_size), settings.max_lists, len(points)
    )
    router = Router(
        CentroidGraph.build(balanced_centroids(points, num_lists)), max_norm, settings
    )
    return VectorIndex(_assign_cells(vectors, router), router)


def _assign_cells(vectors: DataFrame, router: Router) -> DataFrame:
    return materialize(
        with_computed_columns(
            vectors, col("embedding"), router.post, "cells array<int>"
        ),
        "index",
    )


def _widening_probes(total_lists: int) -> Iterator[Probe]:
    num_lists, slack = 2, 0.02
    while num_lists < total_lists:
        yield Probe(num_lists, 1 + slack)
        num_lists = math.ceil(num_lists * 1.25)
        slack = slack * 1.15
    yield Probe(total_lists, math.inf)


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return valid_vectors(vectors).where(col("norm") > 0)


def _brute_force_search(k: int, queries: pa.Table, batches: Batches) -> Batches:
    top_hits = Hits.none()
    for batch in batches:
        top_hits = top_hits.best(k, scan_block(k, queries, batch))
    yield from top_hits.packed().to_batches()


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _augment_item_vectors(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))]
    ).astype(np.float32)


def _to_list_array(list_ids: np.ndarray, is_selected: np.ndarray) -> pa.ListArray:
    return as_lists(
        lengths_to_offsets(is_selected.sum(axis=1)),
        list_ids[is_selected].astype(np.int32),
    )
