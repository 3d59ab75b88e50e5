"""An inverted file (IVF) index for approximate search that probes only a query's nearest cells.

Cells are clusters from spherical k-means (Dhillon and Modha, 2001). The number of cells a search
must probe depends on the data, so it is tuned against exact search results.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    percentile,
    xxhash64,
)

from corpusflow.functions.vectors import (
    is_nonzero_vector,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from corpusflow.operators.neighbours import (
    most_common_dimension,
    fall_back_to_exact_search,
    find_nearest_neighbours,
)
from corpusflow.operators.sizing import coalesce_partitions
from corpusflow.sources.scratch import materialize
from corpusflow.sources.tables import Table

log = logging.getLogger(__name__)

_CONVERGENCE_COSINE = 0.99
_MAX_ITERATIONS = 100
# Unit vectors are quantized to integers at this scale so that sums are independent of row order.
_QUANTIZATION_SCALE = 1 << 24


class CellIndex:
    """Centroids and the vectors assigned to their cells, stored at a path.

    Vectors have the columns ``candidate_id`` and ``vector``; queries have ``query_id`` and
    ``vector``. All vectors must have the same dimension.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "string"):
        self.spark = spark
        self.centres = Table(
            spark, f"{path}/centres", "cell_id int, centre array<double>"
        )
        self.vectors = Table(
            spark,
            f"{path}/vectors",
            f"candidate_id {id_type}, vector array<double>, similarity double, cell_id int",
            partition_by=["cell_id"],
        )
        self.settings = Table(spark, f"{path}/settings", "cells_to_visit int")

    def is_ready(self) -> bool:
        """Return whether the index has been built and tuned."""
        return bool(self.settings.labels())

    def prepare(
        self, vectors: DataFrame, queries: DataFrame, k: int, recall: float
    ) -> None:
        """Build an index sized for the number of vectors and tune it on typical queries."""
        self.build(vectors, choose_num_cells(*most_common_dimension(vectors)))
        num_probes = self.tune(queries, k, recall)
        log.info("A search of %s visits %d cells", self.vectors.path, num_probes)

    def build(self, vectors: DataFrame, cells: int) -> None:
        """Fit and store up to ``cells`` centroids, then write each vector to its nearest cell."""
        vectors = vectors.select("candidate_id", col("vector").cast("array<double>"))
        centroids, sizes = fit_centroids(vectors, cells)
        log.info(
            "Learned %d cells of up to %d vectors", len(sizes), sizes.max(initial=0)
        )
        cell_ids = np.arange(len(centroids), dtype=np.int32)
        centroid_data = {"cell_id": cell_ids, "centre": to_vectors(centroids)}
        self.centres.overwrite(
            self.spark.createDataFrame(pa.table(centroid_data)).coalesce(1)
        )
        centroids_bc = self.spark.sparkContext.broadcast(centroids)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cosines = (
                    normalize_rows(to_matrix(batch["vector"])) @ centroids_bc.value.T
                )
                batch = batch.append_column("similarity", pa.array(cosines.max(axis=1)))
                yield batch.append_column(
                    "cell_id", pa.array(cosines.argmax(axis=1), pa.int32())
                )

        assigned = vectors.mapInArrow(assign_cells, self.vectors.schema)
        self.vectors.overwrite(assigned.hint("rebalance", "cell_id"))

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> int:
        """Measure and store the number of cells a search must probe to reach ``recall``.

        The ground truth comes from an exact search for up to ``sample_size`` typical ``queries``.
        """
        sample = queries.orderBy(xxhash64("query_id"), "query_id").limit(sample_size)
        sample = materialize(self._with_nearest_cells(sample, None))
        vectors = self.vectors.read()
        cell_rank = array_position("buckets", col("cell_id"))
        ground_truth = find_nearest_neighbours(sample.drop("buckets"), vectors, k)
        # Safe to broadcast: the sample is small and each query has at most k matches.
        probe_orders = broadcast(ground_truth.join(sample.drop("vector"), "query_id"))
        match_cells = vectors.select("candidate_id", "cell_id").join(
            probe_orders, "candidate_id"
        )
        num_probes_df = match_cells.agg(
            coalesce(ceil(percentile(cell_rank, recall)), lit(1)).cast("int")
        )
        self.settings.overwrite(num_probes_df.toDF("cells_to_visit"))
        return self.cells_to_visit()

    def cells_to_visit(self) -> int:
        """Return the number of cells to probe per query, or the total cell count if untuned."""
        settings = self.settings.read().first()
        return settings.cells_to_visit if settings else self.centres.read().count()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` candidates from each query's nearest cells.

        Queries with fewer than ``k`` candidates fall back to exact search.
        """
        routed_queries = materialize(
            self._with_nearest_cells(queries, self.cells_to_visit())
        )
        vectors = self.vectors.read().withColumnRenamed("cell_id", "bucket")
        return fall_back_to_exact_search(
            find_nearest_neighbours(routed_queries, vectors, k),
            routed_queries,
            vectors,
            k,
        )

    def read_cell(self, cell_id: int) -> DataFrame:
        """Read the vectors of one cell, using partition pruning to skip the others."""
        return self.vectors.read().filter(col("cell_id") == cell_id)

    def _with_nearest_cells(self, queries: DataFrame, cells: int | None) -> DataFrame:
        """Add a ``buckets`` column with the ids of each query's nearest cells, nearest first."""
        centroids = self.centres.read().toArrow().sort_by("cell_id")
        if len(centroids) == 0:
            return queries.withColumn("buckets", array().cast("array<int>"))
        centroids_bc = self.spark.sparkContext.broadcast(to_matrix(centroids["centre"]))

        @arrow_udf("array<int>")
        def nearest_cells(batch: pa.Array) -> pa.Array:
            order = np.argsort(
                -to_matrix(batch) @ centroids_bc.value.T, axis=1, kind="stable"
            )
            return pa.array(list(order[:, :cells].astype(np.int32)))

        return queries.select(
            "query_id", "vector", nearest_cells("vector").alias("buckets")
        )


def choose_num_cells(
    dimensions: int, num_vectors: int, max_bytes: int = 16 << 20
) -> int:
    """Choose a cell count that balances the cost of ranking cells against scanning them.

    The centroids are broadcast, so they must fit in ``max_bytes``. This cap slows search on very
    large datasets but does not reduce recall, because the probe count is tuned afterwards.
    """
    return max(
        min(math.isqrt(num_vectors) // 4, max_bytes // max(8 * dimensions, 1)), 16
    )


def fit_centroids(
    vectors: DataFrame, cells: int, seeds_per_cell: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the unit-length centroids and sizes of non-empty cells.

    Fewer than ``cells`` centroids are returned only if the vectors have fewer distinct directions.
    Each iteration scans all vectors and shuffles one sum per cell and coordinate. The result is
    independent of input partitioning. Centroids are initialized by farthest-first traversal over a
    sample of ``seeds_per_cell`` vectors per cell.
    """
    if cells < 1:
        raise ValueError("There must be at least one cell")
    nonzero_vectors = coalesce_partitions(
        vectors.select("vector").filter(is_nonzero_vector("vector"))
    )
    seeds = _sample_seed_vectors(nonzero_vectors, cells * seeds_per_cell)
    if seeds is None:
        dimensions, count = most_common_dimension(vectors)
        return np.zeros((min(count, 1), dimensions)), np.full(min(count, 1), count)

    centroids = _add_farthest_seeds(seeds[:1], seeds, cells)
    for _ in range(_MAX_ITERATIONS):
        sums, sizes = _cell_sums(nonzero_vectors, centroids)
        active_centroids = centroids[sizes > 0]
        means = normalize_rows(sums[sizes > 0])
        means = np.where(means.any(axis=1, keepdims=True), means, active_centroids)
        if (
            sizes.all()
            and (means * active_centroids).sum(axis=1).min() >= _CONVERGENCE_COSINE
        ):
            break
        centroids = _add_farthest_seeds(means, seeds, len(centroids))
    else:
        log.warning("The centres had not settled after %d passes", _MAX_ITERATIONS)
    return active_centroids, sizes[sizes > 0]


def _sample_seed_vectors(vectors: DataFrame, limit: int) -> np.ndarray | None:
    """Sample up to ``limit`` distinct unit vectors by hash for centroid initialization."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = []
        for batch in batches:
            points = np.vstack(
                [
                    *sample,
                    np.rint(
                        normalize_rows(to_matrix(batch["vector"])) * _QUANTIZATION_SCALE
                    ),
                ]
            )
            hash_weights = np.random.default_rng(0).integers(
                1 << 62, size=points.shape[1]
            )
            hashes, unique_indices = np.unique(
                points.astype(np.int64) @ hash_weights, return_index=True
            )
            sample = [points[unique_indices[:limit]]]
        for points in sample:
            yield pa.record_batch({"hash": hashes[:limit], "point": to_vectors(points)})

    partition_samples = vectors.mapInArrow(
        sample_partition, "hash long, point array<double>"
    )
    seeds = partition_samples.distinct().orderBy("hash").limit(limit).toArrow()
    return normalize_rows(to_matrix(seeds["point"])) if len(seeds) else None


def _add_farthest_seeds(
    centroids: np.ndarray, seeds: np.ndarray, cells: int
) -> np.ndarray:
    """Add seeds farthest-first until there are ``cells`` centroids or no new direction remains."""
    max_similarity = (seeds @ centroids.T).max(axis=1)
    new_centroids = []
    while (
        len(centroids) + len(new_centroids) < cells and max_similarity.min() < 1 - 1e-10
    ):
        new_centroids.append(seeds[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, seeds @ new_centroids[-1])
    return np.vstack([centroids, *new_centroids])


def _cell_sums(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and count of the quantized unit vectors nearest to each centroid."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    shape = (centroids.shape[0], centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            increments = np.column_stack(
                [
                    np.rint(unit_vectors * _QUANTIZATION_SCALE),
                    np.ones(len(unit_vectors)),
                ]
            )
            np.add.at(
                totals,
                (unit_vectors @ centroids_bc.value.T).argmax(axis=1),
                increments.astype(np.int64),
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partials = vectors.mapInArrow(compute_partial_sums, "slot long, total long")
    aggregated = partials.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    centroids_bc.unpersist()
    totals = np.zeros(shape, np.int64)
    totals.flat[aggregated["slot"].to_numpy()] = aggregated["total"].to_numpy()
    return totals[:, :-1].astype(np.float64), totals[:, -1]
