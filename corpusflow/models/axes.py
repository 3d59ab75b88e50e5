"""An inverted index for approximate search over sparse vectors, such as hashed term vectors.

An axis is a signed coordinate, and a short query is non-zero on only a few axes. Its best matches
have an unusually large value on at least one of them but can otherwise be dissimilar, so they are
scattered across k-means cells. This index instead adds each vector to the posting lists of the few
axes where its z-score is most extreme. Posting lists do not store the vectors themselves. Every
candidate in the posting lists of a query's axes is fetched and scored exactly, so a match is missed
only if it appears in none of those lists.
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile,
    size,
)

from corpusflow.functions.batches import sliced_udf, iter_batch_slices
from corpusflow.functions.vectors import to_matrix, normalize_rows
from corpusflow.operators.neighbours import (
    fall_back_to_exact_search,
    find_nearest_neighbours,
    compute_recall,
)
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.scratch import drop_materialized, materialize
from corpusflow.sources.tables import Table
from corpusflow.sources.vector_shards import VectorShards

log = logging.getLogger(__name__)

LISTINGS_SCHEMA = "array<struct<axis: int, weight: float>>"
COORDINATE_SUMS_SCHEMA = "i long, n double, x double, xx double"

# Coordinate i (1-based) maps to axis i if its value is positive and -i if negative.
_NONZERO_AXES_SQL = (
    "array_remove(transform(vector, (x, i) -> CAST(sign(x) AS INT) * (i + 1)), 0)"
)


class AxisIndex:
    """Per-axis posting lists and their vectors, stored at a path.

    Column names follow ``find_nearest_neighbours``.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "string"):
        schema = f"axis int, candidate_id {id_type}, weight float"
        self.entries = Table(spark, f"{path}/lists", schema)
        self.vectors = VectorShards(spark, f"{path}/vectors", id_type)

    def is_ready(self) -> bool:
        """Return whether the index has been written."""
        return bool(self.entries.labels())

    def prepare(
        self, vectors: DataFrame, queries: DataFrame, k: int, recall: float
    ) -> None:
        """Build the index with enough axes per vector to reach ``recall`` on typical queries.

        Recall is measured with an end-to-end search. The number of axes per vector grows until the
        target is met or every dimension is indexed.
        """
        top_axes = make_axis_ranker(coordinate_sums(vectors))
        queries = materialize(queries)
        ground_truth = materialize(
            find_nearest_neighbours(queries, vectors, k).filter("score > 0")
        )
        match_query_axes = broadcast_if_small(
            ground_truth.join(queries, "query_id").selectExpr(
                "candidate_id", f"{_NONZERO_AXES_SQL} AS asked"
            )
        )
        first_match_rank = array_position(
            "axes", get(array_intersect("axes", "asked"), 0)
        )
        estimated_num_axes = coalesce(
            ceil(percentile(first_match_rank, recall)), lit(1)
        )
        num_axes, dimensions = (
            vectors.join(match_query_axes, "candidate_id")
            .withColumn("axes", top_axes(None)["axis"])
            .agg(estimated_num_axes, F.max(size("vector")))
            .first()
        )
        while True:
            postings = materialize(
                vectors.select("candidate_id", inline(top_axes(num_axes)))
            )
            measured_recall = compute_recall(
                search_lists(postings, vectors, queries, k), ground_truth
            )
            if measured_recall >= recall or num_axes >= dimensions:
                break
            drop_materialized(postings)
            num_axes = min(dimensions, num_axes + 1 + num_axes // 4)
        self.vectors.overwrite(vectors)
        self.entries.overwrite(
            postings.hint("rebalance", "axis").sortWithinPartitions("axis")
        )
        drop_materialized(postings)
        level = logging.INFO if measured_recall >= recall else logging.WARNING
        log.log(
            level,
            "%d axes a vector give recall %.3f: %s",
            num_axes,
            measured_recall,
            self.entries.path,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run ``search_lists`` on the stored index, reading only shards that contain candidates."""
        postings = self.entries.read()
        vectors = self.vectors.read()
        return search_lists(postings, vectors, queries, k, holding=self.vectors.holding)


def search_lists(
    postings: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    holding: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates from each query's posting lists.

    Queries with fewer than ``k`` candidates fall back to exact search. ``holding`` prunes the scan:
    given a DataFrame of candidate ids, it returns a subset of the vectors that includes those ids.
    """
    queries = materialize(queries.withColumn("buckets", expr(_NONZERO_AXES_SQL)))
    query_axes = [
        axis for (axis,) in queries.select(explode("buckets")).distinct().collect()
    ]
    grouped_postings = postings.filter(col("axis").isin(query_axes)).groupBy(
        "candidate_id"
    )
    candidate_axes = broadcast_if_small(
        grouped_postings.agg(collect_list("axis").alias("axes"))
    )
    pruned_vectors = holding(candidate_axes) if holding else vectors
    candidates = pruned_vectors.join(candidate_axes, "candidate_id").withColumn(
        "bucket", explode("axes")
    )
    return fall_back_to_exact_search(
        find_nearest_neighbours(queries, candidates, k, shared_ids=True),
        queries,
        vectors,
        k,
    )


def make_axis_ranker(sums: DataFrame) -> Callable[[int | None], Column]:
    """Return a function that builds a column of each vector's top N axes by absolute z-score.

    Means and standard deviations come from ``sums``, one or more ``coordinate_sums`` results.
    """
    totals = sums.groupBy("i").sum("n", "x", "xx").toArrow().sort_by("i")
    _, counts, value_sums, square_sums = (
        column.to_numpy() for column in totals.columns
    )
    # Round so that floating-point summation order cannot break ties between axes.
    means = np.round(value_sums / counts, 9)
    mean_squares = np.round(square_sums / counts, 9)
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 1e-9))

    def top_axes(num_axes: int | None) -> Column:
        @sliced_udf(LISTINGS_SCHEMA)
        def rank_axes(batch: pa.Array) -> pa.Array:
            deviations = normalize_rows(to_matrix(batch)) - means
            order = np.argsort(-np.abs(deviations) / stddevs, axis=1, kind="stable")[
                :, :num_axes
            ]
            deviations = np.take_along_axis(deviations, order, axis=1)
            axes = np.where(deviations < 0, -1, 1) * (order + 1)
            fields = [
                axes.ravel().astype(np.int32),
                np.abs(deviations).ravel().astype(np.float32),
            ]
            offsets = np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]
            postings = pa.StructArray.from_arrays(fields, ["axis", "weight"])
            return pa.ListArray.from_arrays(offsets, postings)

        return rank_axes("vector")

    return top_axes


def coordinate_sums(vectors: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares per coordinate of the L2-normalized vectors."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            sums = [(unit_vectors**power).sum(axis=0) for power in (0, 1, 2)]
            yield pa.record_batch(
                [np.arange(unit_vectors.shape[1]), *sums], ["i", "n", "x", "xx"]
            )

    partials = vectors.select("vector").mapInArrow(
        compute_partial_sums, COORDINATE_SUMS_SCHEMA
    )
    return partials.groupBy("i").sum("n", "x", "xx").toDF(*partials.columns)
