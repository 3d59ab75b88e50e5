"""Approximate nearest neighbour search within one large set of vectors.

A fixed fraction of the vectors is sampled as pivots, and each vector is assigned to the *region* of
its nearest pivot, so region size is independent of dataset size. Assignment runs the same search
recursively against the much smaller pivot set. A query probes a few regions, and within each only
the nearest *cells* (small clusters). Each match is emitted in both directions, which roughly halves
the number of cells to probe. Probe counts depend on the data and are calibrated on sample queries.
A multi-region search is then validated against the sample's exact neighbours and retried with more
probes if recall is below the target.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from corpusflow.functions.vectors import to_matrix, normalize_rows
from corpusflow.operators.neighbours import (
    fall_back_to_exact_search,
    find_nearest_neighbours,
    compute_recall,
    top_k_per_row,
)
from corpusflow.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_VECTORS_PER_CELL = 16
_UNSCORED_SENTINEL = -2.0
# Multipliers for each step's allowed miss rate, one per attempt. Exact search is the last fallback.
_MISS_FRACTIONS = (1, 1 / 2, 1 / 4, 1 / 16, 0)


def nearest_by_pivots(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.9,
    region_size: int = 4096,
    trial_queries: int = 256,
    tile_trials: int = 32,
    comparisons: Accumulator | None = None,
    mutual: bool = True,
) -> DataFrame:
    """Approximate ``find_nearest_neighbours`` at the target ``recall``.

    Each tile of a region calibrates its cell probes on ``tile_trials`` exact searches. With several
    regions, the result meets the target recall on a sample of ``trial_queries`` queries.
    ``mutual`` means that each query is also a candidate with the same id. ``comparisons`` counts
    the dot products within regions, including those for cell selection and calibration.
    """

    def search(
        query_df: DataFrame, candidate_df: DataFrame, cell_recall: float
    ) -> DataFrame:
        def search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
            hits, num_comparisons = _probe_cells(
                queries, candidates, k, cell_recall, tile_trials, mutual
            )
            if comparisons:
                comparisons.add(num_comparisons)
            return hits

        options = {
            "shared_ids": True,
            "max_broadcast_queries": 0,
            "compare": search_tile,
        }
        hits = find_nearest_neighbours(query_df, candidate_df, k, **options).join(
            queries, "query_id", "left_semi"
        )
        return fall_back_to_exact_search(hits, queries, candidates, k)

    num_candidates = candidates.count()
    is_pivot = (
        pmod(xxhash64("candidate_id", lit(num_candidates)), lit(region_size)) == 0
    )
    pivots, metrics = materialize_with_metrics(
        candidates.filter(is_pivot), pivots=count("*")
    )
    if num_candidates <= region_size or not metrics["pivots"]:
        return search(queries, candidates, recall)

    size_options = {
        "region_size": region_size,
        "trial_queries": trial_queries,
        "tile_trials": tile_trials,
    }
    find_pivots = partial(
        nearest_by_pivots, comparisons=comparisons, mutual=False, **size_options
    )
    candidates_as_queries = candidates.withColumnRenamed("candidate_id", "query_id")
    assignments = find_pivots(candidates_as_queries, pivots, 1, math.sqrt(recall))
    assignments = assignments.selectExpr(
        "query_id AS candidate_id", "candidate_id AS bucket"
    )
    bucketed_candidates = materialize(candidates.join(assignments, "candidate_id"))

    recall_filter = expr("query_id != candidate_id") if mutual else lit(True)
    trial = materialize(
        queries.orderBy(xxhash64("query_id"), "query_id").limit(trial_queries)
    )
    true_hits = materialize(
        find_nearest_neighbours(trial, candidates, k).filter(recall_filter)
    )
    for miss_fraction in _MISS_FRACTIONS:
        step_recall = 1 - miss_fraction * (1 - math.sqrt(recall))
        num_probes = _regions_needed(
            trial, true_hits, bucketed_candidates, pivots, step_recall
        )
        probes = find_pivots(queries, pivots, num_probes, step_recall).groupBy(
            "query_id"
        )
        probes = probes.agg(collect_list("candidate_id").alias("buckets"))
        bucketed_queries = materialize(queries.join(probes, "query_id"))
        hits = search(bucketed_queries, bucketed_candidates, step_recall)
        measured_recall = compute_recall(hits.filter(recall_filter), true_hits)
        log.info(
            "Visiting %d of %d regions gives recall %.3f",
            num_probes,
            metrics["pivots"],
            measured_recall,
        )
        if measured_recall >= recall:
            return hits
        drop_materialized(bucketed_queries)
    return find_nearest_neighbours(queries, candidates, k)


def _regions_needed(
    trial: DataFrame,
    true_hits: DataFrame,
    placed: DataFrame,
    pivots: DataFrame,
    recall: float,
) -> int:
    """Estimate how many of its nearest regions a query must probe to reach ``recall``."""
    # Safe to broadcast: there are at most k hits for each of the few sample queries.
    hit_regions = materialize(
        placed.join(broadcast(true_hits), "candidate_id")["query_id", "bucket"]
    )
    max_probes = 256
    while True:
        probes = find_nearest_neighbours(trial, pivots, max_probes).withColumnRenamed(
            "candidate_id", "bucket"
        )
        hit_ranks = hit_regions.join(probes, ["query_id", "bucket"], "left").fillna(
            max_probes + 1, ["rank"]
        )
        (num_probes,) = hit_ranks.agg(ceil(percentile("rank", recall))).first()
        if (num_probes or 1) <= max_probes:
            return num_probes or 1
        max_probes *= 4


def _probe_cells(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    recall: float,
    sample_size: int,
    mutual: bool,
) -> tuple[pa.Table, int]:
    """Return each query's top candidates from its nearest cells, and the dot product count."""
    queries, candidates = queries.sort_by("query_id"), candidates.sort_by(
        "candidate_id"
    )
    query_ids = queries["query_id"]
    candidate_ids = candidates["candidate_id"]
    column_names = ["query_id", "candidate_id", "score"]
    if not (len(queries) and len(candidates)):
        return (
            pa.table([query_ids[:0], candidate_ids[:0], np.empty(0)], column_names),
            0,
        )
    query_vecs, candidate_vecs = (
        normalize_rows(to_matrix(table["vector"])) for table in (queries, candidates)
    )

    cell_ids = (candidate_vecs @ candidate_vecs[::_VECTORS_PER_CELL].T).argmax(axis=1)
    centroids = np.zeros((cell_ids.max() + 1, candidate_vecs.shape[1]))
    np.add.at(centroids, cell_ids, candidate_vecs)

    def rank_cells(vectors: np.ndarray) -> np.ndarray:
        return (-vectors @ normalize_rows(centroids).T).argsort(kind="stable").argsort()

    cell_ranks = rank_cells(query_vecs)
    sample_idx = np.random.default_rng(0).permutation(len(query_vecs))[:sample_size]
    rows, neighbour_idx = top_k_per_row(query_vecs[sample_idx] @ candidate_vecs.T, k)
    hit_ranks = cell_ranks[sample_idx[rows], cell_ids[neighbour_idx]]
    if mutual:
        query_cells = cell_ranks[sample_idx[rows]].argmin(axis=1)
        hit_ranks = np.minimum(
            hit_ranks,
            rank_cells(candidate_vecs[neighbour_idx])[
                np.arange(len(neighbour_idx)), query_cells
            ],
        )
    probe_mask = cell_ranks <= np.quantile(hit_ranks, recall, method="higher")

    scores = np.full(
        (len(query_vecs), len(candidate_vecs)), _UNSCORED_SENTINEL, np.float32
    )
    for cell_id in range(len(centroids)):
        query_mask = probe_mask[:, cell_id]
        candidate_mask = cell_ids == cell_id
        scores[np.ix_(query_mask, candidate_mask)] = (
            query_vecs[query_mask] @ candidate_vecs[candidate_mask].T
        )
    setup_comparisons = (
        len(candidate_vecs) + len(query_vecs) + len(neighbour_idx)
    ) * len(centroids) + len(sample_idx) * len(candidate_vecs)

    def rescore_hits(rows: np.ndarray, columns: np.ndarray) -> list:
        is_scored = scores[rows, columns] > _UNSCORED_SENTINEL
        rows = rows[is_scored]
        columns = columns[is_scored]
        exact_scores = np.einsum("ij,ij->i", query_vecs[rows], candidate_vecs[columns])
        return [query_ids.take(rows), candidate_ids.take(columns), exact_scores]

    hit_tables = [pa.table(rescore_hits(*top_k_per_row(scores, k)), column_names)]
    if mutual:
        hit_query_ids, hit_candidate_ids, exact_scores = rescore_hits(
            *top_k_per_row(scores.T, k)[::-1]
        )
        hit_tables.append(
            pa.table([hit_candidate_ids, hit_query_ids, exact_scores], column_names)
        )
    return pa.concat_tables(hit_tables), setup_comparisons + int(
        (scores > _UNSCORED_SENTINEL).sum()
    )
