import math
import random
from functools import partial

import numpy as np
import pytest

from corpusflow.functions.vectors import normalize_rows
from corpusflow.models.axes import AxisIndex
from corpusflow.operators import pivots
from corpusflow.operators.neighbours import build_knn_graph, find_nearest_neighbours
from corpusflow.operators.pivots import nearest_by_pivots
from corpusflow.sources.vector_shards import VectorShards
from tests.brute_force.articles import make_cosine_scorer
from tests.brute_force.text import rank_scores
from tests.support import (
    assert_same_rows,
    make_df,
    count_scanned_rows,
    measure_shuffle_bytes,
    values,
)

JOIN_STRATEGY_OPTIONS = [{}, {"max_broadcast_queries": 3, "tile_rows": 16}]


def make_quantized_vectors(count, seed):
    """Generate vectors with components in {-1, 0, 1} to produce tied scores and zero vectors."""
    rng = random.Random(seed)
    return {
        f"v{n}": [float(rng.randint(-1, 1)) for _ in range(3)] for n in range(count)
    }


def search(spark, queries, candidates, **options):
    return find_nearest_neighbours(
        make_df(spark, "query_id string, vector array<double>", queries),
        make_df(
            spark, "candidate_id string, vector array<double>", candidates
        ).repartition(3),
        k=4,
        **options,
    )


def expected_hits(query_id, scores):
    for rank, candidate_id, score in rank_scores(scores, 4):
        yield {
            "query_id": query_id,
            "candidate_id": candidate_id,
            "score": score,
            "rank": rank,
        }


@pytest.mark.parametrize("route", JOIN_STRATEGY_OPTIONS)
def test_exact_search_matches_brute_force(spark, route):
    queries = make_quantized_vectors(40, seed=1)
    candidates = make_quantized_vectors(150, seed=2)
    scorer = make_cosine_scorer(candidates)
    expected = [
        hit
        for key, query in queries.items()
        for hit in expected_hits(key, scorer(query))
    ]
    assert_same_rows(
        search(spark, queries.items(), candidates.items(), **route), expected
    )


@pytest.mark.parametrize("route", JOIN_STRATEGY_OPTIONS)
def test_deduplicates_candidates_by_id(spark, route):
    queries = make_quantized_vectors(20, seed=3)
    candidates = make_quantized_vectors(90, seed=4)
    expected = []
    for key, query in queries.items():
        ascending_scores = sorted(
            make_cosine_scorer(candidates)(query).items(), key=lambda entry: entry[1]
        )
        expected += expected_hits(
            key, {vector_id[:2]: score for vector_id, score in ascending_scores}
        )
    shared_id_rows = [
        (vector_id[:2], vector) for vector_id, vector in candidates.items()
    ]
    assert_same_rows(
        search(spark, queries.items(), shared_id_rows, shared_ids=True, **route),
        expected,
    )


def test_searches_large_and_small_grids_together(spark):
    rng = np.random.default_rng(4)
    large_group = {
        f"a{n}": vector
        for n, vector in enumerate(rng.normal(1, 0.002, (90, 8)).tolist())
    }
    small_group = {
        f"b{n}": vector for n, vector in enumerate(rng.normal(size=(9, 2)).tolist())
    }
    expected = []
    for group in (large_group, small_group):
        expected += [
            hit
            for key in group
            for hit in expected_hits(key, make_cosine_scorer(group)(group[key]))
        ]
    all_vectors = (large_group | small_group).items()
    assert_same_rows(
        search(spark, all_vectors, all_vectors, **JOIN_STRATEGY_OPTIONS[1]), expected
    )


def test_exact_search_shuffle_size_scales_linearly(spark):
    def measure_search_shuffle(num_vectors):
        points = np.random.default_rng(5).standard_normal((num_vectors, 64)).tolist()
        vectors = [(f"v{n}", point) for n, point in enumerate(points)]
        return measure_shuffle_bytes(
            spark,
            lambda: search(
                spark, vectors, vectors, **JOIN_STRATEGY_OPTIONS[1]
            ).collect(),
        )

    assert 0 < measure_search_shuffle(640) < 5 * measure_search_shuffle(160)


def measure_recall_and_comparison_ratio(
    spark, points: np.ndarray, **options
) -> tuple[float, float]:
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_df(
        spark, "id long, vector array<double>", enumerate(points.tolist())
    )
    comparisons = spark.sparkContext.accumulator(0)
    ann_search = partial(nearest_by_pivots, comparisons=comparisons, **options)
    hits = values(
        build_knn_graph(vectors, "id", "vector", 5, ann_search), "id", "score"
    )
    fifth_best_scores = np.partition(points @ points.T, -6)[:, -6]
    true_positives = sum(
        score >= fifth_best_scores[query_id] - 1e-6 for query_id, score in hits
    )
    return true_positives / (5 * len(points)), comparisons.value / len(points) ** 2


def test_approximate_search_comparison_ratio_decreases_with_input_size(spark):
    unclustered = np.random.default_rng(0).standard_normal((4000, 64))
    recalls, comparison_ratios = zip(
        *(
            measure_recall_and_comparison_ratio(spark, unclustered[:n])
            for n in (500, 4000)
        )
    )
    assert min(recalls) >= 0.8
    assert (
        comparison_ratios[0] < 0.6 and comparison_ratios[1] < 0.7 * comparison_ratios[0]
    )


def test_approximate_search_maintains_recall_across_many_regions(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(np.repeat(rng.normal(size=(300, 32)), 20, axis=0), 0.4)
    recall, comparison_ratio = measure_recall_and_comparison_ratio(
        spark, clustered, region_size=400
    )
    assert recall >= 0.8 and comparison_ratio < 0.2


def test_approximate_search_probes_more_regions_after_underestimate(spark, monkeypatch):
    estimate_regions = pivots._regions_needed
    underestimates = iter([1])
    monkeypatch.setattr(
        pivots,
        "_regions_needed",
        lambda *args: next(underestimates, 0) or estimate_regions(*args),
    )
    unclustered = np.random.default_rng(3).standard_normal((250, 16))
    recall, _ = measure_recall_and_comparison_ratio(spark, unclustered, region_size=30)
    assert recall >= 0.9


def test_axis_index_prunes_most_candidates(spark, tmp_path):
    rng = np.random.default_rng(2)
    candidate_matrix = rng.poisson(0.4, (4000, 128)) * rng.choice(
        [-1.0, 1.0], (4000, 128)
    )
    query_matrix = np.eye(128)[rng.integers(128, size=(100, 3))].sum(axis=1)
    vectors = make_df(
        spark,
        "candidate_id long, vector array<double>",
        enumerate(candidate_matrix.tolist()),
    )
    queries = make_df(
        spark, "query_id long, vector array<double>", enumerate(query_matrix.tolist())
    )
    index = AxisIndex(spark, str(tmp_path), "bigint")
    index.prepare(vectors, queries.filter("query_id < 50"), k=5, recall=0.95)
    eval_queries = queries.filter("query_id >= 50")
    approximate_pairs, exact_pairs = (
        set(values(hits, "query_id", "candidate_id"))
        for hits in (
            index.search(eval_queries, 5),
            find_nearest_neighbours(eval_queries, vectors, 5),
        )
    )
    assert len(approximate_pairs & exact_pairs) >= 0.8 * len(exact_pairs)
    assert "vector" not in index.entries.read().columns

    axes, ids = np.array(values(index.entries.read(), "axis", "candidate_id")).T
    candidates_by_query = {
        n: set(ids[np.isin(axes, np.flatnonzero(query_matrix[n]) + 1)])
        for n in range(50, 100)
    }
    assert sum(map(len, candidates_by_query.values())) <= 0.1 * 50 * 4000
    scores = normalize_rows(query_matrix) @ normalize_rows(candidate_matrix).T
    top_hits = {
        n: rank_scores({key: scores[n, key] for key in keys}, 5)
        for n, keys in candidates_by_query.items()
    }
    assert approximate_pairs == {
        (n, key) for n in top_hits for _, key, _ in top_hits[n]
    }


def test_multi_term_match_outranks_high_weight_single_term_matches(spark, tmp_path):
    rows = [(n, [3.0, 0.0, 1.0]) for n in range(300)] + [(300, [1.0, 1.0, 0.0])]
    vectors = make_df(spark, "candidate_id long, vector array<double>", rows)
    entries = [(1, n, vector[0] / math.hypot(*vector)) for n, vector in rows]
    index = AxisIndex(spark, str(tmp_path), "bigint")
    index.vectors.overwrite(vectors)
    index.entries.overwrite(
        make_df(spark, "axis int, candidate_id long, weight float", entries)
    )
    query = make_df(
        spark, "query_id long, vector array<double>", [(0, [1.0, 1.0, 0.0])]
    )
    hits = sorted(values(index.search(query, 5), "rank", "candidate_id"))
    assert hits == [(1, 300), (2, 0), (3, 1), (4, 2), (5, 3)]


def test_selective_vector_lookup_skips_most_stored_rows(spark, tmp_path):
    vectors = spark.range(50_000).selectExpr(
        "id AS candidate_id", "array(id, -id) AS vector"
    )
    store = VectorShards(spark, str(tmp_path), "bigint", shards=2048)
    store.overwrite(vectors, group_bytes=2048)
    lookup_df = vectors.filter("candidate_id % 2500 = 0")
    assert_same_rows(
        store.holding(lookup_df).join(lookup_df, "candidate_id", "left_semi"), lookup_df
    )
    assert count_scanned_rows(store.holding(lookup_df)) < 0.1 * count_scanned_rows(
        store.read()
    )
    assert store.holding(lookup_df.limit(0)).isEmpty()
