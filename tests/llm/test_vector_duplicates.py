import math

import numpy as np
import pytest

from corpusflow.llm import vector_duplicates as operator
from corpusflow.llm.cap_filters import CapFilters, normalize_vectors
from corpusflow.llm.queries import embedding_classes
from corpusflow.llm.vector_duplicates import find_vector_duplicates
from tests.llm.corpora import (
    connected_component_ids,
    check_and_drop_passthrough,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, values, omit_columns


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows: list[tuple]) -> list[dict]:
    adjacency = np.zeros((len(rows), len(rows)), bool)
    vectors = [np.array(vector or [], float) for _, vector in rows]
    valid_indices = [
        i for i, v in enumerate(vectors) if np.isfinite(v).all() and v.any()
    ]
    for dim in {len(vectors[i]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(vectors[i]) == dim]
        unit_vectors = np.array([vectors[i] / math.hypot(*vectors[i]) for i in indices])
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = connected_component_ids(
        [vec_id for vec_id, _ in rows], np.argwhere(adjacency)
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": component,
            "kept": vec_id == component,
        }
        for (vec_id, _), degree, component in zip(
            rows, adjacency.sum(axis=1).tolist(), components
        )
    ]


def assert_matches_brute_force(spark, rows: list[tuple], **options) -> None:
    vectors_df = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )
    actual = check_and_drop_passthrough(
        find_vector_duplicates(vectors_df, recall=1 - 1e-7, **options)
    )
    assert_same_rows(
        [omit_columns(row, "embedding") for row in actual], brute_force(rows)
    )


def test_list_decoding_finds_exactly_the_directions_above_cap_threshold():
    filters = CapFilters.design(100, 36, cosine=0.95, recall=0.9)
    code = CapFilters(filters.words[:1], filters.rotations[:1], filters.cap)
    unit_vectors = normalize_vectors(
        np.random.default_rng(1).standard_normal((200, 36))
    )
    rows, filter_ids = code.decode(unit_vectors)
    a, b, c = (unit_vectors @ code.rotations[0]).reshape(200, 3, -1).transpose(
        1, 0, 2
    ) @ code.words[0]
    dot_products = a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    expected_rows, directions = np.nonzero(dot_products.reshape(200, -1) >= code.cap)
    assert rows.tolist() == expected_rows.tolist()
    assert (
        len(set(zip(filter_ids, directions)))
        == len(set(filter_ids))
        == len(set(directions))
    )


@pytest.mark.parametrize("vectors, dimensions", [(500, 64), (10**6, 64), (10**4, 300)])
def test_filters_have_high_recall_and_few_false_positives(vectors, dimensions):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(vectors, dimensions, cosine=0.95, recall=0.99)
    unit_vectors = normalize_vectors(rng.standard_normal((1000, dimensions)))
    filter_hits = set(zip(*filters.decode(unit_vectors)))

    def count_colliding_pairs(paired_vectors: np.ndarray) -> int:
        return len(
            {row for row, _ in filter_hits & set(zip(*filters.decode(paired_vectors)))}
        )

    assert count_colliding_pairs(rotate_vectors(unit_vectors, 0.95, rng)) >= 980
    assert count_colliding_pairs(np.roll(unit_vectors, 1, axis=0)) <= 5


def test_clusters_transitive_matches_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.standard_normal((60, 48)))
    chain = [base_vectors[:1]]
    for _ in range(15):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    loose_cluster = rotate_vectors(
        np.repeat(base_vectors[1:2], 120, axis=0), 0.974, rng
    )
    tight_clusters = rotate_vectors(
        np.repeat(base_vectors[1:3], 200, axis=0), 0.999, rng
    )
    above_threshold = rotate_vectors(base_vectors[10:30], 0.9501, rng)
    below_threshold = rotate_vectors(base_vectors[30:50], 0.9499, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            loose_cluster,
            tight_clusters,
            above_threshold * 1e200,
            below_threshold,
        ]
    ).tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 48,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = list(
        enumerate(
            [
                *vectors,
                *invalid_vectors,
                [1.0, 2.0],
                [1.0, 2.1],
                [1.0, 2.0, 0.0],
                [-3.0],
            ]
        )
    )
    rows += [rows[5], rows[5], (None, vectors[6]), (None, [7.0]), (7, vectors[8])]
    assert_matches_brute_force(spark, rows, tile=50)


def test_large_near_duplicate_cluster_avoids_pairwise_comparisons(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = operator._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(operator, "_tiles", tiles_spy)
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    cluster = rotate_vectors(np.repeat(base_vectors[:1], 5000, axis=0), 0.998, rng)
    rows = enumerate(np.vstack([base_vectors, cluster]).tolist())
    result = find_vector_duplicates(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )
    group_counts = values(
        result.groupBy("n_links", "kept").count(), "n_links", "kept", "count"
    )
    assert group_counts == [(0, True, 1999), (5000, False, 5000), (5000, True, 1)]
    assert tile_row_counts[0] < 3 * 7000


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_embedding_classes_on_sample_data(spark, sample):
    rows = [(row["vec_id"], row["embedding"]) for row in sample.rows("embeddings")]
    assert_same_rows(embedding_classes(spark, sample.dir), brute_force(rows))
