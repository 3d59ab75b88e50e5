"""Test chunking, indexing and search queries against brute-force reference implementations.

Learned and approximate queries are checked against quality thresholds instead.
"""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from corpusflow.plans import vectors, vectors_sql
from tests.brute_force import articles as brute
from tests.brute_force import text
from tests.support import assert_same_rows, pick_columns, records, collect_with_json

HIT_COLUMNS = "chunk_id parent_id title chunk_text chunk_index"


@pytest.fixture
def index(data):
    rows = brute.index_rows(brute.current_articles(data.rows("article_changes")))
    return {row["chunk_id"]: row for row in rows}


@pytest.fixture
def queries(data):
    requests = data.rows("search_requests", "similarity_search")
    return {
        r["request_id"]: r["search_query"]
        for r in requests
        if text.terms(r["search_query"])
    }


@pytest.fixture
def true_scores(index, queries):
    cosine_scorer = brute.make_cosine_scorer(
        {key: row["embedding"] for key, row in index.items()}
    )
    return {
        request_id: cosine_scorer(text.embed(query))
        for request_id, query in queries.items()
    }


@pytest.fixture
def usable_vectors(data):
    return {
        row["vec_id"]: np.array(row["embedding"])
        for row in data.rows("embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }


def with_metadata(row):
    size = str(len(row["chunk_text"]))
    labels = {"source": "wiki", "splitter": "recursive_character"}
    return {**row, "metadata": {**labels, "chunk_size": size}}


def hit_rows(index, scores_by_request):
    return [
        {
            "request_id": request_id,
            "rank": rank,
            **pick_columns(index[key], HIT_COLUMNS),
            "score": score,
        }
        for request_id, scores in scores_by_request.items()
        for rank, key, score in text.rank_scores(scores, 5)
    ]


def normalize_vector(vector):
    return vector / (np.linalg.norm(vector) or 1)


def assert_min_recall(approx_hits, exact_hits, key):
    assert Counter(row[key] for row in approx_hits) == Counter(
        row[key] for row in exact_hits
    )
    cutoff_scores = {
        row[key]: row["score"]
        for row in sorted(exact_hits, key=lambda row: row["rank"])
    }
    assert sum(
        row["score"] >= cutoff_scores[row[key]] - 1e-6 for row in approx_hits
    ) >= 0.8 * len(approx_hits)


def test_build_chunks(spark, data):
    expected = map(
        with_metadata,
        brute.chunk_rows(brute.current_articles(data.rows("article_changes"))),
    )
    assert_same_rows(
        collect_with_json(vectors.build_chunks(spark, data.dir), "metadata"), expected
    )


def test_preview_chunks(spark, data):
    chunks = brute.chunk_rows(brute.current_articles(data.rows("article_changes")))
    preview = sorted(
        chunks, key=lambda chunk: (chunk["parent_id"], int(chunk["chunk_index"]))
    )[:5]
    expected = [
        with_metadata(chunk) | {"chunk_text": chunk["chunk_text"][:100]}
        for chunk in preview
    ]
    assert_same_rows(
        collect_with_json(vectors.preview_chunks(spark, data.dir), "metadata"), expected
    )


def test_embed_text(spark, data):
    documents = data.rows("documents")
    expected = [
        dict(pick_columns(row, "doc_id"), embedding=text.embed(row["text"]))
        for row in documents
    ]
    assert_same_rows(vectors.embed_text(spark, data.dir), expected)


def test_build_index(spark, data, index):
    actual = collect_with_json(vectors.build_index(spark, data.dir), "metadata")
    assert_same_rows(actual, map(with_metadata, index.values()))


def test_sync_index(spark, data, index):
    old_chunks = brute.chunk_rows(
        brute.current_articles(data.rows("article_changes"), up_to=12)
    )
    old_texts = {row["chunk_id"]: row["chunk_text"] for row in old_chunks}
    for key, row in index.items():
        is_unchanged = old_texts.get(key) == row["chunk_text"]
        row["action"] = (
            "kept" if is_unchanged else "changed" if key in old_texts else "added"
        )
    assert_same_rows(vectors.sync_index(spark, data.dir), index.values())


def test_similarity_search(spark, data, index, true_scores):
    assert_same_rows(
        vectors.similarity_search(spark, data.dir), hit_rows(index, true_scores)
    )


def test_approx_similarity_search(spark, data, index, true_scores):
    hits = records(vectors.approx_similarity_search(spark, data.dir))
    expected_scores = defaultdict(dict)
    for hit in hits:
        request_id = hit["request_id"]
        key = hit["chunk_id"]
        expected_scores[request_id][key] = true_scores[request_id][key]
    assert_same_rows(hits, hit_rows(index, expected_scores))
    assert_min_recall(hits, hit_rows(index, true_scores), "request_id")


def test_hybrid_article_search(spark, data, index, queries, true_scores):
    def rank_articles(chunk_scores):
        sorted_scores = sorted(chunk_scores.items(), key=lambda entry: entry[1])
        max_scores = {
            index[key]["parent_id"]: score
            for key, score in sorted_scores
            if round(score, 6) > 0
        }
        return {
            parent_id: rank for rank, parent_id, _ in text.rank_scores(max_scores, 50)
        }

    bm25_scorer = text.make_bm25_scorer(
        {key: row["chunk_text"] for key, row in index.items()}
    )
    titles = {row["parent_id"]: row["title"] for row in index.values()}
    expected = []
    for request_id, query in queries.items():
        vector_ranks = rank_articles(true_scores[request_id])
        keyword_ranks = rank_articles(bm25_scorer(query))
        rrf_scores = Counter()
        for parent_id, source_rank in [*vector_ranks.items(), *keyword_ranks.items()]:
            rrf_scores[parent_id] += 1 / (60 + source_rank)
        for rank, parent_id, score in text.rank_scores(rrf_scores, 5, decimals=9):
            hit = {
                "request_id": request_id,
                "rank": rank,
                "parent_id": parent_id,
                "score": score,
            }
            ranks = {
                "vector_rank": vector_ranks.get(parent_id),
                "keyword_rank": keyword_ranks.get(parent_id),
            }
            expected.append({**hit, **ranks, "title": titles[parent_id]})
    assert_same_rows(vectors.hybrid_article_search(spark, data.dir), expected)


def test_train_chunk_embedder_gives_same_article_chunks_higher_similarity(
    spark, data, index
):
    rows = records(vectors.train_chunk_embedder(spark, data.dir))
    assert sorted(row["chunk_id"] for row in rows) == sorted(index)
    embeddings = {
        (row["parent_id"], row["chunk_index"]): np.array(row["embedding"])
        for row in rows
    }
    assert {round(np.linalg.norm(vector), 9) for vector in embeddings.values()} <= {
        0,
        1,
    }
    parent_ids = sorted(
        parent_id for parent_id, chunk_index in embeddings if chunk_index == "1"
    )
    same_article_is_closer = [
        embeddings[parent_id, "0"] @ embeddings[parent_id, "1"]
        > embeddings[parent_id, "0"] @ embeddings[other_id, "1"]
        for parent_id, other_id in zip(parent_ids, parent_ids[1:] + parent_ids[:1])
    ]
    assert len(parent_ids) < 30 or fmean(same_article_is_closer) >= 0.75


def test_learned_similarity_search_returns_chunks_with_query_terms(
    spark, data, index, queries
):
    hits = records(vectors.learned_similarity_search(spark, data.dir))
    assert len(hits) == len(queries) * min(5, len(index))
    bm25_scorer = text.make_bm25_scorer(
        {key: row["chunk_text"] for key, row in index.items()}
    )
    relevance = {
        request_id: bm25_scorer(query) for request_id, query in queries.items()
    }
    hit_relevance = sum(
        relevance[hit["request_id"]].get(hit["chunk_id"], 0) for hit in hits
    )
    random_baseline = sum(
        sum(relevance[hit["request_id"]].values()) / len(index) for hit in hits
    )
    assert len(index) < 100 or hit_relevance > 3 * random_baseline


def test_evaluate_search_index(spark, data, index):
    rows = {
        row["chunk_id"]: row
        for row in records(vectors.evaluate_search_index(spark, data.dir))
    }
    assert sorted(rows) == sorted(index)
    cosine_scorer = brute.make_cosine_scorer(
        {key: row["embedding"] for key, row in rows.items()}
    )
    for key, row in rows.items():
        words = text.terms(index[key]["chunk_text"])
        if len(words) < 30:
            assert [name for name in row if row[name] is not None] == [
                "chunk_id",
                "embedding",
            ]
            continue
        assert row["search_query"] == " ".join(
            words[len(words) // 3 : -(len(words) // 3)]
        )
        _, hits, scores = zip(
            *text.rank_scores(cosine_scorer(row["query_embedding"]), 5)
        )
        assert row["hit_ids"] == list(hits) and row["hit_scores"] == pytest.approx(
            scores
        )
        assert row["found"] == (
            index[key]["chunk_text"] in [index[h]["chunk_text"] for h in hits]
        )
    found_flags = [row["found"] for row in rows.values() if row["found"] is not None]
    assert len(found_flags) < 100 or fmean(found_flags) >= 0.7


def test_approx_vector_neighbours(spark, data, usable_vectors):
    hits = records(vectors.approx_vector_neighbours(spark, data.dir))
    expected_scores = defaultdict(dict)
    for vec_id, neighbour_id in (
        pick_columns(row, "vec_id neighbour_id").values() for row in hits
    ):
        assert vec_id != neighbour_id
        expected_scores[vec_id][neighbour_id] = float(
            normalize_vector(usable_vectors[vec_id])
            @ normalize_vector(usable_vectors[neighbour_id])
        )
    expected = [
        {"vec_id": vec_id, "rank": rank, "neighbour_id": neighbour_id, "score": score}
        for vec_id, scores in expected_scores.items()
        for rank, neighbour_id, score in text.rank_scores(scores, 5)
    ]
    assert_same_rows(hits, expected)
    assert_min_recall(hits, data.sql(vectors_sql.VECTOR_NEIGHBOURS), "vec_id")


def test_train_index_cells(spark, data, usable_vectors):
    unit_vectors = {
        key: normalize_vector(vector)
        for key, vector in usable_vectors.items()
        if vector.any()
    }
    dim_counts = Counter(len(vector) for vector in unit_vectors.values())
    most_common_dim = max(dim_counts, key=lambda dim: (dim_counts[dim], dim), default=0)
    train_vectors = {
        key: vector
        for key, vector in unit_vectors.items()
        if len(vector) == most_common_dim
    }

    rows = records(vectors.train_index_cells(spark, data.dir))
    assert sorted(row["vec_id"] for row in rows) == sorted(train_vectors)
    centroids = {row["cell_id"]: np.array(row["centre"]) for row in rows}
    distinct_vectors = {tuple(np.round(vector, 6)) for vector in train_vectors.values()}
    assert sorted(centroids) == list(range(min(16, len(distinct_vectors))))
    for row in rows:
        similarities = {
            cell: centroid @ train_vectors[row["vec_id"]]
            for cell, centroid in centroids.items()
        }
        assert row["similarity"] == pytest.approx(
            similarities[row["cell_id"]], abs=1e-9
        )
        assert row["similarity"] >= max(similarities.values()) - 1e-6
    for cell, centroid in centroids.items():
        assert (
            centroid
            @ normalize_vector(
                sum(train_vectors[r["vec_id"]] for r in rows if r["cell_id"] == cell)
            )
            >= 0.98
        )
