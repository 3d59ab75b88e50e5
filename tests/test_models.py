import numpy as np
import pytest

from corpusflow.jobs.topics import choose_search_parameters
from corpusflow.models.cells import CellIndex, fit_centroids
from corpusflow.models.term_vectors import TermVectorModel
from corpusflow.models.topics import TopicModel
from corpusflow.operators.retrieval import embed_text
from tests.support import assert_same_rows, executed_plan, make_df, records, values

TEXT = "id long, topic string, terms array<string>"
LABELLED_ROWS = [
    (0, "news", "vote vote law unique".split()),
    (1, "news", "law court vote".split()),
    (2, "finance", "bond yield bond".split()),
    (3, "finance", "yield law".split()),
    (4, "rare", []),
]


@pytest.fixture
def clustered(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(np.eye(8), 50, axis=0) + rng.normal(0, 0.05, (400, 8))
    return make_df(
        spark, "candidate_id long, vector array<double>", enumerate(points.tolist())
    )


def test_centroids_do_not_depend_on_partitioning(clustered):
    coalesced_centroids, _ = fit_centroids(clustered.coalesce(1), 5)
    repartitioned_centroids, cluster_sizes = fit_centroids(clustered.repartition(7), 5)
    assert (
        coalesced_centroids == repartitioned_centroids
    ).all() and cluster_sizes.sum() == 400


def test_centroid_count_is_capped_by_distinct_directions(spark):
    vectors = [([1.0, 0.0],), ([3.0, 0.0],), ([-1.0, 0.0],), ([0.0, 0.0],)]
    _, cluster_sizes = fit_centroids(
        make_df(spark, "vector array<double>", vectors), 16
    )
    assert sorted(cluster_sizes) == [1, 2]


def test_search_probes_one_cell_for_well_separated_clusters(spark, tmp_path, clustered):
    queries = clustered.withColumnRenamed("candidate_id", "query_id")
    index = CellIndex(spark, str(tmp_path), "long")
    index.build(clustered, cells=8)
    assert index.tune(queries, k=5, recall=0.99) == 1
    hits = CellIndex(spark, str(tmp_path), "long").search(
        queries.filter("query_id = 120"), k=5
    )
    assert all(
        100 <= candidate_id < 150 for candidate_id in values(hits, "candidate_id")
    )
    assert "PartitionFilters: [isnotnull(cell_id" in executed_plan(index.read_cell(3))

    # Corrupt the files of all other cells to verify that the search does not read them.
    (query_cell_id,) = values(
        index.vectors.read().filter("candidate_id = 120"), "cell_id"
    )
    for file in tmp_path.glob("vectors/*/cell_id=*/*.parquet"):
        if file.parent.name != f"cell_id={query_cell_id}":
            file.write_bytes(b"spoilt")
    assert_same_rows(index.search(queries.filter("query_id = 120"), k=5), hits)


def test_reloaded_embedder_gives_cooccurring_terms_similar_vectors(spark, tmp_path):
    texts = [
        ("cat purr",),
        ("kitten purr",),
        ("cat kitten",),
        ("car road",),
        ("truck road",),
    ] * 2
    model = TermVectorModel(spark, str(tmp_path), dimensions=2)
    model.train(make_df(spark, "t string", texts), "t", passes=4)
    input_df = make_df(
        spark, "t string", [("Cat",), ("kitten",), ("truck",), ("unseen",), (None,)]
    )
    embedded_df = embed_text(
        input_df, "t", TermVectorModel(spark, str(tmp_path)).embedder()
    )
    vectors = {row["t"]: np.array(row["embedding"]) for row in records(embedded_df)}
    assert (
        vectors["Cat"] @ vectors["kitten"]
        > 0.9
        > 0.2
        > abs(vectors["Cat"] @ vectors["truck"])
    )
    assert not vectors["unseen"].any() and not vectors[None].any()


def test_embedder_does_not_truncate_large_vocabulary(spark, tmp_path):
    def make_chunk(article, start):
        return " ".join(f"a{article}t{term}" for term in range(start, start + 30))

    rows = [
        (article, start, make_chunk(article, start))
        for article in range(3000)
        for start in (0, 10)
    ]
    chunks = make_df(spark, "article int, first int, t string", rows)
    model = TermVectorModel(spark, str(tmp_path))
    model.train(chunks, "t")
    embedded = values(
        embed_text(chunks, "t", model.embedder()), "article", "first", "embedding"
    )
    vectors = np.array([vector for *_, vector in embedded])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    same_article_sim, cross_article_sim = (
        (vectors[::2] * np.roll(vectors[1::2], shift, 0)).sum(axis=1)
        for shift in (0, -1)
    )
    assert np.mean(same_article_sim > cross_article_sim) >= 0.75


def test_topic_model_supports_many_topics(spark, tmp_path):
    rows = [(n, f"topic {n % 150}", ["the", f"word{n % 150}"] * 3) for n in range(450)]
    texts = make_df(spark, TEXT, rows)
    model = TopicModel(spark, str(tmp_path))
    model.train(texts)
    predictions = values(model.predict_held_out(texts, "id"), "id", "predicted_topic")
    assert predictions == [row[:2] for row in rows]


def test_held_out_prediction_matches_leave_one_out_retraining(spark, tmp_path):
    texts = make_df(spark, TEXT, LABELLED_ROWS)
    model = TopicModel(spark, str(tmp_path))
    model.train(texts)
    held_out_predictions = records(model.predict_held_out(texts, "id").drop("topic"))
    for held_out_id in (0, 4):
        model.train(texts.filter(texts.id != held_out_id))
        expected = [row for row in held_out_predictions if row["id"] == held_out_id]
        assert_same_rows(
            model.predict(texts.filter(texts.id == held_out_id), "id"), expected
        )


def test_held_out_prediction_is_null_for_only_labelled_text(spark, tmp_path):
    texts = make_df(spark, TEXT, [LABELLED_ROWS[0], (9, None, [])])
    model = TopicModel(spark, str(tmp_path))
    model.train(texts)
    predictions = values(
        model.predict_held_out(texts, "id"), "id", "predicted_topic", "confidence"
    )
    assert predictions == [(0, None, None), (9, "news", 1.0)]


def test_infers_search_parameters_from_query_text(spark, tmp_path):
    model = TopicModel(spark, str(tmp_path))
    model.train(make_df(spark, TEXT, LABELLED_ROWS[:4] * 5))
    request_rows = [
        (1, "bond yield", None),
        (2, "unheard of?", None),
        (3, "bond yield", "news"),
    ]
    requests = make_df(
        spark, "request_id long, search_query string, topic string", request_rows
    )
    search_params = choose_search_parameters(requests, model)
    assert values(search_params, "request_id", "topic", "search_depth") == [
        (1, "finance", "basic"),
        (2, "general", "advanced"),
        (3, "news", "basic"),
    ]
