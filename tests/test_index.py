from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder, model_embedder
from corpusflow.jobs.index import VectorIndex
from tests.support import make_df, values

CHUNK_SCHEMA = "chunk_id string, title string, chunk_text string"


def make_tagged_embedder(run_id, name="stamps"):
    """Return a stub embedder whose vectors identify the run that produced them."""
    return Embedder(name, lambda text: array(lit(float(run_id))))


@pytest.fixture
def open_index(spark, tmp_path):
    return lambda *embedder: VectorIndex(
        spark, str(tmp_path / "index"), *embedder, schema=CHUNK_SCHEMA
    )


def make_request_df(spark, query):
    return make_df(spark, "request_id long, search_query string", [(1, query)])


def test_sync_embeds_only_new_and_changed_chunks(spark, open_index):
    old_chunks = [
        ("kept", "Old", "same"),
        ("edited", "Old", "text"),
        ("gone", "Old", "x"),
    ]
    new_chunks = [
        ("kept", "New", "same"),
        ("edited", "New", "Text"),
        ("added", "New", "x"),
    ]
    open_index(make_tagged_embedder(1)).build(make_df(spark, CHUNK_SCHEMA, old_chunks))
    for run_id in (2, 3):
        open_index(make_tagged_embedder(run_id)).sync(
            make_df(spark, CHUNK_SCHEMA, new_chunks)
        )
        assert values(open_index().read(), "chunk_id", "title", "embedding") == [
            ("added", "New", [2.0]),
            ("edited", "New", [2.0]),
            ("kept", "New", [1.0]),
        ]


def test_vectors_from_different_embedders_are_never_mixed(spark, open_index):
    chunks_df = make_df(spark, CHUNK_SCHEMA, [("a", "A", "text")])
    open_index(make_tagged_embedder(1)).build(chunks_df)
    other_index = open_index(make_tagged_embedder(2, "org/other model v1.5"))
    with pytest.raises(ValueError, match="other model"):
        other_index.search(make_request_df(spark, "text"))
    other_index.sync(chunks_df)
    assert values(other_index.read(), "embedding") == [[2.0]]


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_build_rejects_duplicate_or_null_keys(spark, open_index, keys):
    with pytest.raises(ValueError, match="chunk_id"):
        open_index().build(
            make_df(spark, CHUNK_SCHEMA, [(key, "T", "text") for key in keys])
        )


def test_search_with_custom_model(spark, open_index):
    def load_model():
        return lambda texts: np.array(
            [[text.count("a"), text.count("b")] for text in texts], float
        )

    index = open_index(model_embedder("letters", load_model))
    index.build(
        make_df(
            spark, CHUNK_SCHEMA, [("1", "T", "aaa"), ("2", "T", "bb"), ("3", "T", None)]
        )
    )
    hits_df = index.search(make_request_df(spark, "bob"), ["chunk_id"])
    assert values(hits_df, "rank", "chunk_id", "score") == [
        (1, "2", 1),
        (2, "1", 0),
        (3, "3", 0),
    ]


@pytest.mark.parametrize("sparse", [True, False])
def test_approximate_search_pads_results_and_rejects_stale_index(
    spark, open_index, sparse
):
    index = open_index(replace(HASHING_EMBEDDER, sparse=sparse))
    index.build(
        make_df(
            spark,
            CHUNK_SCHEMA,
            [("a", "A", "river"), ("b", "B", "stone"), ("c", "C", "?")],
        )
    )
    index.prepare_approximate_search()
    hits_df = index.search(
        make_request_df(spark, "stone"), ["chunk_id"], approximate=True
    )
    assert values(hits_df, "rank", "chunk_id") == [(1, "b"), (2, "a"), (3, "c")]
    index.sync(make_df(spark, CHUNK_SCHEMA, [("a", "A", "river")]))
    with pytest.raises(ValueError, match="not prepared"):
        index.search(make_request_df(spark, "stone"), approximate=True)
