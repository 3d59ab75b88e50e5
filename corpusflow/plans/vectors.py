"""Queries that build chunks, embeddings and vector indexes, and search them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, size

from corpusflow import schemas
from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.functions.vectors import is_nonzero_vector, is_valid_vector
from corpusflow.jobs.evaluation import evaluate_index
from corpusflow.jobs.index import VectorIndex, write_chunks
from corpusflow.models.cells import CellIndex
from corpusflow.models.term_vectors import TermVectorModel
from corpusflow.operators import retrieval
from corpusflow.operators.changes import VERSION, get_current_rows
from corpusflow.operators.chunks import (
    DEFAULT_CHUNKING,
    ChunkSettings,
    build_article_chunks,
)
from corpusflow.operators.cleaning import clean_articles
from corpusflow.operators.neighbours import most_common_dimension, build_knn_graph
from corpusflow.operators.pivots import nearest_by_pivots
from corpusflow.operators.profiles import chunk_preview
from corpusflow.operators.sizing import repartition_if_small
from corpusflow.sources.datasets import read_dataset, read_searches
from corpusflow.sources.scratch import new_scratch_path
from corpusflow.sources.tables import Table


def build_chunks(
    spark: SparkSession, data_dir: str, chunking: ChunkSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Build the chunks table from the current articles."""
    return _materialize_chunks(
        read_dataset(spark, data_dir, "article_changes"), chunking
    )


def preview_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five chunks, truncated to 100 characters, to inspect the splitter output."""
    return chunk_preview(build_chunks(spark, data_dir))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bag-of-words embedding for every document."""
    documents = repartition_if_small(read_dataset(spark, data_dir, "documents"))
    return retrieval.embed_text(documents, "text").select("doc_id", "embedding")


def build_index(
    spark: SparkSession, data_dir: str, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Build the vector index for the current articles and read it back from storage."""
    return _build_vector_index(build_chunks(spark, data_dir), embedder).read()


def sync_index(
    spark: SparkSession, data_dir: str, indexed_version: int = 12
) -> DataFrame:
    """Build the index as of ``indexed_version``, then sync it; ``action`` is the change type."""
    feed = read_dataset(spark, data_dir, "article_changes")
    index = _build_vector_index(
        _materialize_chunks(feed.filter(col(VERSION) <= indexed_version))
    )
    before_sync = index.read()
    index.sync(_materialize_chunks(feed))
    return retrieval.compare_with_index(index.read(), before_sync).drop(
        "metadata", "indexed_embedding"
    )


def similarity_search(
    spark: SparkSession, data_dir: str, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Return the five chunks most similar to each logged article query."""
    return _build_vector_index(build_chunks(spark, data_dir), embedder).search(
        _read_queries(spark, data_dir)
    )


def approx_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``similarity_search`` on chunks that weight a query term highly; may miss matches."""
    index = _build_vector_index(build_chunks(spark, data_dir))
    index.prepare_approximate_search()
    return index.search(_read_queries(spark, data_dir), approximate=True)


def hybrid_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles for each query by combining vector and keyword rankings."""
    chunks = build_article_chunks(
        _clean_current_articles(read_dataset(spark, data_dir, "article_changes"))
    )
    return retrieval.hybrid_article_search(chunks, _read_queries(spark, data_dir))


def train_chunk_embedder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder on the chunks and return each chunk's embedding."""
    chunks = build_chunks(spark, data_dir)
    embedded = retrieval.embed_text(chunks, "chunk_text", _train_embedder(chunks))
    return embedded.select("chunk_id", "parent_id", "chunk_index", "embedding")


def learned_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``similarity_search`` with the trained embedder, which also matches related terms."""
    chunks = build_chunks(spark, data_dir)
    return _build_vector_index(chunks, _train_embedder(chunks)).search(
        _read_queries(spark, data_dir)
    )


def evaluate_search_index(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Check whether a query sampled from each chunk retrieves it; trains an embedder by default."""
    chunks = build_chunks(spark, data_dir)
    report, _ = evaluate_index(
        _build_vector_index(chunks, embedder or _train_embedder(chunks))
    )
    return report


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each precomputed vector, excluding itself."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return build_knn_graph(vectors, "vec_id", "embedding", k=5)


def approx_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``vector_neighbours`` by searching only nearby cells; may miss neighbours."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    return build_knn_graph(
        vectors, "vec_id", "embedding", k=5, search=nearest_by_pivots
    )


def train_index_cells(spark: SparkSession, data_dir: str, cells: int = 16) -> DataFrame:
    """Assign each precomputed vector of the most common dimension a trained cell and centroid."""
    vectors = retrieval.as_candidates(
        read_dataset(spark, data_dir, "embeddings"), "vec_id"
    )
    vectors = vectors.filter(is_valid_vector("vector") & is_nonzero_vector("vector"))
    dimension, _ = most_common_dimension(vectors)
    index = CellIndex(spark, new_scratch_path(spark, "cells"), id_type="bigint")
    index.build(vectors.filter(size("vector") == dimension), cells)
    return (
        index.vectors.read()
        .join(broadcast(index.centres.read()), "cell_id")
        .select(col("candidate_id").alias("vec_id"), "cell_id", "similarity", "centre")
    )


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_searches(spark, data_dir, "similarity_search")


def _clean_current_articles(feed: DataFrame) -> DataFrame:
    return clean_articles(repartition_if_small(get_current_rows(feed)))


def _materialize_chunks(
    feed: DataFrame, chunking: ChunkSettings = DEFAULT_CHUNKING
) -> DataFrame:
    table = Table(
        feed.sparkSession, new_scratch_path(feed.sparkSession, "chunks"), schemas.CHUNK
    )
    write_chunks(_clean_current_articles(feed), table, chunking)
    return table.read()


def _build_vector_index(
    chunks: DataFrame, embedder: Embedder = HASHING_EMBEDDER
) -> VectorIndex:
    index = VectorIndex(
        chunks.sparkSession, new_scratch_path(chunks.sparkSession, "index"), embedder
    )
    index.build(chunks)
    return index


def _train_embedder(chunks: DataFrame) -> Embedder:
    model = TermVectorModel(
        chunks.sparkSession, new_scratch_path(chunks.sparkSession, "embedder")
    )
    model.train(chunks, "chunk_text")
    return model.embedder()
