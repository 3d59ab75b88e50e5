"""Chunk embedding and batch retrieval for text queries.

Requests have ``request_id`` and ``search_query``. Queries are deduplicated before searching, and a
query without terms returns no hits.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, md5, struct, when

from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.functions.text import has_terms, term_set
from corpusflow.operators.joins import skew_join
from corpusflow.operators.keywords import KeywordIndex, score_candidates
from corpusflow.operators.neighbours import find_nearest_neighbours
from corpusflow.operators.ranking import SCORE_DECIMALS, score_desc, top_per_key
from corpusflow.operators.sizing import broadcast_if_small

HIT_COLUMNS = ("chunk_id", "parent_id", "title", "chunk_text", "chunk_index")

# Reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009) scores a hit as 1 / (60 + rank).
_RRF_RANK_CONSTANT = 60


def embed_text(
    df: DataFrame, column: str, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Add the ``embedding`` of a text column."""
    return df.withColumn("embedding", embedder.embed(col(column)))


def compare_with_index(
    chunks: DataFrame,
    index: DataFrame,
    key: str = "chunk_id",
    text_column: str = "chunk_text",
) -> DataFrame:
    """Add ``action`` (``added``, ``changed`` or ``kept``) and ``indexed_embedding`` to each chunk.

    Keys are not derived from content, so change detection also compares the text.
    """
    indexed = index.select(key, struct(text_column, "embedding").alias("_indexed"))
    action = (
        when(isnull("_indexed"), "added")
        .when(col("_indexed")[text_column].eqNullSafe(col(text_column)), "kept")
        .otherwise("changed")
    )
    return chunks.join(indexed, key, "left").select(
        *chunks.columns,
        action.alias("action"),
        col("_indexed.embedding").alias("indexed_embedding"),
    )


def sync_index(
    index: DataFrame,
    chunks: DataFrame,
    embedder: Embedder = HASHING_EMBEDDER,
    key: str = "chunk_id",
    text_column: str = "chunk_text",
) -> DataFrame:
    """Build the index for ``chunks``, reusing embeddings from ``index`` for unchanged chunks."""
    diff = compare_with_index(chunks, index, key, text_column)
    unchanged = diff.filter("action = 'kept'").withColumnRenamed(
        "indexed_embedding", "embedding"
    )
    embedded = embed_text(diff.filter("action != 'kept'"), text_column, embedder)
    columns = [*chunks.columns, "embedding"]
    return unchanged.select(*columns).union(embedded.select(*columns))


def similarity_search(
    index: DataFrame,
    requests: DataFrame,
    columns: Sequence[str] = HIT_COLUMNS,
    num_results: int = 5,
    embedder: Embedder = HASHING_EMBEDDER,
    key: str = "chunk_id",
    search: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return each request's top hits by cosine similarity as ``rank``, ``columns`` and ``score``.

    The search is exact unless ``search`` supplies a custom nearest-neighbour function.
    Only keys and vectors are searched; ``columns`` are joined onto the hits afterwards.
    """
    requests, queries = _deduplicate_queries(requests)
    query_vectors = _embed_queries(queries, embedder)
    if search is None:
        hits = find_nearest_neighbours(
            query_vectors, as_candidates(index, key), num_results
        )
    else:
        hits = search(query_vectors, num_results)
    enriched_hits = index.join(
        broadcast_if_small(hits.withColumnRenamed("candidate_id", key)), key
    )
    return skew_join(requests.drop("search_query"), enriched_hits, ["query_id"]).select(
        "request_id", "rank", *columns, "score"
    )


def hybrid_article_search(
    chunks: DataFrame,
    requests: DataFrame,
    num_results: int = 5,
    rank_window_size: int = 50,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Return each request's top articles by reciprocal rank fusion of vector and keyword search.

    Both rankings score an article by its best chunk. Each contributes its top
    ``rank_window_size`` articles with a positive score.
    """
    requests, queries = _deduplicate_queries(requests)
    chunk_keys = ["parent_id", "chunk_index"]
    keyword_index = KeywordIndex.build(
        chunks.select(*chunk_keys, "title", "chunk_text"), "chunk_text", chunk_keys
    )
    embedded = embed_text(keyword_index.documents, "chunk_text", embedder)
    vector_hits = find_nearest_neighbours(
        _embed_queries(queries, embedder),
        as_candidates(embedded, "parent_id"),
        rank_window_size,
        shared_ids=True,
    ).withColumnRenamed("candidate_id", "parent_id")
    keyword_hits = _rank_articles_by_keyword(keyword_index, queries, rank_window_size)

    def select_ranks(hits: DataFrame, rank_column: str) -> DataFrame:
        positive_hits = hits.filter(F.round("score", SCORE_DECIMALS) > 0)
        return positive_hits.select(
            "query_id", "parent_id", col("rank").alias(rank_column)
        )

    def rrf_score(rank_column: str) -> Column:
        return coalesce(1 / (_RRF_RANK_CONSTANT + col(rank_column)), lit(0.0))

    fused = (
        select_ranks(vector_hits, "vector_rank")
        .join(
            select_ranks(keyword_hits, "keyword_rank"),
            ["query_id", "parent_id"],
            "full",
        )
        .withColumn("score", rrf_score("vector_rank") + rrf_score("keyword_rank"))
    )
    top_articles = top_per_key(
        fused, ["query_id"], [score_desc(decimals=9), "parent_id"], num_results
    )
    titles = keyword_index.documents.filter("chunk_index = '0'").select(
        "parent_id", "title"
    )
    return skew_join(
        requests, top_articles.join(titles, "parent_id"), ["query_id"]
    ).select(
        "request_id",
        "rank",
        "parent_id",
        "title",
        "vector_rank",
        "keyword_rank",
        "score",
    )


def as_candidates(index: DataFrame, key: str = "chunk_id") -> DataFrame:
    """Select an index's keys and embeddings under the column names that vector search expects."""
    return index.select(
        col(key).alias("candidate_id"), col("embedding").alias("vector")
    )


def _deduplicate_queries(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the requests that have terms, with a ``query_id``, and their distinct queries."""
    valid_requests = requests.filter(has_terms("search_query")).select(
        "request_id", md5("search_query").alias("query_id"), "search_query"
    )
    return valid_requests, valid_requests.drop("request_id").distinct()


def _embed_queries(queries: DataFrame, embedder: Embedder) -> DataFrame:
    return queries.select(
        "query_id", embedder.embed(col("search_query")).alias("vector")
    )


def _rank_articles_by_keyword(
    keyword_index: KeywordIndex, queries: DataFrame, limit: int
) -> DataFrame:
    searches = queries.select("query_id", term_set("search_query"), lit(limit))
    scores = (
        score_candidates(
            keyword_index, searches.toDF("search_id", "query_terms", "depth")
        )
        .groupBy(col("search_id").alias("query_id"), "parent_id")
        .agg(F.max("score").alias("score"))
    )
    return top_per_key(scores, ["query_id"], [score_desc(), "parent_id"], limit)
