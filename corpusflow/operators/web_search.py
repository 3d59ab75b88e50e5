"""Batch keyword search over stored web pages.

Requests have ``request_id``, ``search_query`` and any of the arguments in ``SEARCH_DEFAULTS``.
Requests with the same terms and topic are deduplicated before scoring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    expr,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from corpusflow.functions.text import replace_sql, term_set, term_set_sql, terms_sql
from corpusflow.operators.chunks import chunk_text
from corpusflow.operators.joins import skew_join
from corpusflow.operators.keywords import Index, KeywordIndex, score_candidates
from corpusflow.operators.ranking import (
    SCORE_DECIMALS,
    score_desc,
    top_per_key_dynamic_limit,
)
from corpusflow.operators.requests import SEARCH_DEFAULTS, with_defaults
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.operators.web_pages import (
    page_markdown,
    page_media,
    page_text,
    page_title,
    get_latest_pages,
)

ANY_TOPIC = SEARCH_DEFAULTS["topic"]


def is_advanced() -> Column:
    """Check whether a request uses advanced search, which ranks pages by their best passage."""
    return col("search_depth").eqNullSafe("advanced")


def build_page_documents(fetches: DataFrame) -> DataFrame:
    """Build the search corpus: the ``url``, ``topic`` and article ``text`` of every stored page."""
    return get_latest_pages(fetches).select("url", "topic", page_text().alias("text"))


def index_pages(documents: DataFrame) -> KeywordIndex:
    """Build a keyword index over whole pages."""
    return KeywordIndex.build(documents, "text", ["url", "topic"])


def index_passages(documents: DataFrame) -> KeywordIndex:
    """Build a keyword index over page chunks."""
    passages = chunk_text(documents, "text").select(
        "url", "topic", posexplode("chunks").alias("chunk_index", "chunk_text")
    )
    return KeywordIndex.build(passages, "chunk_text", ["url", "chunk_index", "topic"])


def search_pages(page_index: Index, requests: DataFrame) -> DataFrame:
    """Return each request's top ``max_results`` pages, with text if ``include_raw_content``."""
    requests = _prepare_requests(requests)
    hits = _rank_pages(_score_documents(page_index, requests), requests)
    return hits.join(page_index.documents.select("url", "text"), "url").select(
        "request_id",
        "rank",
        "url",
        "score",
        when(col("include_raw_content"), col("text")).alias("raw_content"),
    )


def search_passages(passage_index: Index, requests: DataFrame) -> DataFrame:
    """Rank each request's pages by best passage and return their top ``chunks_per_source``."""
    requests = _prepare_requests(requests).filter("chunks_per_source > 0")
    passage = struct(-F.round("score", SCORE_DECIMALS), "chunk_index", "score")
    page_scores = (
        _score_documents(passage_index, requests)
        .groupBy("search_id", "depth", "url")
        .agg(
            F.max("score").alias("score"),
            sort_array(collect_list(passage)).alias("passages"),
        )
    )
    top_passages = _rank_pages(page_scores, requests).select(
        "request_id",
        "rank",
        "url",
        col("score").alias("source_score"),
        posexplode(F.slice("passages", 1, col("chunks_per_source"))).alias(
            "place", "passage"
        ),
    )
    return (
        top_passages.withColumn("chunk_index", col("passage.chunk_index"))
        .join(passage_index.documents, ["url", "chunk_index"])
        .select(
            "request_id",
            "rank",
            "url",
            "source_score",
            (col("place") + 1).alias("chunk_rank"),
            "chunk_index",
            "chunk_text",
            "passage.score",
        )
    )


def web_search(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Run each request at its ``search_depth``; return ``rank``, ``url`` and ``score`` per hit."""
    requests = with_defaults(requests, SEARCH_DEFAULTS)
    page_index = index_pages(documents)
    basic_hits = search_pages(page_index, requests.filter(~is_advanced()))
    advanced_hits = search_passages(
        index_passages(page_index.documents), requests.filter(is_advanced())
    )
    return basic_hits.select("request_id", "rank", "url", "score").union(
        advanced_hits.filter("chunk_rank = 1").select(
            "request_id", "rank", "url", "source_score"
        )
    )


def search_then_extract(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Search, then add each hit's title and markdown, plus images and favicon if requested."""
    hits = broadcast_if_small(web_search(build_page_documents(fetches), requests))
    contents = get_latest_pages(skew_join(fetches, hits, ["url"], "left_semi")).select(
        "url", page_title(), page_markdown().alias("content"), *page_media()
    )
    include_images = col("include_images")
    include_descriptions = col("include_image_descriptions")
    return (
        contents.join(hits, "url")
        .join(with_defaults(requests, SEARCH_DEFAULTS), "request_id")
        .select(
            *hits.columns,
            "title",
            "content",
            when(include_images, col("images")).alias("images"),
            when(
                include_images & include_descriptions, col("image_descriptions")
            ).alias("image_descriptions"),
            when(col("include_favicon"), col("favicon")).alias("favicon"),
        )
    )


def answer_searches(passage_index: Index, requests: DataFrame) -> DataFrame:
    """Build a short extractive ``answer`` from each request's top passages, with its ``sources``.

    Both are null if nothing matches.
    """
    passage = struct("rank", "chunk_rank", "url", "chunk_text")
    hits_by_request = search_passages(passage_index, requests).groupBy("request_id")
    top_sentences = when(size("quotations") > 0, col("quotations"))
    return (
        requests.join(
            hits_by_request.agg(collect_list(passage).alias("passages")),
            "request_id",
            "left",
        )
        .withColumn(
            "quotations",
            expr(top_sentences_sql("sort_array(passages)", "search_query")),
        )
        .select(
            "request_id",
            "search_query",
            array_join(top_sentences["sentence"], " ").alias("answer"),
            array_distinct(top_sentences["url"]).alias("sources"),
        )
    )


def top_sentences_sql(passages: str, query: str, max_sentences: int = 3) -> str:
    """Build SQL to select the distinct sentences that contain the most query terms.

    Each result has ``sentence`` and ``url``. ``passages`` is an array of structs with ``url`` and
    ``chunk_text`` in rank order, which also breaks ties.
    """
    text = replace_sql("passage.chunk_text", r"^\. ", "")
    sentences = f"""flatten(transform({passages}, passage ->
        transform(split({text}, '(?<=[.!?]) '), part -> named_struct(
            'words', {terms_sql("part")}, 'url', passage.url,
            'sentence', {replace_sql("part", r"(?<![.!?])\z", ".")}))))"""
    ranked_sentences = f"""filter(sort_array(transform({sentences}, (quote, turn) -> named_struct(
        'shortfall', -size(array_intersect(quote.words, {term_set_sql(query)})),
        'turn', turn, 'quote', quote))), entry -> entry.shortfall < 0).quote"""
    return f"""transform(array({ranked_sentences}), quotes -> transform(
        slice(array_distinct(quotes.words), 1, {max_sentences}),
        wording -> quotes[CAST(array_position(quotes.words, wording) AS INT) - 1]))[0]"""


def _prepare_requests(requests: DataFrame) -> DataFrame:
    return (
        with_defaults(requests, SEARCH_DEFAULTS)
        .withColumn("query_terms", term_set("search_query"))
        .withColumnRenamed("topic", "wanted_topic")
        .withColumn("search_id", md5(to_json(struct("query_terms", "wanted_topic"))))
    )


def _score_documents(index: Index, requests: DataFrame) -> DataFrame:
    """Score the documents that match a search's topic and could rank in its top ``depth``."""
    searches = (
        requests.filter("max_results > 0")
        .groupBy("search_id", "query_terms", "wanted_topic")
        .agg(F.max("max_results").alias("depth"))
    )
    matches_topic = col("wanted_topic").isin(lit(ANY_TOPIC), col("topic"))
    return score_candidates(index, searches, matches_topic)


def _rank_pages(page_scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank the top ``depth`` pages per search, then limit each request to its ``max_results``."""
    ranked = top_per_key_dynamic_limit(
        page_scores, ["search_id"], [score_desc(), "url"], "depth", spread_by="url"
    )
    return skew_join(requests, ranked, ["search_id"]).filter("rank <= max_results")
