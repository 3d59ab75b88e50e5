"""Extract text, markdown and media from stored web pages, and serve extraction requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from corpusflow.functions import bm25, html
from corpusflow.functions.chunking import DEFAULT_SPLITTER
from corpusflow.functions.text import term_set_sql, terms_sql
from corpusflow.operators.chunks import chunk_text
from corpusflow.operators.joins import filter_requested_keys, join_results_or_errors
from corpusflow.operators.ranking import SCORE_DECIMALS, latest_per_key
from corpusflow.operators.requests import EXTRACT_DEFAULTS, with_defaults
from corpusflow.operators.sizing import repartition_if_small

CONTENT_NOT_FOUND_PREFIX = "No content found for url: "

_RENDER_KEYS = ["subject", "whole", "as_text"]


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest successful fetch; ``page`` is its HTML without comments or code."""
    successful_fetches = fetches.filter(isnotnull("html"))
    latest_fetches = repartition_if_small(
        latest_per_key(successful_fetches, ["url"], ["fetched_at", "fetch_id"])
    )
    return latest_fetches.withColumn(
        "page", expr(html.strip_non_content_sql("html"))
    ).drop("html")


def page_text(whole: bool = False) -> Column:
    """Extract a stored page's article as plain text, or its entire body if ``whole``."""
    return expr(html.text_sql(html.content_sql("page", str(whole))))


def page_markdown(whole: bool = False) -> Column:
    """Render a stored page's article as markdown, or its entire body if ``whole``."""
    return expr(html.markdown_sql(html.content_sql("page", str(whole))))


def page_title() -> Column:
    """Extract a stored page's ``title``."""
    return expr(html.title_sql("page")).alias("title")


def page_media() -> list[Column]:
    """Extract a stored page's ``images``, ``image_descriptions`` and ``favicon``."""
    return [
        expr(html.images_sql("page")).alias("images"),
        expr(html.image_descriptions_sql("page")).alias("image_descriptions"),
        expr(html.favicon_sql("page")).alias("favicon"),
    ]


def render_page_sql(page: str, whole: str, as_text: str) -> str:
    """Build SQL to render a page; the ``whole`` and ``as_text`` predicates set depth and format."""
    content = html.content_sql(page, whole)
    return f"if({as_text}, {html.text_sql(content)}, {html.markdown_sql(content)})"


def chunk_terms_sql(chunks: str) -> str:
    """Build SQL to tokenize each of a page's chunks."""
    return f"transform({chunks}, chunk -> {terms_sql('chunk')})"


def best_passages_sql(chunks: str, chunk_terms: str, query: str, limit: str) -> str:
    """Build SQL for a page's top chunks by BM25, using only that page's chunks as the corpus."""
    scores = bm25.scores_sql(chunk_terms, term_set_sql(query))
    ranked_passages = f"""sort_array(transform({scores}, (points, place) -> named_struct(
        'shortfall', -round(points, {SCORE_DECIMALS}),
        'passage', named_struct(
            'chunk_index', place, 'chunk_text', {chunks}[place], 'score', points)
    )))"""
    return f"slice({ranked_passages}.passage, 1, greatest({limit}, 0))"


def web_extract(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract the content of each requested URL (``subject``), with optional images and favicon."""
    requests = _with_render_options(requests)
    rendered = _render_requested_pages(fetches, requests).select(
        *_RENDER_KEYS, "content", *page_media()
    )
    return join_results_or_errors(
        requests, rendered, _RENDER_KEYS, _content_not_found_error()
    ).select(
        "request_id",
        "subject",
        "content",
        when(col("include_images"), col("images")).alias("images"),
        when(col("include_favicon"), col("favicon")).alias("favicon"),
        "error",
    )


def focused_extract(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested URL's top ``chunks_per_source`` passages for the ``query``.

    A request with no passages yields one row with null passage fields.
    """
    requests = _with_render_options(requests)
    chunked = chunk_text(_render_requested_pages(fetches, requests), "content").select(
        *_RENDER_KEYS, "chunks", expr(chunk_terms_sql("chunks")).alias("chunk_terms")
    )
    passages = expr(
        best_passages_sql("chunks", "chunk_terms", "query", "chunks_per_source")
    )
    return (
        join_results_or_errors(
            requests, chunked, _RENDER_KEYS, _content_not_found_error()
        )
        .select("request_id", "subject", posexplode_outer(passages), "error")
        .select(
            "request_id", "subject", (col("pos") + 1).alias("rank"), "col.*", "error"
        )
    )


def url_list_sql(urls: str) -> str:
    """Build SQL to parse a single URL or a JSON array of URLs into a deduplicated array."""
    return (
        f"array_distinct(coalesce(from_json({urls}, 'array<string>'), array({urls})))"
    )


def extract_url_lists(fetches: DataFrame, calls: DataFrame) -> DataFrame:
    """Extract content per ``call_id`` and distinct URL, with ``position`` in first-seen order.

    If ``query`` is set, the content is the top passages separated by blank lines. A URL without a
    stored page gets an ``error`` and does not affect the call's other ``urls``.
    """
    exploded_urls = posexplode(expr(url_list_sql("urls"))).alias("position", "subject")
    requests = _with_render_options(calls.select("*", exploded_urls).drop("urls"))
    rendered = (
        _render_requested_pages(fetches, requests)
        .select(
            *_RENDER_KEYS,
            "content",
            *page_media(),
            DEFAULT_SPLITTER("content").alias("chunks"),
        )
        .withColumn("chunk_terms", expr(chunk_terms_sql("chunks")))
    )
    passages = expr(
        best_passages_sql("chunks", "chunk_terms", "query", "chunks_per_source")
    )
    passage_text = array_join(passages["chunk_text"], "\n\n")
    return join_results_or_errors(
        requests, rendered, _RENDER_KEYS, _content_not_found_error()
    ).select(
        "call_id",
        "position",
        col("subject").alias("url"),
        when(isnull("query"), col("content")).otherwise(passage_text).alias("content"),
        when(col("include_images"), col("images")).alias("images"),
        when(col("include_favicon"), col("favicon")).alias("favicon"),
        "error",
    )


def _with_render_options(requests: DataFrame) -> DataFrame:
    options = {
        "whole": col("extract_depth") == "advanced",
        "as_text": col("format") == "text",
    }
    return with_defaults(requests, EXTRACT_DEFAULTS).withColumns(options)


def _render_requested_pages(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Render only the requested pages, once per requested depth and format."""
    pages = get_latest_pages(filter_requested_keys(fetches, "url", requests))
    return (
        pages.select(col("url").alias("subject"), "page")
        .join(requests.select(*_RENDER_KEYS).distinct(), "subject")
        .withColumn("content", expr(render_page_sql("page", "whole", "as_text")))
    )


def _content_not_found_error() -> Column:
    return concat(lit(CONTENT_NOT_FOUND_PREFIX), "subject")
