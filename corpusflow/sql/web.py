"""SQL functions for web search and page extraction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from corpusflow.functions.chunking import DEFAULT_SPLITTER
from corpusflow.functions.documents import ordered_list_sql, struct_sql
from corpusflow.functions.text import literal_sql, term_set_sql
from corpusflow.operators import web_pages, web_search
from corpusflow.operators.ranking import SCORE_DECIMALS
from corpusflow.operators.requests import EXTRACT_DEFAULTS, SEARCH_DEFAULTS
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.scratch import materialize
from corpusflow.sql.define import Namespace, or_default_sql, ranked_sql
from corpusflow.sql.full_search import define_full_search


def register_web_functions(
    fetches: DataFrame, warehouse: Warehouse | None = None, full_search: bool = False
) -> None:
    """Create or replace the web SQL functions for a crawl in the warehouse or the session.

    - ``web_search(search_query, ...)``, with the arguments in ``SEARCH_DEFAULTS``
    - ``web_extract(urls, ...)``, with the arguments in ``EXTRACT_DEFAULTS``
    - ``web_extract_all(urls, ...)``, which also accepts a JSON list and reports ``failed`` URLs
    - ``full_search(search_query, ...)``, opt-in because it must first learn the crawl's topics

    All return ``{"results": [...]}`` with one object per page.
    """
    namespace = Namespace(fetches.sparkSession, warehouse)
    content_columns = [web_pages.page_text().alias("text"), *web_pages.page_media()]
    pages = materialize(
        web_pages.get_latest_pages(fetches).select(
            "url", "topic", "page", *content_columns
        )
    )
    documents = pages.select("url", "topic", "text")
    media_table = namespace.table("page_media", pages.drop("topic", "page", "text"))
    search_sql = _define_search(namespace, documents)
    _define_extraction(namespace, pages, media_table)
    if full_search:
        define_full_search(namespace, documents, search_sql, media_table)


def _define_search(namespace: Namespace, documents: DataFrame) -> str:
    """Define ``web_search`` and return its SQL query.

    The query handles both search depths: basic search treats each page as a single passage.
    Postings store raw term counts, and weights are computed at query time for matches only.
    """
    page_index = web_search.index_pages(documents)
    passage_index = web_search.index_passages(page_index.documents)

    def union_search_depths(page_rows: DataFrame, passage_rows: DataFrame) -> DataFrame:
        basic_rows = page_rows.withColumns(
            {"chunk_index": lit(0), "advanced": lit(False)}
        )
        return basic_rows.unionByName(passage_rows.withColumn("advanced", lit(True)))

    postings_table = namespace.stored(
        "postings",
        union_search_depths(page_index.term_counts(), passage_index.term_counts()),
    )
    doc_freqs = (
        namespace.spark.table(postings_table).groupBy("term", "advanced").count()
    )
    doc_freq_table = namespace.stored(
        "term_holders", doc_freqs.toDF("held", "by_passages", "holders")
    )
    weight_sql = (
        f"if(advanced, {passage_index.weight_sql()}, {page_index.weight_sql()})"
    )
    contents = union_search_depths(
        page_index.documents.select("url", "text"),
        passage_index.documents.selectExpr("url", "chunk_index", "chunk_text AS text"),
    )
    arg_or_default = partial(or_default_sql, defaults=SEARCH_DEFAULTS)
    option_columns = "advanced, page_limit, passage_limit, with_text"
    score_desc_sql = f"-round(score, {SCORE_DECIMALS})"
    hits_sql = ordered_list_sql(
        "struct(chunk_index, score)", f"{score_desc_sql}, chunk_index"
    )
    passage_sql = struct_sql(
        chunk_index="chunk_index", chunk_text="text", score="chunk_score"
    )
    result_sql = struct_sql(
        url="url",
        score="score",
        raw_content="if(with_text AND NOT advanced, passages[0].chunk_text, NULL)",
        passages="if(advanced, passages, NULL)",
    )
    query = f"""
        WITH asked AS (
          SELECT {term_set_sql("search_query")} AS query_terms, {arg_or_default("topic")} AS wanted_topic,
                 {arg_or_default("search_depth")} = 'advanced' AS advanced,
                 {arg_or_default("max_results")} AS page_limit, {arg_or_default("include_raw_content")} AS with_text,
                 if(search_depth = 'advanced', {arg_or_default("chunks_per_source")}, 1) AS passage_limit
        ),
        scored AS (
          SELECT {option_columns}, url, chunk_index, sum({weight_sql}) AS score
          FROM (SELECT *, explode(query_terms) AS term FROM asked)
          JOIN {postings_table} postings USING (term, advanced)
          JOIN {doc_freq_table} ON held <=> term AND by_passages = advanced
          WHERE wanted_topic IN ({literal_sql(web_search.ANY_TOPIC)}, postings.topic)
            AND page_limit > 0 AND passage_limit > 0
          GROUP BY {option_columns}, url, chunk_index
        ),
        sources AS (
          SELECT {option_columns}, url, max(score) AS score, {hits_sql} AS hits
          FROM scored GROUP BY {option_columns}, url
        ),
        kept AS (
          SELECT *, posexplode(slice(hits, 1, passage_limit)) AS (hit_place, hit)
          FROM ({ranked_sql("sources", f"{score_desc_sql}, url", limit="page_limit", spread_by="url")})
        ),
        results AS (
          SELECT advanced, with_text, place, url, score,
                 {ordered_list_sql(passage_sql, "hit_place")} AS passages
          FROM (SELECT *, hit.chunk_index, hit.score AS chunk_score FROM kept)
          JOIN {namespace.table("searched_texts", contents)} USING (url, chunk_index, advanced)
          GROUP BY advanced, with_text, place, url, score
        )
        SELECT to_json({struct_sql(results=ordered_list_sql(result_sql, "place"))}) FROM results"""
    comment = "The stored pages that are most relevant to a query"
    namespace.define("web_search", comment, ["search_query"], SEARCH_DEFAULTS, query)
    return query


def _define_extraction(
    namespace: Namespace, pages: DataFrame, media_table: str
) -> None:
    """Define ``web_extract`` and ``web_extract_all``.

    A persistent SQL function cannot call a Python UDF, so all four renderings of each page are
    chunked in advance.
    """
    flag_values = explode(array(lit(False), lit(True)))
    content = expr(web_pages.render_page_sql("page", "whole", "as_text")).alias(
        "content"
    )
    renderings_table = namespace.table(
        "page_renderings",
        pages.withColumn("whole", flag_values)
        .withColumn("as_text", flag_values)
        .select("url", "whole", "as_text", content)
        .withColumn("chunks", DEFAULT_SPLITTER.udf()("content")),
    )
    arg_or_default = partial(or_default_sql, defaults=EXTRACT_DEFAULTS)
    passages_sql = web_pages.best_passages_sql(
        "chunks", "chunk_terms", "focus", "passage_limit"
    )
    result_sql = struct_sql(
        url="url",
        content="if(focus IS NULL, content, NULL)",
        passages=f"if(focus IS NULL, NULL, {passages_sql})",
        images="if(with_images, images, NULL)",
        favicon="if(with_favicon, favicon, NULL)",
    )

    def build_query(urls_sql: str, document_sql: str) -> str:
        return f"""
            WITH asked AS (
              SELECT {urls_sql} AS listed, query AS focus, {arg_or_default("format")} = 'text' AS wants_text,
                     {arg_or_default("chunks_per_source")} AS passage_limit,
                     {arg_or_default("extract_depth")} = 'advanced' AS wants_whole,
                     {arg_or_default("include_images")} AS with_images,
                     {arg_or_default("include_favicon")} AS with_favicon
            ),
            pages AS (
              SELECT *, {web_pages.chunk_terms_sql("chunks")} AS chunk_terms
              FROM (SELECT *, posexplode(listed) AS (position, url) FROM asked)
              -- One shuffle by URL serves both joins, and a page's renderings compress together.
              LEFT JOIN {renderings_table} USING (url) LEFT JOIN {media_table} USING (url)
              WHERE whole IS NULL OR (whole = wants_whole AND as_text = wants_text)
            )
            SELECT {document_sql}
            FROM (SELECT position, url, content IS NOT NULL found, {result_sql} result FROM pages)"""

    error_prefix_sql = literal_sql(web_pages.CONTENT_NOT_FOUND_PREFIX)
    results_sql = ordered_list_sql("result", "position", where="found")
    failure_sql = struct_sql(url="url", error=f"{error_prefix_sql} || url")
    failures_sql = ordered_list_sql(failure_sql, "position", where="NOT found")
    single_url_query = build_query(
        "array(urls)",
        f"if(max(found), to_json({struct_sql(results=results_sql)}), NULL)",
    )
    comment = (
        "The readable content of a stored page, or its passages that best fit a query"
    )
    namespace.define(
        "web_extract",
        comment,
        ["urls"],
        EXTRACT_DEFAULTS,
        single_url_query,
        f"{error_prefix_sql} || urls",
    )
    document_sql = f"to_json({struct_sql(results=results_sql, failed=failures_sql)})"
    multi_url_query = build_query(web_pages.url_list_sql("urls"), document_sql)
    comment = "The content or best passages of several stored pages, and the URLs that have none"
    namespace.define(
        "web_extract_all", comment, ["urls"], EXTRACT_DEFAULTS, multi_url_query
    )
