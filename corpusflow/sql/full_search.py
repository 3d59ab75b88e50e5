"""SQL web search function with answers, images, favicons and automatic parameter selection."""

from functools import partial

from pyspark.sql import DataFrame

from corpusflow.functions.documents import ordered_list_sql, struct_sql
from corpusflow.functions.text import terms, terms_sql
from corpusflow.jobs.topics import MIN_TOPIC_CONFIDENCE, infer_search_depth_sql
from corpusflow.models.topics import TopicModel
from corpusflow.operators.requests import SEARCH_DEFAULTS
from corpusflow.operators.web_search import top_sentences_sql
from corpusflow.sources.scratch import new_scratch_path
from corpusflow.sql.define import Namespace, or_default_sql

_RESULTS_SCHEMA = """results array<struct<
    url: string, score: double, raw_content: string,
    passages: array<struct<chunk_index: int, chunk_text: string, score: double>>>>"""


def define_full_search(
    namespace: Namespace, documents_df: DataFrame, search_sql: str, media_table: str
) -> None:
    """Define ``full_search`` from the ``web_search`` query and the page media table.

    Spark cannot call a function from another function's subquery, so ``search_sql`` is inlined as
    a subquery that reads its arguments from columns. It runs once for the search results and, if
    an answer is requested, again for the passages that the answer is extracted from.
    """
    model = TopicModel(namespace.spark, new_scratch_path(namespace.spark, "topics"))
    model.train(documents_df.withColumn("terms", terms("text")))
    counts_table = namespace.table("topic_counts", model.counts.read())
    predicted_topic_sql = model.guess_sql(
        counts_table, terms_sql("wording"), MIN_TOPIC_CONFIDENCE
    )

    def collect_by_rank(value: str) -> str:
        return ordered_list_sql(value, "place", where="url IS NOT NULL")

    with_default = partial(or_default_sql, defaults=SEARCH_DEFAULTS)
    passages_sql = """flatten(transform(quoted, page -> transform(page.passages,
        passage -> named_struct('url', page.url, 'chunk_text', passage.chunk_text))))"""
    response_sql = struct_sql(
        topic="max(chosen_topic)",
        search_depth="max(chosen_depth)",
        urls=collect_by_rank("url"),
        answer="nullif(max(answer), '')",
        images=f"if(max(with_images), flatten({collect_by_rank('images')}), NULL)",
        image_descriptions=f"if(max(described), flatten({collect_by_rank('image_descriptions')}), NULL)",
        favicons=f"if(max(with_icons), {collect_by_rank("coalesce(favicon, '')")}, NULL)",
        results=collect_by_rank("hit"),
    )
    query = f"""
        WITH asked AS (
          SELECT search_query AS words, if(auto_parameters, search_query, NULL) AS wording,
                 topic AS given_topic, search_depth AS given_depth, auto_parameters AS automatic,
                 max_results AS max_results, chunks_per_source AS chunks_per_source,
                 if(include_answer, search_query, NULL) AS question,
                 include_raw_content AS include_raw_content, include_favicon AS with_icons,
                 include_images AS with_images,
                 include_images AND include_image_descriptions AS described
        ),
        guessed AS (
          SELECT *, coalesce(given_topic, if(automatic, ({predicted_topic_sql}), NULL)) AS topic,
                 coalesce(given_depth, {infer_search_depth_sql("wording")}) AS search_depth
          FROM asked
        ),
        chosen AS (
          SELECT * EXCEPT (search_depth), {with_default("topic")} AS chosen_topic,
                 {with_default("search_depth")} AS chosen_depth
          FROM guessed
        ),
        searches AS (
          SELECT *, stack(2, false, words, chosen_depth, true, question, 'advanced')
                      AS (quoting, search_query, search_depth)
          FROM chosen
        ),
        searched AS (SELECT *, from_json(({search_sql}), '{_RESULTS_SCHEMA}').results AS found FROM searches),
        hits AS (
          SELECT *, posexplode_outer(if(quoting, NULL, found)) AS (place, hit)
          FROM (
            SELECT *, array_join({top_sentences_sql(passages_sql, "question")}.sentence, ' ') AS answer
            FROM (SELECT *, if(quoting, found, NULL) AS quoted FROM searched)
          )
        )
        SELECT to_json({response_sql}) FROM hits LEFT JOIN {media_table} media ON media.url = hit.url"""
    comment = "A web search with an answer, images, icons and automatic parameters as asked for"
    namespace.define("full_search", comment, ["search_query"], SEARCH_DEFAULTS, query)
