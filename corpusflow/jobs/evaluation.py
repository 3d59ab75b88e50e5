"""Validate a vector index before serving, using queries generated from its own texts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_list,
    count,
    floor,
    md5,
    size,
    sort_array,
    struct,
)

from corpusflow.functions.text import terms
from corpusflow.jobs.index import VectorIndex
from corpusflow.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


def evaluate_index(
    index: VectorIndex,
    num_results: int = 5,
    min_terms: int = 30,
    approximate: bool = False,
) -> tuple[DataFrame, float | None]:
    """Query the index with the middle third of every text that has at least ``min_terms`` terms.

    Returns a report and the overall hit rate. The report has one row per text, with its query, its
    hits and whether any hit exactly matches the source text.
    """
    num_terms = size("terms")
    third = floor(num_terms / 3)
    middle_third = array_join(F.slice("terms", third + 1, num_terms - 2 * third), " ")
    index_df = index.read().withColumn("digest", md5(index.text))
    requests_df = materialize(
        index_df.withColumn("terms", terms(index.text))
        .filter(num_terms >= min_terms)
        .select(col(index.key).alias("request_id"), middle_third.alias("search_query"))
    )
    hit = struct("rank", index.key, "score", "digest")
    results_df = (
        index.search(requests_df, [index.key], num_results, approximate)
        .join(index_df.select(index.key, "digest"), index.key)
        .groupBy("request_id")
        .agg(sort_array(collect_list(hit)).alias("hits"))
        .join(requests_df, "request_id")
        .withColumn("query_embedding", index.embedder.embed(col("search_query")))
    )
    report_df = index_df.join(
        results_df, col(index.key) == col("request_id"), "left"
    ).select(
        index.key,
        "embedding",
        "search_query",
        "query_embedding",
        col("hits")[index.key].alias("hit_ids"),
        col("hits.score").alias("hit_scores"),
        array_contains("hits.digest", col("digest")).alias("found"),
    )
    hit_rate = avg(col("found").cast("int"))
    report_df, metrics = materialize_with_metrics(
        report_df, queries=count("found"), found=hit_rate
    )
    log.info(
        "Of %(queries)d queries, the share %(found)s found their own text", metrics
    )
    return report_df, metrics["found"]
