"""Train a page topic classifier and use it to infer search parameters."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, expr, when

from corpusflow.functions.text import terms, terms_sql
from corpusflow.models.topics import TopicModel
from corpusflow.operators.requests import SEARCH_DEFAULTS, with_defaults
from corpusflow.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MIN_TOPIC_CONFIDENCE = 0.9


def classify_pages(
    documents_df: DataFrame, model: TopicModel
) -> tuple[DataFrame, float | None]:
    """Train ``model`` on the labelled pages, save it and predict a topic for every page.

    Returns the predictions and their accuracy on the labelled pages. Each labelled page is held out
    from the model that classifies it.
    """
    tokenized_df = materialize(
        documents_df.select("url", "topic", terms("text").alias("terms"))
    )
    model.train(tokenized_df)
    is_correct = (col("predicted_topic") == col("topic")).cast("int")
    predictions_df, metrics = materialize_with_metrics(
        model.predict_held_out(tokenized_df, "url"), accuracy=avg(is_correct)
    )
    log.info("Topic accuracy on held-out pages: %s", metrics["accuracy"])
    return predictions_df, metrics["accuracy"]


def infer_search_depth_sql(query: str, long_query_terms: int = 4) -> str:
    """Build SQL that returns ``advanced`` for queries targeting a specific passage, else null.

    Questions, quoted phrases and long queries count as specific.
    """
    is_specific = (
        f"{query} RLIKE '[?\"]' OR size({terms_sql(query)}) >= {long_query_terms}"
    )
    return f"if({is_specific}, 'advanced', NULL)"


def choose_search_parameters(
    requests_df: DataFrame,
    model: TopicModel,
    min_confidence: float = MIN_TOPIC_CONFIDENCE,
) -> DataFrame:
    """Infer missing ``topic`` and ``search_depth`` values from each request's query text.

    A predicted topic must meet ``min_confidence``, since a wrong one filters out relevant pages.
    """
    queries_df = with_defaults(requests_df, {"topic": None, "search_depth": None})
    queries_df = queries_df.withColumn("terms", terms("search_query"))
    inferred_topic = when(col("confidence") >= min_confidence, col("predicted_topic"))
    filled_df = queries_df.join(
        model.predict(queries_df, "request_id"), "request_id"
    ).withColumns(
        {
            "topic": coalesce("topic", inferred_topic),
            "search_depth": coalesce(
                "search_depth", expr(infer_search_depth_sql("search_query"))
            ),
        }
    )
    return with_defaults(filled_df, SEARCH_DEFAULTS).drop(
        "terms", "predicted_topic", "confidence"
    )
