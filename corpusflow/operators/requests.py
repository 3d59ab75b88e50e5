"""Default arguments and JSON serialization for web requests."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

Defaults = Mapping[str, bool | int | str | None]

# Defaults for the optional web search and page extraction arguments, in serialization order.
SEARCH_DEFAULTS: Defaults = {
    "auto_parameters": False,
    "topic": "general",
    "search_depth": "basic",
    "chunks_per_source": 3,
    "max_results": 5,
    "include_answer": False,
    "include_raw_content": False,
    "include_images": False,
    "include_image_descriptions": False,
    "include_favicon": False,
}
EXTRACT_DEFAULTS: Defaults = {
    "query": None,
    "chunks_per_source": 3,
    "extract_depth": "basic",
    "include_images": False,
    "include_favicon": False,
    "format": "markdown",
    "timeout": None,
    "include_usage": False,
}


def with_defaults(requests: DataFrame, defaults: Defaults) -> DataFrame:
    """Apply defaults to arguments that are null or whose column is missing."""
    existing_columns = set(requests.columns)
    filled_columns = {}
    for name, value in defaults.items():
        default = lit(None).cast("string") if value is None else lit(value)
        filled_columns[name] = (
            coalesce(name, default) if name in existing_columns else default
        )
    return requests.withColumns(filled_columns)


def serialize_requests(
    requests: DataFrame, kind: Literal["search", "extract"]
) -> DataFrame:
    """Serialize each request to a compact JSON ``body``, applying defaults and omitting nulls."""
    if kind == "search":
        required_field = col("search_query").alias("query")
        defaults = SEARCH_DEFAULTS
    elif kind == "extract":
        required_field = col("subject").alias("urls")
        defaults = EXTRACT_DEFAULTS
    else:
        raise ValueError(f"kind must be 'search' or 'extract', not {kind!r}")
    body = to_json(struct(required_field, *defaults), {"ignoreNullFields": "true"})
    return with_defaults(requests, defaults).select("request_id", body.alias("body"))
