"""Split cleaned articles into chunks with stable ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from corpusflow.functions.chunking import DEFAULT_SPLITTER, TextSplitter
from corpusflow.operators.changes import CHANGE_TYPE, VERSION, build_scd2_history
from corpusflow.operators.cleaning import filter_non_empty_text, strip_markup


@dataclass(frozen=True)
class ChunkSettings:
    """The text splitter and the two labels written to each chunk's ``metadata``."""

    splitter: TextSplitter = DEFAULT_SPLITTER
    source_label: str = "wiki"
    splitter_label: str = "recursive_character"


DEFAULT_CHUNKING = ChunkSettings()


def chunk_text(
    df: DataFrame, column: str, splitter: TextSplitter = DEFAULT_SPLITTER
) -> DataFrame:
    """Replace a text column with ``chunks``, an array of its overlapping chunks."""
    return df.withColumn("chunks", splitter(column)).drop(column)


def explode_chunks(chunked: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per chunk, with ``chunk_text`` and a 0-based string ``chunk_index``.

    If ``keep_empty`` is set, rows without chunks are kept with nulls in both columns.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        chunked.select("*", explode("chunks").alias("chunk_index", "chunk_text"))
        .withColumn("chunk_index", col("chunk_index").cast("string"))
        .drop("chunks")
    )


def chunk_id(parent_key: str = "page_id") -> Column:
    """Hash the parent key and chunk index into an id that stays stable when the text changes."""
    return md5(concat_ws("_", parent_key, "chunk_index")).alias("chunk_id")


def chunk_columns(settings: ChunkSettings) -> list[Column | str]:
    """Return the columns that project exploded article chunks to the chunks table schema."""
    metadata = struct(
        lit(settings.source_label).alias("source"),
        length("chunk_text").cast("string").alias("chunk_size"),
        lit(settings.splitter_label).alias("splitter"),
    )
    return [
        chunk_id(),
        col("page_id").alias("parent_id"),
        "title",
        "chunk_text",
        "chunk_index",
        "revision_id",
        "timestamp",
        to_json(metadata).alias("metadata"),
    ]


def build_article_chunks(
    cleaned: DataFrame, settings: ChunkSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Build the chunks table from cleaned articles."""
    chunked = chunk_text(
        filter_non_empty_text(cleaned), "text_cleaned", settings.splitter
    )
    return explode_chunks(chunked).select(*chunk_columns(settings))


def compute_chunk_changes(
    changes: DataFrame, splitter: TextSplitter = DEFAULT_SPLITTER
) -> DataFrame:
    """Compute the chunk inserts, updates and deletes for each commit in an article change feed.

    Each text version is cleaned and split once. Its chunks serve as the "after" image for the
    commit that wrote it and the "before" image for the commit that replaced or deleted it.
    """
    history = build_scd2_history(
        changes.select("page_id", "text", CHANGE_TYPE, VERSION)
    )
    chunks = explode_chunks(chunk_text(strip_markup(history), "text_cleaned", splitter))
    chunk_images = chunks.selectExpr(
        "page_id AS parent_id",
        "chunk_index",
        "stack(2, valid_from_version, NULL, chunk_text, valid_to_version, chunk_text, NULL)"
        f" AS ({VERSION}, before, after)",
    )
    action = when(isnull("before"), "insert").when(isnull("after"), "delete")
    return (
        chunk_images.filter(isnotnull(VERSION))
        .groupBy("parent_id", "chunk_index", VERSION)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before IS DISTINCT FROM after")
        .select(
            chunk_id("parent_id"),
            VERSION,
            "parent_id",
            "chunk_index",
            action.otherwise("update").alias("action"),
            col("after").alias("chunk_text"),
        )
    )
