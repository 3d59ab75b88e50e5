"""Incremental updates to article tables from a change feed or a stream of dump files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from corpusflow import schemas
from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.operators.changes import (
    CHANGE_TYPE,
    VERSION,
    deduplicate_changes,
    is_delete,
    get_net_changes,
    change_precedence,
)
from corpusflow.operators.chunks import (
    DEFAULT_CHUNKING,
    ChunkSettings,
    chunk_columns,
    chunk_text,
    explode_chunks,
)
from corpusflow.operators.cleaning import clean_changes
from corpusflow.operators.pages import select_articles_and_malformed
from corpusflow.operators.ranking import latest_per_key
from corpusflow.operators.retrieval import embed_text, sync_index
from corpusflow.operators.sizing import broadcast_if_few
from corpusflow.sources.feed import ChangeFeed
from corpusflow.sources.scratch import drop_materialized, materialize
from corpusflow.sources.tables import DELETED, KeyedTable, Table
from corpusflow.streaming.batches import process_available

log = logging.getLogger(__name__)

# Track each derived row's source change so that an older, late-arriving change cannot overwrite it.
_VERSION_SCHEMA = f"{VERSION} bigint, _precedence int"
_VERSION_COLUMNS = schemas.column_names(_VERSION_SCHEMA)


def cleaned_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the cleaned articles table maintained by ``incremental_clean``."""
    schema = f"{schemas.CLEANED_ARTICLE}, {_VERSION_SCHEMA}"
    return KeyedTable(spark, path, schema, ["page_id"], _VERSION_COLUMNS)


def chunks_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the chunks table maintained by ``follow_into_index``."""
    return KeyedTable(
        spark,
        path,
        f"{schemas.CHUNK}, {_VERSION_SCHEMA}",
        ["parent_id"],
        _VERSION_COLUMNS,
    )


def index_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the vector index table maintained by ``follow_into_index``."""
    schema = f"{schemas.INDEXED_CHUNK}, {_VERSION_SCHEMA}"
    return KeyedTable(spark, path, schema, ["parent_id"], _VERSION_COLUMNS)


def latest_articles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the latest articles table maintained by ``ingest_dump_stream``."""
    version_columns = ["dump_date", "revision_id"]
    return KeyedTable(
        spark, path, schemas.ARTICLE_SNAPSHOT, ["page_id"], version_columns
    )


def adopt(table: KeyedTable, rows: DataFrame) -> int:
    """Seed a cleaned, chunks or index table with existing rows, versioned below any change."""
    initial_version = {VERSION: lit(-1).cast("long"), "_precedence": lit(0)}
    return table.upsert(rows.withColumns(initial_version), "adopted")


def incremental_clean(
    changes: DataFrame, cleaned: KeyedTable, checkpoint: str
) -> list[int]:
    """Clean and upsert pending changes. Return the number of changes merged per batch.

    Each batch is first reduced to the latest change per page, so superseded text is never cleaned.
    """

    def upsert_batch(batch: DataFrame, label: str) -> int:
        if log.isEnabledFor(logging.INFO):
            log.info("Cleaning a batch of %d changes", batch.count())
        return cleaned.upsert(_clean_net_changes(batch), label)

    return process_available(changes, checkpoint, upsert_batch)


def follow_into_index(
    changes: DataFrame,
    chunks: KeyedTable,
    index: KeyedTable,
    checkpoint: str,
    embedder: Embedder = HASHING_EMBEDDER,
    chunking: ChunkSettings = DEFAULT_CHUNKING,
    cleaned: KeyedTable | None = None,
) -> list[int]:
    """Clean, chunk and index changed articles, replacing each article's chunks atomically.

    Only new and modified chunks are embedded; unchanged chunks reuse their embeddings.
    A deleted or empty article produces a single tombstone row that deletes its chunks.
    If ``cleaned`` is provided, the same pass updates it as ``incremental_clean`` would. Each
    step reads the previous step's persisted output to avoid recomputation.
    """

    def upsert_batch(batch: DataFrame, label: str) -> int:
        articles = _clean_net_changes(batch)
        if cleaned:
            cleaned.upsert(articles, label)
            articles = cleaned.written_as(label)
        chunked = chunk_text(articles, "text_cleaned", chunking.splitter)
        exploded = explode_chunks(chunked, keep_empty=True)
        is_deleted = isnull("chunk_text").alias(DELETED)
        upserted_count = chunks.upsert(
            exploded.select(*chunk_columns(chunking), *_VERSION_COLUMNS, is_deleted),
            label,
        )
        written_chunks = chunks.written_as(label)
        if not index.labels():
            return index.upsert(
                embed_text(written_chunks, "chunk_text", embedder), label
            )
        parent_ids = written_chunks.filter("chunk_index = '0'").select("parent_id")
        # A replayed batch writes no rows, so treat a zero count as an unknown size.
        indexed_chunks = index.read(
            broadcast_if_few(parent_ids, upserted_count or None)
        )
        return index.upsert(sync_index(indexed_chunks, written_chunks, embedder), label)

    return process_available(changes, checkpoint, upsert_batch)


def replicate_changes(
    changes: DataFrame, replica: ChangeFeed, checkpoint: str
) -> list[int]:
    """Append each change to a replica feed exactly once, even if duplicates arrive late.

    Each batch is deduplicated only against the replica's keys in the same commit version range.
    """

    def append_new_changes(batch: DataFrame, label: str) -> int:
        min_version, max_version = batch.agg(F.min(VERSION), F.max(VERSION)).first()
        if min_version is None:
            return 0
        existing_changes = replica.read_from(min_version).filter(
            col(VERSION) <= max_version
        )
        new_changes = deduplicate_changes(batch).join(
            existing_changes, ["page_id", VERSION, CHANGE_TYPE], "left_anti"
        )
        return replica.append(new_changes, label)

    return process_available(changes, checkpoint, append_new_changes)


def ingest_dump_stream(
    pages: DataFrame, articles: KeyedTable, malformed: Table, checkpoint: str
) -> list[int]:
    """Upsert the latest version of each article and quarantine malformed records.

    A stream cannot detect when a dump is complete, so articles are never deleted.
    """

    def upsert_batch(batch: DataFrame, label: str) -> int:
        parsed = materialize(select_articles_and_malformed(batch))
        malformed.append(parsed.filter("outcome = 'malformed'"), label)
        latest_articles = latest_per_key(
            parsed.filter("outcome = 'article'"), articles.key, articles.version
        )
        upserted_count = articles.upsert(latest_articles, label)
        drop_materialized(parsed)
        return upserted_count

    return process_available(pages, checkpoint, upsert_batch)


def _clean_net_changes(batch: DataFrame) -> DataFrame:
    metadata_columns = {"_precedence": change_precedence(), DELETED: is_delete()}
    return clean_changes(get_net_changes(batch)).withColumns(metadata_columns)
