"""Write the chunks table and maintain its vector index."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, broadcast, pmod, size, xxhash64

from corpusflow import schemas
from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.functions.text import has_terms, terms
from corpusflow.models.axes import AxisIndex
from corpusflow.models.cells import CellIndex
from corpusflow.operators import retrieval
from corpusflow.operators.changes import validate_unique_key
from corpusflow.operators.chunks import (
    DEFAULT_CHUNKING,
    ChunkSettings,
    build_article_chunks,
)
from corpusflow.operators.profiles import chunk_preview
from corpusflow.sources.tables import Table

log = logging.getLogger(__name__)


def write_chunks(
    cleaned_df: DataFrame,
    chunks_table: Table,
    chunking: ChunkSettings = DEFAULT_CHUNKING,
) -> int:
    """Chunk the cleaned articles, overwrite the chunks table and return the chunk count."""
    chunk_count = chunks_table.overwrite(build_article_chunks(cleaned_df, chunking))
    if log.isEnabledFor(logging.INFO):
        article_count = chunks_table.read().filter("chunk_index = '0'").count()
        log.info(
            "Cut %d articles into %d chunks, starting with:", article_count, chunk_count
        )
        for chunk in chunk_preview(chunks_table.read()).collect():
            log.info("  %s #%s: %s", chunk.title, chunk.chunk_index, chunk.chunk_text)
    return chunk_count


class VectorIndex:
    """A persisted table with an ``embedding`` column computed from a source column.

    The index records the fingerprint of the embedder that built it. With a different embedder,
    searching raises an error and syncing triggers a full rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = HASHING_EMBEDDER,
        schema: str = schemas.CHUNK,
        primary_key: str = "chunk_id",
        embedding_source_column: str = "chunk_text",
    ):
        self.table = Table(spark, path, f"{schema}, embedding array<double>")
        self.embedder = embedder
        self.key = primary_key
        self.text = embedding_source_column

    def read(self) -> DataFrame:
        """Return the indexed rows with their embeddings."""
        return self.table.read()

    def build(self, chunks_df: DataFrame) -> int:
        """Embed all chunks, overwrite the index and return the row count."""
        return self._replace(
            chunks_df, retrieval.embed_text(chunks_df, self.text, self.embedder)
        )

    def sync(self, chunks_df: DataFrame) -> int:
        """Sync the index with ``chunks_df``, embedding only new and updated chunks."""
        if not self._has_own_vectors():
            return self.build(chunks_df)
        synced_df = retrieval.sync_index(
            self.read(), chunks_df, self.embedder, self.key, self.text
        )
        return self._replace(chunks_df, synced_df)

    def prepare_approximate_search(
        self,
        recall: float = 0.95,
        num_results: int = 5,
        trials: int = 200,
        query_words: int = 4,
    ) -> None:
        """Build the approximate nearest neighbor (ANN) index. Rerun after the vector index changes.

        The ANN index is tuned to the target ``recall`` against exact search, using ``trials``
        queries of ``query_words`` words sampled from the indexed rows.
        """
        index_df = self.read()
        vectors_df = retrieval.as_candidates(index_df, self.key)
        queries_df = self._typical_queries(index_df, trials, query_words)
        self._shortcut().prepare(vectors_df, queries_df, num_results, recall)

    def search(
        self,
        requests_df: DataFrame,
        columns: Sequence[str] = retrieval.HIT_COLUMNS,
        num_results: int = 5,
        approximate: bool = False,
    ) -> DataFrame:
        """Return each request's nearest neighbors in the ``similarity_search`` output format."""
        if not self._has_own_vectors():
            raise ValueError(
                f"{self.table.path} was not built with {self.embedder.name}"
            )
        search_fn = None
        if approximate:
            if not self._shortcut().is_ready():
                raise ValueError(
                    f"Approximate search is not prepared for {self.table.path}"
                )
            search_fn = self._shortcut().search
        return retrieval.similarity_search(
            self.read(),
            requests_df,
            columns,
            num_results,
            self.embedder,
            self.key,
            search_fn,
        )

    def _replace(self, chunks_df: DataFrame, embedded_df: DataFrame) -> int:
        validate_unique_key(chunks_df, self.key)
        row_count = self.table.overwrite(embedded_df, label=self.embedder.fingerprint)
        log.info("The index at %s is complete with %d rows", self.table.path, row_count)
        return row_count

    def _has_own_vectors(self) -> bool:
        return self.table.labels()[-1:] == [self.embedder.fingerprint]

    def _shortcut(self) -> AxisIndex | CellIndex:
        """Return the ANN index for the current table version, so a stale one is never used."""
        path = f"{self.table.path}_approximate/{self.table.last_write_number()}"
        key_type = self.table.schema[self.key].dataType.simpleString()
        index_cls = AxisIndex if self.embedder.sparse else CellIndex
        return index_cls(self.table.spark, path, key_type)

    def _typical_queries(
        self, index_df: DataFrame, num_queries: int, num_words: int
    ) -> DataFrame:
        """Sample short phrases, each from a distinct text, and embed them as query vectors."""
        texts_df = index_df.filter(has_terms(self.text)).select(
            xxhash64(self.text).alias("query_id"), self.text
        )
        query_ids_df = (
            texts_df.select("query_id")
            .distinct()
            .orderBy("query_id")
            .limit(num_queries)
        )
        sample_df = texts_df.join(broadcast(query_ids_df), "query_id").distinct()
        start = pmod("query_id", size("terms")).cast("int") + 1
        phrase = array_join(F.slice("terms", start, num_words), " ")
        return sample_df.withColumn("terms", terms(self.text)).select(
            "query_id", self.embedder.embed(phrase).alias("vector")
        )
