"""A vector index updated incrementally from a chunk change feed and searchable after each batch."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline

from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.models import axes
from corpusflow.operators.changes import VERSION
from corpusflow.operators.ranking import latest_per_key
from corpusflow.operators.retrieval import as_candidates, embed_text, similarity_search
from corpusflow.sources.scratch import drop_materialized, materialize_with_metrics
from corpusflow.sources.tables import DELETED, KeyedTable, Table
from corpusflow.streaming.batches import process_available

log = logging.getLogger(__name__)

_CHUNK_COLUMNS = ["chunk_id", "parent_id", "chunk_index", "chunk_text"]
_ROW_SCHEMA = (
    "chunk_id string, parent_id bigint, chunk_index string, chunk_text string, "
    f"embedded_version bigint, embedding array<double>, listings {axes.LISTINGS_SCHEMA}"
)


class RunReport(NamedTuple):
    """Counts of chunks embedded and deletes applied in one run."""

    embedded: int
    removed: int


class ChunkFeedIndex:
    """A persistent index of chunks, their embeddings and their axis assignments.

    Axes are assigned when a chunk is embedded, so approximate search needs no index rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        embedder: Embedder = HASHING_EMBEDDER,
        listed: int = 16,
    ):
        path = f"{path}/{embedder.fingerprint}"
        self.rows = KeyedTable(
            spark, f"{path}/rows", _ROW_SCHEMA, ["chunk_id"], ["embedded_version"]
        )
        self.sums = Table(spark, f"{path}/coordinate_sums", axes.COORDINATE_SUMS_SCHEMA)
        self.embedder = embedder
        self.listed = listed

    def follow(self, changes: DataFrame, checkpoint: str) -> RunReport:
        """Apply pending ``compute_chunk_changes`` rows, keeping each chunk's highest version."""
        delete_counts = []

        def upsert_batch(batch: DataFrame, label: str) -> int:
            if label in self.rows.labels():
                return 0
            net_changes = latest_per_key(batch, ["chunk_id"], [VERSION]).withColumns(
                {"embedded_version": col(VERSION), DELETED: col("action") == "delete"}
            )
            embedded_chunks = embed_text(
                net_changes.filter(~col(DELETED)), "chunk_text", self.embedder
            )
            rows, metrics = materialize_with_metrics(
                embedded_chunks.unionByName(
                    net_changes.filter(DELETED), allowMissingColumns=True
                ),
                embedded=count_if(~col(DELETED)),
                removed=count_if(DELETED),
            )
            vectors = rows.filter(~col(DELETED)).withColumn("vector", col("embedding"))
            self.sums.append(axes.coordinate_sums(vectors), label)
            indexed_vectors = vectors.withColumn(
                "listings", axes.make_axis_ranker(self.sums.read())(self.listed)
            )
            self.rows.upsert(
                indexed_vectors.unionByName(rows.filter(DELETED), True), label
            )
            drop_materialized(rows)
            delete_counts.append(metrics["removed"])
            return metrics["embedded"]

        report = RunReport(
            sum(process_available(changes, checkpoint, upsert_batch)),
            sum(delete_counts),
        )
        log.info("Embedded %d chunks and removed %d", *report)
        return report

    def read(self) -> DataFrame:
        """Return the current chunks, each with the version at which it was embedded."""
        return self.rows.read().drop("listings")

    def search(
        self, requests: DataFrame, num_results: int = 5, approximate: bool = False
    ) -> DataFrame:
        """Return the nearest chunks for each request, in the ``similarity_search`` format."""
        rows = self.rows.read()

        def search_by_axes(queries: DataFrame, k: int) -> DataFrame:
            entries = rows.select(
                col("chunk_id").alias("candidate_id"), inline("listings")
            )
            return axes.search_lists(entries, as_candidates(rows), queries, k)

        search_fn = search_by_axes if approximate else None
        return similarity_search(
            rows, requests, _CHUNK_COLUMNS, num_results, self.embedder, search=search_fn
        )
