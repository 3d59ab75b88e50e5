"""End-to-end article job that builds an up-to-date search index from XML dumps."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from corpusflow import schemas
from corpusflow.functions.embedders import HASHING_EMBEDDER, Embedder
from corpusflow.jobs.ingest import ingest_pages
from corpusflow.jobs.latest import LatestArticles
from corpusflow.operators.chunks import DEFAULT_CHUNKING, ChunkSettings
from corpusflow.operators.profiles import stage_counts
from corpusflow.operators.retrieval import similarity_search
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.dumps import list_dumps, read_dump
from corpusflow.sources.tables import Table
from corpusflow.streaming import articles as streams

log = logging.getLogger(__name__)


def index_dumps(
    dump_location: str, warehouse: Warehouse, embedder: Embedder = HASHING_EMBEDDER
) -> DataFrame:
    """Process every dump newer than the last completed one and return the search index."""
    job = DumpJob(warehouse, embedder)
    job.run(dump_location)
    return job.index.read()


class DumpJob:
    """Manages the article job's tables in one warehouse and runs the stages that populate them.

    Ingest and merge read the full dump. Cleaning, chunking and embedding consume the change feed,
    so they process only changed articles. Each embedder has its own index.

    A dump is complete once its row counts are written to ``stage_counts``. Every stage is
    idempotent, so after an interruption the next run simply reprocesses that dump.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        embedder: Embedder = HASHING_EMBEDDER,
        chunking: ChunkSettings = DEFAULT_CHUNKING,
    ):
        spark, path = warehouse.spark, warehouse.path
        self.warehouse = warehouse
        self.embedder = embedder
        self.chunking = chunking
        self.latest = LatestArticles(spark, warehouse.location)
        self.cleaned = streams.cleaned_table(spark, path("articles_cleaned"))
        self.chunks = streams.chunks_table(spark, path("chunks"))
        self.index = streams.index_table(
            spark, path(f"chunk_index/{embedder.fingerprint}")
        )
        self.counts = Table(spark, path("stage_counts"), schemas.STAGE_COUNT)

    def run(self, dump_location: str) -> None:
        """Process pending dumps, oldest first. Catalog tables reflect each write as it commits."""
        self.warehouse.ensure_table("articles", schemas.ARTICLE_SNAPSHOT)
        self.warehouse.ensure_table("malformed_records", schemas.MALFORMED_RECORD)
        self.warehouse.publish("articles_latest", self.latest.table, self.latest.adopt)
        self.warehouse.publish("article_changes", self.latest.feed)
        self.warehouse.publish("stage_counts", self.counts)
        derived_tables = {"articles_cleaned": self.cleaned, "chunks": self.chunks}
        for name, table in derived_tables.items():
            self.warehouse.publish(name, table, partial(streams.adopt, table))
        self.warehouse.publish("chunk_index", self.index)

        completed_dates = set(map(date.fromisoformat, self.counts.labels()))
        dumps = list_dumps(self.warehouse.spark, dump_location)
        pending_dates = [
            day for day in dumps if day > max(completed_dates, default=date.min)
        ]
        for late_date in sorted(dumps.keys() - completed_dates - set(pending_dates)):
            log.warning(
                "Skipping the dump of %s, which came after a newer one", late_date
            )
        for dump_date in pending_dates:
            self._process(read_dump(self.warehouse.spark, dumps[dump_date]), dump_date)
        if not pending_dates:
            # A new embedder's index still needs a backfill from the full change feed.
            self._follow_changes()

    def search(self, requests_df: DataFrame, num_results: int = 5) -> DataFrame:
        """Return the nearest indexed chunks for each request, using ``similarity_search``."""
        if not self.index.labels():
            raise FileNotFoundError(f"There is no index at {self.index.path}")
        return similarity_search(
            self.index.read(),
            requests_df,
            num_results=num_results,
            embedder=self.embedder,
        )

    def _follow_changes(self) -> None:
        streams.follow_into_index(
            self.latest.feed.stream_changes(),
            self.chunks,
            self.index,
            self.warehouse.path(f"checkpoints/{self.embedder.fingerprint}"),
            self.embedder,
            self.chunking,
            self.cleaned,
        )

    def _process(self, pages_df: DataFrame, dump_date: date) -> None:
        ingest_stats = ingest_pages(pages_df, self.warehouse)
        if not ingest_stats.records:
            raise ValueError(
                f"The dump of {dump_date} is empty and would delete every article"
            )
        articles_df = self.warehouse.read("articles").filter("page_id IS NOT NULL")
        self.latest.merge_highest(articles_df, dump_date)
        self._follow_changes()

        # The latest table is counted from its file footers. Every non-empty article has a chunk 0.
        totals_df = self.chunks.read().agg(
            lit(ingest_stats.records).alias("records"),
            lit(ingest_stats.records - ingest_stats.malformed).alias("pages"),
            lit(ingest_stats.articles).alias("articles"),
            count_if(col("chunk_index") == "0").alias("non_empty"),
            count("*").alias("chunks"),
        )
        latest_count_df = stage_counts({"latest": self.latest.table.read()})
        counts_df = (
            totals_df.unpivot([], totals_df.columns, "stage", "row_count")
            .union(latest_count_df)
            .coalesce(1)
        )
        self.counts.append(
            counts_df.withColumn("dump_date", lit(dump_date)), dump_date.isoformat()
        )
        log.info("Finished the dump of %s", dump_date)
