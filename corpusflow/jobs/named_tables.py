"""Four article tables registered in the catalog for all sessions, refreshed from full snapshots."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length, lit, zeroifnull

from corpusflow import schemas
from corpusflow.jobs.latest import LatestArticles, row_hash
from corpusflow.operators.chunks import build_article_chunks
from corpusflow.sources.catalog import Warehouse
from corpusflow.streaming import articles as streams

# Table name -> (page ID column, text column).
_TABLE_STATS_COLUMNS = {
    "articles": ("page_id", "text"),
    "latest": ("page_id", "text"),
    "cleaned": ("page_id", "text_cleaned"),
    "chunks": ("parent_id", "chunk_text"),
}


class NamedTables:
    """A warehouse's ``articles``, ``latest``, ``cleaned`` and ``chunks`` catalog tables.

    Missing tables are created empty. Data in existing regular tables with these names is preserved.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.latest = LatestArticles(warehouse.spark, warehouse.location)
        self.cleaned = streams.cleaned_table(
            warehouse.spark, warehouse.path("articles_cleaned")
        )
        warehouse.ensure_table("articles", schemas.ARTICLE)
        warehouse.publish("latest", self.latest.table, self.latest.adopt)
        warehouse.publish("cleaned", self.cleaned, partial(streams.adopt, self.cleaned))
        warehouse.ensure_table("chunks", schemas.CHUNK)

    def load(self, snapshot_df: DataFrame, snapshot_date: date) -> None:
        """Refresh all four tables from a snapshot. Reloading the latest snapshot is idempotent.

        The snapshot is read once, staged in a new ``articles`` directory and merged from there. The
        catalog entry is updated only after the merge, so a rejected snapshot is never visible.
        """
        articles_df = snapshot_df.select(*self.latest.table.schema.names)
        hashed_df = articles_df.withColumn("_hash", row_hash(articles_df))
        path = self.warehouse.new_folder("articles")
        hashed_df.dropDuplicates(["page_id", "_hash"]).drop("_hash").write.parquet(path)
        staged_df = self.warehouse.spark.read.schema(articles_df.schema).parquet(path)
        self.latest.merge(staged_df, snapshot_date, has_repeats=False)
        self.warehouse.point_at("articles", articles_df.schema, path)
        checkpoint_path = self.warehouse.path("checkpoints/cleaned")
        streams.incremental_clean(
            self.latest.feed.stream_changes(), self.cleaned, checkpoint_path
        )
        self.warehouse.overwrite_table(
            "chunks", build_article_chunks(self.cleaned.read())
        )


def describe_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Return row, page and character counts and the latest edit time for each catalog table."""
    stats_dfs = (
        spark.table(f"{schema}.{table_name}").agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(page_id_col).alias("page_count"),
            zeroifnull(F.sum(length(text_col))).alias("text_chars"),
            F.max("timestamp").alias("latest_edit"),
        )
        for table_name, (page_id_col, text_col) in _TABLE_STATS_COLUMNS.items()
    )
    return reduce(DataFrame.union, stats_dfs)
