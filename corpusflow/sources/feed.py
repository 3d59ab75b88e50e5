"""Storage for a table's change data feed."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from corpusflow import schemas
from corpusflow.operators.changes import VERSION, deduplicate_changes
from corpusflow.sources.files import ensure_folder, rename_folder
from corpusflow.sources.tables import Table

_PARTITION_COLUMN = "commit_range"
_COMMITS_PER_PARTITION = 1000


class ChangeFeed(Table):
    """A table of change records, laid out so that consumers read only unprocessed commits.

    Rows are partitioned by commit range and sorted by commit version within each file. One
    partition per commit would produce too many small files for a long feed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = schemas.ARTICLE_CHANGE
    ):
        super().__init__(
            spark, path, f"{schema}, {_PARTITION_COLUMN} bigint", [_PARTITION_COLUMN]
        )
        self._change_schema = schema

    def read(self) -> DataFrame:
        return super().read().drop(_PARTITION_COLUMN)

    def read_from(self, starting_version: int) -> DataFrame:
        """Read the raw change records at or after ``starting_version``."""
        return _filter_from_version(super().read(), starting_version)

    def read_changes(self, starting_version: int = 0) -> DataFrame:
        """Read the changes at or after ``starting_version``, deduplicating repeated appends."""
        return deduplicate_changes(self.read_from(starting_version))

    def stream_changes(self, starting_version: int = 0) -> DataFrame:
        """Stream the committed changes at or after ``starting_version``."""
        reader = self.spark.readStream.schema(self._change_schema)
        changes_df = reader.parquet(
            ensure_folder(self.spark, self.path), recursiveFileLookup=True
        )
        return changes_df.filter(col(VERSION) >= starting_version)

    def _write(self, df: DataFrame, kind: str, label: str) -> int:
        bucketed_df = df.withColumn(_PARTITION_COLUMN, _version_bucket(col(VERSION)))
        return super()._write(
            bucketed_df.sortWithinPartitions(_PARTITION_COLUMN, VERSION), kind, label
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        # Stage in a hidden folder: streams read every visible file, even from uncommitted writes.
        staging_folder = f"{self.path}/.unfinished-{uuid.uuid4().hex}"
        super()._save(df, staging_folder)
        rename_folder(self.spark, staging_folder, folder)


def _version_bucket(version: Column) -> Column:
    return floor(version / _COMMITS_PER_PARTITION)


def _filter_from_version(df: DataFrame, version: int) -> DataFrame:
    partition_filter = col(_PARTITION_COLUMN) >= _version_bucket(lit(version))
    return df.filter(partition_filter & (col(VERSION) >= version)).drop(
        _PARTITION_COLUMN
    )
