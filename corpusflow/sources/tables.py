"""Parquet tables with atomic writes and idempotent appends.

Every write goes to a new subfolder and is committed once Spark creates its ``_SUCCESS`` marker.
Files are never modified in place or deleted, so a job may read the table that it is overwriting.
Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from corpusflow.operators.sizing import estimate_size_bytes
from corpusflow.sources.files import get_folder_size, glob_paths

DELETED = "_deleted"

_WHOLE, _ADDED = "whole", "added"


class Commit(NamedTuple):
    """A completed write, stored in the folder ``_write=<number>.<kind>.<label>.<attempt>``."""

    number: str
    kind: str
    label: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class Table:
    """A table with a declared schema that supports full overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.write_options: dict[str, int | str] = {}
        self.after_write: Callable[[], None] = lambda: None

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        return self._scan(self._live_writes()).select(*self.schema.names)

    def overwrite(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table regardless of its previous schema and return the new row count."""
        return self._write(df, _WHOLE, label)

    def append(self, df: DataFrame, label: str) -> int:
        """Append rows unless this label is already committed, and return the number appended."""
        return 0 if label in self.labels() else self._write(df, _ADDED, label)

    def written_as(self, label: str) -> DataFrame:
        """Read the rows committed under this label, including all columns."""
        commits = [commit for commit in self._writes() if commit.label == label]
        return self._scan(commits).select(*self.schema.names)

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit.label for commit in self._writes()]

    def last_write_number(self) -> int:
        """Return the sequence number of the latest commit, or 0 if there are no commits."""
        return max((int(commit.number) for commit in self._writes()), default=0)

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer use, for a retention job to delete."""
        active_commits = self._live_writes()
        return [
            self._folder(commit)
            for commit in self._writes()
            if commit < active_commits[0]
        ]

    def view_sql(self, commits_table: str) -> str:
        """Build a query for the current snapshot from a catalog table partitioned by commit."""
        return f"SELECT {_quote_columns(self.schema.names)} FROM {_select_commits_sql(self._live_writes(), commits_table)}"

    def _write(self, df: DataFrame, kind: str, label: str) -> int:
        if not re.fullmatch(r"[\w-]*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits, _ and -: {label!r}"
            )
        commit = Commit(
            f"{self.last_write_number() + 1:09d}", kind, label, uuid.uuid4().hex[:8]
        )
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, count("*").alias("rows")
        )
        self._save(observed_df, self._folder(commit))
        self.after_write()
        return observation.get["rows"]

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**self.write_options).parquet(
            folder, partitionBy=self.partition_by
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/_write={commit.name}"

    def _writes(self) -> list[Commit]:
        markers = glob_paths(self.spark, f"{self.path}/_write=*/_SUCCESS")
        names = (marker.split("/")[-2].removeprefix("_write=") for marker in markers)
        return [Commit(*name.split(".")) for name in names]

    def _live_writes(self) -> list[Commit]:
        """Return the latest full overwrite and all subsequent appends."""
        commits = self._writes()
        overwrite_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _WHOLE
        ]
        return commits[max(overwrite_indices, default=0) :]

    def _scan(self, commits: list[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("_write", "string")
        if not commits:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))


class KeyedTable(Table):
    """A merge-on-read table whose upsert and delete cost scales with batch size, not table size.

    Batches are appended as is, and reads keep the rows with the highest ``version`` columns for
    each ``key``, so batches may be late, duplicated or out of order. A batch holds one version per
    key, which may span several rows. A row with ``_deleted`` set is a tombstone: it deletes its key
    and is retained so that an older version cannot restore it. Columns starting with ``_`` are
    hidden from readers. Every ``compact_after`` batches, compaction removes superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, {DELETED} boolean")
        self.key = key
        self.version = version
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, label: str) -> int:
        """Upsert rows unless this label is already committed, and return the number written."""
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        row_count = self.append(df, label)
        commits = self._live_writes()
        if len(commits) > self.compact_after:
            latest_sql = self._newest_sql(
                "{stored}", commits, self._has_few_additions(commits)
            )
            self.overwrite(
                self.spark.sql(latest_sql, stored=self._scan(commits)), "compacted"
            )
        return row_count

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given keys."""
        df = self._scan(commits := self._live_writes())
        df = df if keys_df is None else df.join(keys_df, list(self.key), "left_semi")
        rank_changed_only = keys_df is None and self._has_few_additions(commits)
        return self.spark.sql(
            self._visible_sql("{stored}", commits, rank_changed_only), stored=df
        )

    def view_sql(self, commits_table: str) -> str:
        commits = self._live_writes()
        return self._visible_sql(
            _select_commits_sql(commits, commits_table),
            commits,
            self._has_few_additions(commits),
        )

    def _has_few_additions(self, commits: list[Commit]) -> bool:
        """Check whether the base commit holds most of the data and delta keys can be broadcast."""
        if len(commits) < 2:
            return False
        base_size, *delta_sizes = (
            get_folder_size(self.spark, self._folder(commit)) for commit in commits
        )
        if base_size < 2 * sum(delta_sizes):
            return False
        delta_keys_df = self._scan(commits[1:]).select(*self.key)
        return (
            estimate_size_bytes(delta_keys_df)
            <= self.spark._jconf.autoBroadcastJoinThreshold()
        )

    def _visible_sql(
        self, source: str, commits: list[Commit], rank_changed_only: bool
    ) -> str:
        visible_columns = _quote_columns(
            [name for name in self.schema.names if not name.startswith("_")]
        )
        latest_sql = self._newest_sql(source, commits, rank_changed_only)
        return f"SELECT {visible_columns} FROM ({latest_sql}) WHERE NOT {DELETED}"

    def _newest_sql(
        self, source: str, commits: list[Commit], rank_changed_only: bool
    ) -> str:
        """Build a query for the latest rows of each key.

        The first (base) commit has one version per key. With ``rank_changed_only``, its rows are
        shuffled for ranking only if their key appears in a later commit. This scans the base twice,
        and would also shuffle it twice unless the later commits' keys are broadcast.
        """
        if len(commits) < 2:
            return f"SELECT * FROM {source}"
        key_columns = _quote_columns(self.key)
        order_by = ", ".join(f"`{column}` DESC" for column in [*self.version, "_write"])
        latest_sql = f"""
            SELECT * EXCEPT (_age) FROM (
              SELECT *, rank() OVER (PARTITION BY {key_columns} ORDER BY {order_by}) AS _age FROM contested
            ) WHERE _age = 1"""
        if not rank_changed_only:
            return f"WITH contested AS (SELECT * FROM {source}) {latest_sql}"
        columns = _quote_columns([*self.schema.names, "_write"])
        return f"""
            WITH compacted AS (SELECT * FROM {source} WHERE _write = '{commits[0].name}'),
            added AS (SELECT * FROM {source} WHERE _write > '{commits[0].name}'),
            contested AS (
              SELECT {columns} FROM added
              UNION ALL SELECT {columns} FROM compacted SEMI JOIN added USING ({key_columns})
            )
            SELECT {columns} FROM compacted ANTI JOIN added USING ({key_columns}) UNION ALL {latest_sql}"""


def _select_commits_sql(commits: list[Commit], commits_table: str) -> str:
    names = "', '".join(commit.name for commit in commits)
    return f"(SELECT * FROM {commits_table} WHERE _write IN ('{names}'))"


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)
