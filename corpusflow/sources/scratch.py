"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Anything stored there survives the loss of executors. Each application works in a folder of its
own, which it removes when it ends.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from corpusflow.sources.files import create_temporary_folder, remove_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_application_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    root = _get_shared_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    if app_key not in _application_folders:
        folder = f"{root.rstrip('/')}/corpusflow-{uuid.uuid4().hex}"
        create_temporary_folder(spark, folder)
        _application_folders[app_key] = folder
    return f"{_application_folders[app_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, **write_options: int | str) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage like ``checkpoint()``. In addition, later scans can prune columns,
    the planner has accurate size statistics for broadcast decisions, and upstream shuffle files
    are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**write_options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_partitioned(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Materialize rows partitioned by ``column``, keeping only a small set of its ``values``.

    Later filters on the column benefit from partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "split")
    previous_value = spark.conf.get(_MAX_WRITERS_CONF)
    # One concurrent writer per partition value lets tasks skip the sort before writing.
    spark.conf.set(_MAX_WRITERS_CONF, len(values) + 1)
    try:
        df.filter(df[column].isin(*values)).write.parquet(path, partitionBy=column)
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again."""
    for df in dfs:
        remove_folder(df.sparkSession, _materialized_paths.pop(df))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="corpusflow-")
