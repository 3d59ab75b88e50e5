"""Read and write UTF-8 JSON Lines files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpusflow.sources.files import glob_paths


def write_jsonl(df: DataFrame, path: str, batch_size: int = 10_000) -> None:
    """Write rows under ``path``, at most ``batch_size`` per file, including null fields.

    Each call creates a new export. Once complete, it supersedes all earlier exports for
    ``read_jsonl``. Nothing under ``path`` is deleted.
    """
    versions = [
        int(folder.rsplit("-", 2)[1]) for folder in _list_exports(df.sparkSession, path)
    ]
    export_path = (
        f"{path}/export-{max(versions, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"
    )
    df.write.option("maxRecordsPerFile", batch_size).json(
        export_path, ignoreNullFields=False
    )


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the latest export under ``path``, or ``path`` itself if another tool wrote the files.

    A line that does not match the schema fails the read instead of being parsed as nulls.
    """
    latest_export = max(_list_exports(spark, path), default=path)
    return spark.read.json(latest_export, schema=schema, mode="FAILFAST")


def list_superseded_exports(spark: SparkSession, path: str) -> list[str]:
    """List the exports under ``path`` that are no longer read, for a retention job to delete."""
    return _list_exports(spark, path)[:-1]


def _list_exports(spark: SparkSession, path: str) -> list[str]:
    markers = glob_paths(spark, f"{path}/export-*-*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]
