"""Sharded vector storage that supports lookups by ID without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from corpusflow.sources.tables import Table


class VectorShards:
    """A table of ``candidate_id`` and ``vector``, sorted by ID hash and stored in small row groups.

    Filtering on the shards of the requested IDs lets Parquet skip all other row groups. The filter
    contains at most ``shards`` values, regardless of how many IDs are requested.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_type: str, shards: int = 1 << 16
    ):
        schema = f"shard int, candidate_id {id_type}, vector array<double>"
        self._table = Table(spark, f"{path}/{shards}_shards", schema)
        self._shards = shards

    def overwrite(self, vectors_df: DataFrame, group_bytes: int = 1 << 17) -> None:
        """Overwrite the vectors. Each lookup reads at least one row group of ``group_bytes``."""
        sharded_df = vectors_df.withColumns(
            {"shard": self._shard(), "vector": col("vector").cast("array<double>")}
        )
        self._table.write_options = {"parquet.block.size": group_bytes}
        self._table.overwrite(
            sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard")
        )

    def read(self) -> DataFrame:
        """Read all vectors."""
        return self._table.read().drop("shard")

    def holding(self, candidates_df: DataFrame) -> DataFrame:
        """Read all vectors that share a shard with any ``candidate_id`` in ``candidates_df``."""
        shard_ids = [
            shard
            for (shard,) in candidates_df.select(self._shard()).distinct().collect()
        ]
        # Use a SQL string to pass thousands of shard IDs to the JVM in a single call.
        in_list = ", ".join(map(str, shard_ids)) or "NULL"
        return self._table.read().filter(f"shard IN ({in_list})").drop("shard")

    def _shard(self) -> Column:
        return pmod(F.hash("candidate_id"), lit(self._shards))
