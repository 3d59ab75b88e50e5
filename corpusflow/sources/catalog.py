"""Manage named tables in the session catalog."""

import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from corpusflow.sources.files import ensure_folder
from corpusflow.sources.scratch import new_scratch_path
from corpusflow.sources.tables import Table


class Warehouse:
    """A catalog schema of external Parquet tables, created if it does not exist.

    An overwrite writes to a new folder and then updates the table location, so the table stays
    readable if the write fails, whereas ``saveAsTable`` drops it first. No files are deleted.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str):
        self.spark = spark
        self.schema = schema
        self.location = ensure_folder(spark, location)
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :location",
            args={"schema": schema, "location": self.location},
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files are deleted when the application exits.

        Its ``scratch_*`` schema remains in a persistent metastore afterwards and is safe to drop.
        """
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, "warehouse"),
        )

    def path(self, name: str) -> str:
        """Return the storage path of the named table or checkpoint."""
        return f"{self.location}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path for a table's next load."""
        return f"{self.path(name)}.loads/{uuid.uuid4().hex[:12]}"

    def qualified(self, name: str) -> str:
        """Return the schema-qualified SQL identifier for a name."""
        return f"{self.schema}.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows."""
        return self.spark.table(self.qualified(name))

    def ensure_table(
        self, name: str, df_or_schema: DataFrame | StructType | str
    ) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            schema = getattr(df_or_schema, "schema", df_or_schema)
            self._create(name, schema, self.new_folder(name))

    def overwrite_table(self, name: str, df: DataFrame) -> int:
        """Overwrite a table's data and schema, and return the number of rows written."""
        folder = self.new_folder(name)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(folder)
        self.point_at(name, df.schema, folder)
        return observation.get["rows"]

    def point_at(self, name: str, schema: StructType | str, folder: str) -> None:
        """Set a table's location to a folder of Parquet files.

        The switch is atomic if the table definition is unchanged. Otherwise a staging table
        replaces the table, which is briefly unavailable.
        """
        table = self.qualified(name)
        staging_name = f"{name}_{uuid.uuid4().hex[:12]}"
        self._create(staging_name, schema, folder)
        if self._form(name) == self._form(staging_name):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", args={"folder": folder}
            )
            self._free(staging_name)
        else:
            self._free(name)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(staging_name)} RENAME TO {table}"
            )

    def publish(
        self,
        name: str,
        table: Table,
        migrate: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Publish the table's current rows as a view that is refreshed after every write.

        If a regular table already has this name, its rows are first passed to ``migrate``.
        """
        metadata = self._form(name)
        if metadata and metadata["Type"] != "VIEW":
            if not self.read(name).isEmpty():
                if not migrate:
                    raise ValueError(
                        f"{self.qualified(name)} has rows that this job did not write"
                    )
                migrate(self.read(name))
            self._free(name)
        commits_table = self.qualified(
            f"{name}_writes_{zlib.crc32(table.path.encode()):08x}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {commits_table} ({table.schema.toDDL()}, _write STRING) "
            f"USING parquet PARTITIONED BY ({', '.join(['_write', *table.partition_by])}) "
            "LOCATION :folder",
            args={"folder": ensure_folder(self.spark, table.path)},
        )

        def refresh_view() -> None:
            self.spark.catalog.recoverPartitions(commits_table)
            query = table.view_sql(commits_table)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

        table.after_write = refresh_view
        refresh_view()

    def _create(self, name: str, schema: StructType | str, folder: str) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folder = ensure_folder(self.spark, folder)
        self.spark.catalog.createTable(
            self.qualified(name), folder, "parquet", schema.toNullable()
        )

    def _free(self, name: str) -> None:
        """Drop a table or view. A managed table is renamed instead, to avoid deleting its data."""
        table_type = self._form(name).get("Type")
        table = self.qualified(name)
        if table_type == "MANAGED":
            backup_table = self.qualified(f"{name}_replaced_{uuid.uuid4().hex[:8]}")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
        elif table_type:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}"
            )

    def _form(self, name: str) -> dict:
        """Return a table's type, format, layout and columns, or ``{}`` if it does not exist."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return {}
        description = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)}"
        ).collect()
        metadata_keys = ("Type", "Provider", "Num Buckets", "# Partition Information")
        metadata = {key: value for key, value, _ in description if key in metadata_keys}
        return metadata | {
            "columns": metadata["Type"] != "VIEW" and self.read(name).dtypes
        }
