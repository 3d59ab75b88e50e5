"""Helpers for defining SQL functions that join their arguments to lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from corpusflow.functions.documents import json_object_sql
from corpusflow.functions.text import literal_sql
from corpusflow.operators.ranking import RANKING_PARTITIONS
from corpusflow.operators.requests import Defaults
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.scratch import materialize

_SQL_TYPES = {bool: "BOOLEAN", int: "INT", str: "STRING", type(None): "STRING"}


@dataclass(frozen=True)
class Namespace:
    """A warehouse-backed or session-scoped namespace for SQL functions and their lookup tables."""

    spark: SparkSession
    warehouse: Warehouse | None = None

    def table(self, name: str, df: DataFrame) -> str:
        """Register a table or temp view for use in function bodies and return its SQL name."""
        if not self.warehouse:
            df.createOrReplaceTempView(f"corpusflow_{name}")
            return f"corpusflow_{name}"
        self.warehouse.overwrite_table(f"lookup_{name}", df)
        return self.warehouse.qualified(f"lookup_{name}")

    def stored(self, name: str, df: DataFrame) -> str:
        """Register a DataFrame like ``table``, but materialize it even without a warehouse."""
        return self.table(name, df if self.warehouse else materialize(df))

    def define(
        self,
        name: str,
        comment: str,
        required_params: Sequence[str],
        optional_params: Defaults,
        query: str,
        error: str | None = None,
    ) -> None:
        """Create or replace a function that returns the document selected by ``query``.

        If the query returns null or no rows, the function returns ``error`` as an error document.

        The query should reference its arguments only in one row, such as ``(SELECT x AS wanted)``,
        and join that row to the tables. Spark replaces the row with the distinct arguments of all
        calls. Using an argument in a non-equality predicate would require a cross join instead.
        """
        parameters = [f"{parameter} STRING" for parameter in required_params]
        parameters += [
            f"{parameter} {_SQL_TYPES[type(default)]} DEFAULT {_default_value_sql(default)}"
            for parameter, default in optional_params.items()
        ]
        body = (
            f"({query})"
            if error is None
            else f"coalesce(({query}), {json_object_sql(error=error)})"
        )
        scope, name = (
            ("", self.warehouse.qualified(name))
            if self.warehouse
            else ("TEMPORARY", name)
        )
        self.spark.sql(
            f"CREATE OR REPLACE {scope} FUNCTION {name}({', '.join(parameters)}) "
            f"RETURNS STRING COMMENT {literal_sql(comment)} RETURN {body}"
        )

    def define_keyed(
        self,
        name: str,
        comment: str,
        df: DataFrame,
        keys: list[str],
        document: str,
        error: str,
    ) -> None:
        """Define a function that looks up rows by ``keys`` and aggregates them into a ``document``.

        The arguments are joined before aggregation, so documents are built only for requested keys.
        """
        query = f"""
            SELECT max(document) FROM (
              SELECT {document} AS document
              FROM (SELECT {", ".join(f"{key} AS wanted_{key}" for key in keys)})
              JOIN {self.table(name, df)} stored
                ON {" AND ".join(f"stored.{key} = wanted_{key}" for key in keys)}
              GROUP BY {", ".join(keys)}
            )"""
        self.define(name, comment, keys, {}, query, error)


def or_default_sql(argument: str, defaults: Defaults) -> str:
    """Build a SQL expression that replaces a null argument with its default."""
    return f"coalesce({argument}, {_default_value_sql(defaults[argument])})"


def ranked_sql(source: str, order_by: str, limit: str, spread_by: str) -> str:
    """Build a query for a call's top ``limit`` rows, with 1-based ``place`` and ``total_results``.

    The limit varies per call, so Spark cannot push it below the shuffle. Instead, rows are
    hash-partitioned by ``spread_by``, and each partition is counted and limited independently.
    """
    partition_clause = f"PARTITION BY pmod(hash({spread_by}), {RANKING_PARTITIONS})"
    return f"""
        SELECT * FROM (
          SELECT *, row_number() OVER (ORDER BY {order_by}) AS place,
                 sum(if(place_in_part = 1, part_size, 0)) OVER () AS total_results
          FROM (
            SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS place_in_part,
                   count(*) OVER ({partition_clause}) AS part_size
            FROM {source}
          ) WHERE place_in_part <= greatest({limit}, 1)
        ) WHERE place <= greatest({limit}, 1)"""


def _default_value_sql(default: bool | int | str | None) -> str:
    if default is None:
        return "NULL"
    return literal_sql(default) if isinstance(default, str) else str(default)
