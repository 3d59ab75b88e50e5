"""Keyword search over a table of documents, as joins on terms.

A common word is in a large share of all documents, but adds little to a score. So a search is first
scored on the best few documents of each of its terms, which gives a score that its last hit must
reach. Only documents that can still reach it are then paired with the search (MaxScore; Turtle and
Flood, 1995). The hits are exactly those of scoring every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    zeroifnull,
)

from corpusflow.functions import bm25
from corpusflow.functions.text import terms
from corpusflow.operators.joins import skew_join
from corpusflow.operators.ranking import SCORE_DECIMALS, top_per_key
from corpusflow.operators.sizing import broadcast_if_small
from corpusflow.sources.catalog import Warehouse
from corpusflow.sources.scratch import materialize, materialize_with_metrics

_NUM_SHARDS = 1 << 16
_TOP_POSTINGS_PER_TERM = 100
# Scores that differ by less may tie once they are rounded.
_ROUNDING_TOLERANCE = 2 * 10**-SCORE_DECIMALS


class Index(Protocol):
    """Searchable documents, which ``columns`` identify.

    The first column names a document's source, which scores as its best document.
    """

    documents: DataFrame
    columns: Sequence[str]

    def postings(self, asked: DataFrame) -> DataFrame:
        """The ``columns``, ``term`` and BM25 ``weight`` of each ``asked`` term in each document."""


@dataclass(frozen=True)
class KeywordIndex:
    """Documents that were split into ``terms`` once, with the totals that BM25 needs."""

    documents: DataFrame
    columns: Sequence[str]
    size: int
    mean_length: float

    @staticmethod
    def build(
        documents: DataFrame, text: str, columns: Sequence[str]
    ) -> "KeywordIndex":
        """Index a text column for this application. Every row is a document, even an empty one."""
        stored, totals = materialize_with_metrics(
            documents.withColumn("terms", terms(text)),
            size=count("*"),
            mean_length=avg(F.size("terms")),
        )
        return KeywordIndex(
            stored, columns, totals["size"], totals["mean_length"] or 1.0
        )

    def store(self, warehouse: Warehouse, name: str) -> "StoredKeywordIndex":
        """Keep the documents and all postings in tables, for any number of later searches."""
        sharded = self.postings().withColumn("shard", term_shard())
        warehouse.overwrite_table(name, self.documents.drop("terms"))
        warehouse.overwrite_table(
            f"{name}_postings", sharded.sortWithinPartitions("shard", "term")
        )
        return StoredKeywordIndex(warehouse, name)

    def postings(self, asked: DataFrame | None = None) -> DataFrame:
        """The BM25 ``weight`` of each ``term``, or of each ``asked`` one, in each document."""
        measured = self.documents.withColumn("length", F.size("terms"))
        uses = measured.select(*self.columns, "length", explode("terms").alias("term"))
        if asked is not None:
            uses = uses.join(broadcast_if_small(asked), "term", "left_semi")
        counts = materialize(uses.groupBy(*uses.columns).count())
        weighted = with_term_weights(counts, self.size, self.mean_length)
        return weighted.select(*self.columns, "term", "weight")

    def term_counts(self) -> DataFrame:
        """The ``count`` of each ``term`` in each document, with the document's ``length``.

        These are the runs of a document's sorted terms, so nothing is shuffled.
        """
        starts = """array_compact(transform(
            terms, (term, i) -> if(term <=> get(terms, i - 1), NULL, i)))"""
        runs = """inline(transform(starts, (start, i) -> named_struct(
            'term', terms[start], 'count', coalesce(get(starts, i + 1), length) - start)))"""
        return (
            self.documents.select(*self.columns, sort_array("terms").alias("terms"))
            .withColumns({"length": F.size("terms"), "starts": expr(starts)})
            .select(*self.columns, "length", expr(runs))
        )

    def weight_sql(self) -> str:
        """The BM25 weight of a row of ``term_counts`` that has its term's ``holders`` too."""
        totals = f"{self.size}L", f"{self.mean_length!r}D"
        return bm25.weight_sql("count", "length", "holders", *totals)


class StoredKeywordIndex:
    """An index that ``KeywordIndex.store`` has kept. A search reads only its own terms."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.documents = warehouse.read(name)
        self._postings = warehouse.read(f"{name}_postings")
        self.columns = self._postings.drop("term", "weight", "shard").columns

    def postings(self, asked: DataFrame) -> DataFrame:
        """The BM25 ``weight`` of each ``asked`` term in each document."""
        return filter_postings_by_terms(self._postings, asked).drop("shard")


def term_shard() -> Column:
    """The ``shard`` of a ``term``, by which stored postings are sorted so that scans can skip."""
    return pmod(F.hash("term"), lit(_NUM_SHARDS))


def filter_postings_by_terms(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """The stored postings of the ``asked`` terms, read from their shards alone."""
    shards = [shard for (shard,) in asked.select(term_shard()).distinct().collect()]
    return skew_join(
        stored.filter(col("shard").isin(shards)), asked, ["term"], "left_semi"
    )


def with_term_weights(
    counts: DataFrame, documents: int, mean_length: float
) -> DataFrame:
    """Add ``holders`` and ``weight`` to rows of ``term``, ``count`` and document ``length``."""
    holders = counts.groupBy("term").agg(count("*").alias("holders"))
    weight = bm25.weight_sql(
        "count", "length", "holders", f"{documents}L", f"{mean_length!r}D"
    )
    return skew_join(counts, holders, ["term"]).withColumn("weight", expr(weight))


def score_candidates(
    index: Index, searches: DataFrame, admits: Column | None = None
) -> DataFrame:
    """The ``score`` of all matching documents of each source that can be among a search's best.

    ``searches`` has a unique ``search_id``, ``query_terms`` without repeats, and ``depth``, how
    many sources it wants. ``admits`` is a condition on its other columns and those of a source.
    """
    source = index.columns[0]
    admits = lit(True) if admits is None else admits
    asked = searches.withColumn("term", explode("query_terms")).drop("query_terms")
    postings = materialize(index.postings(asked.select("term").distinct()))
    needs = materialize(_with_pruning_bounds(postings, asked, index.columns, admits))

    least = (
        needs.filter("needed <= ceiling")
        .groupBy("term")
        .agg(F.min("needed").alias("least"))
    )
    heavy = skew_join(postings, least, ["term"]).filter("weight >= least")
    contenders = (
        skew_join(heavy, needs.filter("needed <= ceiling"), ["term"])
        .filter(admits & (col("weight") >= col("needed")))
        .select("search_id", source)
        .distinct()
    )
    lookups = skew_join(contenders, needs["search_id", "depth", "term"], ["search_id"])
    return (
        lookups.join(postings, ["term", source])
        .groupBy("search_id", "depth", *index.columns)
        .agg(F.sum("weight").alias("score"))
    )


def _with_pruning_bounds(
    postings: DataFrame, asked: DataFrame, columns: Sequence[str], admits: Column
) -> DataFrame:
    """Add each term's ``ceiling``, and the weight ``needed`` by a hit that lacks stronger terms."""
    best = top_per_key(
        postings, ["term"], [desc("weight"), *columns], _TOP_POSTINGS_PER_TERM
    )
    search = Window.partitionBy("search_id")
    floors = (
        skew_join(asked, best, ["term"])
        .filter(admits)
        .repartition("search_id")
        .groupBy("search_id", "depth", *columns)
        .agg(F.sum("weight").alias("floor"))
        .groupBy("search_id", "depth", columns[0])
        .agg(F.max("floor").alias("floor"))
        .withColumn("place", row_number().over(search.orderBy(desc("floor"))))
        .filter("place = depth")
        .select("search_id", "floor")
    )
    ceilings = best.filter("rank = 1").select("term", col("weight").alias("ceiling"))
    weaker = search.orderBy("ceiling", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    needed = (
        zeroifnull("floor")
        - zeroifnull(F.sum("ceiling").over(weaker))
        - _ROUNDING_TOLERANCE
    )
    return (
        skew_join(asked, ceilings, ["term"])
        .join(floors, "search_id", "left")
        .select(*asked.columns, "ceiling", needed.alias("needed"))
    )
