"""From raw ``<page>`` records of a dump to pages, revisions and articles."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_xml,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from corpusflow.operators.graphs import resolve_chains
from corpusflow.operators.joins import skew_join
from corpusflow.operators.ranking import latest_per_key
from corpusflow.sources.scratch import materialize

# The parts of a page in the MediaWiki export format that are read. Numbers are read as text
# and cast afterwards, so that only broken XML makes a record malformed.
_PAGE_XML_SCHEMA = """
    title string, ns string, id string, redirect struct<_title: string>,
    revision array<struct<
        id: string, timestamp: string,
        contributor: struct<id: string, username: string, ip: string>,
        comment: string, text: string>>,
    _malformed string"""
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_malformed",
}

_TYPED_PAGE_SQL = """named_struct(
    'page_id', try_cast(_xml.id AS BIGINT),
    'title', nullif(_xml.title, ''),
    'ns', try_cast(_xml.ns AS INT),
    'is_redirect', _xml.redirect IS NOT NULL,
    'redirect_title', nullif(_xml.redirect._title, ''),
    'revisions', coalesce(transform(_xml.revision, revision -> named_struct(
        'revision_id', try_cast(revision.id AS BIGINT),
        'timestamp', try_cast(revision.timestamp AS TIMESTAMP_NTZ),
        'contributor_id', try_cast(revision.contributor.id AS BIGINT),
        'username', if(revision.contributor.username = '', NULL, revision.contributor.username),
        'ip', if(revision.contributor.ip = '', NULL, revision.contributor.ip),
        'comment', if(revision.comment = '', NULL, revision.comment),
        'text', if(revision.text = '', NULL, revision.text))), array()))"""


def parse_pages(records: DataFrame) -> DataFrame:
    """Parse ``page_xml`` into one nested row per record, keeping the record's columns.

    Adds ``well_formed``, ``page_id``, ``title``, ``ns``, ``is_redirect``, ``redirect_title`` and
    ``revisions``, in document order. Absent, empty and hidden values are null, and so is
    everything about a record that is not well-formed.
    """
    # As a generator's output the parsed page cannot be inlined into filters and parsed again.
    parsed = explode(array(from_xml("page_xml", _PAGE_XML_SCHEMA, _XML_OPTIONS)))
    # The parser stops where the page closes, so the record must be checked to end there.
    closes_at_once = substring_index("page_xml", ">", 1).endswith("/")
    closes_at_end = substring_index("page_xml", "</page", -1).rlike(r"\A\s*>\s*\z")
    well_formed = isnull("_xml._malformed") & closes_at_end & ~closes_at_once
    return (
        records.withColumn("_xml", parsed)
        .withColumn("well_formed", well_formed)
        .withColumn("_page", when(col("well_formed"), expr(_TYPED_PAGE_SQL)))
        .select(*records.columns, "well_formed", "_page.*")
    )


def explode_revisions(pages: DataFrame) -> DataFrame:
    """One row per revision of each well-formed page; a page without any keeps one row."""
    page = ["dump_date", "page_id", "title", "ns", "redirect_title"]
    return (
        pages.filter("well_formed")
        .select(
            *page, posexplode_outer("revisions").alias("revision_position", "revision")
        )
        .select(*page, "revision_position", "revision.*")
    )


def classify_record() -> Column:
    """What becomes of a parsed record: ``article``, or the first reason to drop it."""
    return (
        when(~col("well_formed"), "malformed")
        .when(col("is_redirect"), "redirect")
        .when(~col("ns").eqNullSafe(0), "other_namespace")
        .when(size("revisions") == 0, "no_revision")
        .otherwise("article")
    )


def filter_articles(pages: DataFrame) -> DataFrame:
    """The well-formed pages in the article namespace that have a revision and do not redirect."""
    return pages.filter(classify_record() == "article")


def select_revision(
    pages: DataFrame, pick: Literal["first", "latest"] = "first"
) -> DataFrame:
    """Add each page's chosen ``revision`` and drop the pages that have none.

    ``first`` goes by document order. ``latest`` goes by time, a missing one being oldest, then by
    the highest revision id, then by document order.
    """
    if pick == "first":
        position = lit(0)
    elif pick == "latest":
        ages = transform(
            "revisions",
            lambda revision, index: struct(
                revision["timestamp"],
                revision["revision_id"],
                (-index).alias("earliness"),
            ),
        )
        position = -array_max(ages)["earliness"]
    else:
        raise ValueError(f"pick must be 'first' or 'latest', not {pick!r}")
    return pages.filter(size("revisions") > 0).withColumn(
        "revision", get("revisions", position)
    )


def flatten_articles(pages: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project pages that have a chosen ``revision`` to the article columns."""
    text = coalesce("revision.text", lit(""))
    return pages.select(
        "page_id",
        "title",
        "revision.revision_id",
        col("revision.timestamp").cast("string").substr(1, 19).alias("timestamp"),
        "revision.contributor_id",
        coalesce("revision.username", "revision.ip").alias("contributor_name"),
        text.alias("text"),
        length(text).alias("text_length"),
        "revision.comment",
        *extra_columns,
    )


def to_articles(pages: DataFrame) -> DataFrame:
    """The articles among parsed records, each from its first revision, with ``dump_date``."""
    return flatten_articles(select_revision(filter_articles(pages)), "dump_date")


def select_articles_and_malformed(pages: DataFrame) -> DataFrame:
    """The rows of ``to_articles`` and the malformed records with their raw XML, by ``outcome``."""
    kept = pages.withColumn("outcome", classify_record()).filter(
        "outcome IN ('article', 'malformed')"
    )
    raw = when(~col("well_formed"), col("page_xml")).alias("page_xml")
    first = kept.withColumn("revision", get("revisions", 0))
    return flatten_articles(first, "dump_date", "file_path", raw, "outcome")


def deduplicate_pages(articles: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Of a page that is listed twice, the highest revision. Articles need a page id to count."""
    identified = articles.filter(isnotnull("page_id"))
    return latest_per_key(identified, ["page_id", *within], ["revision_id"])


def summarize_page_outcomes(pages: DataFrame) -> DataFrame:
    """Records and their characters per dump, namespace and outcome."""
    return pages.groupBy("dump_date", "ns", classify_record().alias("outcome")).agg(
        count("*").alias("record_count"), F.sum(length("page_xml")).alias("xml_chars")
    )


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Follow each redirect in the article namespace to its final page, within its own dump.

    ``status`` is ``resolved``, ``dangling`` if the chain reaches a missing title, or ``loop`` if
    it never ends. Of several records with one title, the highest ``record_id`` counts.
    """

    def address(title: str) -> Column:
        return struct("dump_date", col(title).alias("title"))

    listed = pages.filter("ns = 0").select(
        "dump_date", "title", "record_id", "page_id", "is_redirect", "redirect_title"
    )
    titled = materialize(latest_per_key(listed, ["dump_date", "title"], ["record_id"]))
    redirects = titled.filter("is_redirect").select(
        address("title").alias("node"),
        address("redirect_title").alias("target"),
        "page_id",
    )
    destinations = titled.filter("NOT is_redirect AND title IS NOT NULL").select(
        address("title").alias("target"),
        col("page_id").alias("target_page_id"),
        col("title").alias("target_title"),
    )
    chains = resolve_chains(redirects).join(redirects.drop("target"), "node")
    resolved = col("target_title").isNotNull()
    status = (
        when(resolved, "resolved").when(isnull("target"), "loop").otherwise("dangling")
    )
    return skew_join(chains, destinations, ["target"], "left").select(
        "node.dump_date",
        "page_id",
        "node.title",
        status.alias("status"),
        "target_page_id",
        "target_title",
        when(resolved, col("hops").cast("int")).alias("hops"),
    )
