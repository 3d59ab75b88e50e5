"""Reference implementations of dump parsing, merges, change feeds and the chunk index."""

import hashlib
from datetime import datetime
from xml.etree import ElementTree

import numpy as np

from tests.brute_force import text
from tests.support import pick_columns, omit_columns

PRECEDENCE = ["delete", "insert", "update_postimage"]


def _parse_int(value):
    return int(value) if value else None


def _parse_revision(element):
    timestamp = element.findtext("timestamp")
    return {
        "revision_id": _parse_int(element.findtext("id")),
        "timestamp": (
            datetime.fromisoformat(timestamp.removesuffix("Z")) if timestamp else None
        ),
        "contributor_id": _parse_int(element.findtext("contributor/id")),
        "username": element.findtext("contributor/username") or None,
        "ip": element.findtext("contributor/ip") or None,
        "comment": element.findtext("comment") or None,
        "text": element.findtext("text") or None,
    }


def parse(record):
    """Return the dump record with its parsed page fields and ingestion outcome added."""
    try:
        page = ElementTree.fromstring(record["page_xml"])
    except ElementTree.ParseError:
        return {**record, "outcome": "malformed", "ns": None}
    redirect = page.find("redirect")
    ns = int(page.findtext("ns"))
    revisions = [_parse_revision(element) for element in page.findall("revision")]
    is_redirect = redirect is not None
    skip_reasons = {
        "redirect": is_redirect,
        "other_namespace": ns != 0,
        "no_revision": not revisions,
    }
    return {
        **record,
        "outcome": next(
            (reason for reason, applies in skip_reasons.items() if applies), "article"
        ),
        "page_id": int(page.findtext("id")),
        "title": page.findtext("title") or None,
        "ns": ns,
        "redirect_title": None if redirect is None else redirect.get("title") or None,
        "revisions": revisions,
    }


def revision_rows(records):
    for page in map(parse, records):
        if page["outcome"] != "malformed":
            page_fields = pick_columns(
                page, "dump_date page_id title ns redirect_title"
            )
            null_placeholder = [
                (None, _parse_revision(ElementTree.Element("revision")))
            ]
            for position, revision in (
                list(enumerate(page["revisions"])) or null_placeholder
            ):
                yield {**page_fields, "revision_position": position, **revision}


def flatten(page, revision):
    return {
        **pick_columns(page, "page_id title dump_date"),
        **pick_columns(revision, "revision_id contributor_id comment"),
        "timestamp": revision["timestamp"] and str(revision["timestamp"]),
        "contributor_name": revision["username"] or revision["ip"],
        "text": revision["text"] or "",
        "text_length": len(revision["text"] or ""),
    }


def ingest_records(records):
    pages = [page for page in map(parse, records) if page["outcome"] == "article"]
    return [flatten(page, page["revisions"][0]) for page in pages]


def latest_after_each_dump(records):
    """Return the latest-articles table after merging each dump, keyed by dump date."""
    articles = ingest_records(records)
    latest = {}
    tables_by_date = {}
    for dump_date in sorted({record["dump_date"] for record in records}):
        dump_articles = [
            article for article in articles if article["dump_date"] == dump_date
        ]
        dump_articles.sort(key=lambda article: article["revision_id"])
        snapshot = {article["page_id"]: article for article in dump_articles}
        for page_id, existing in latest.items():
            if (
                page_id in snapshot
                and snapshot[page_id]["revision_id"] == existing["revision_id"]
            ):
                snapshot[page_id] = existing
        latest = snapshot
        tables_by_date[dump_date] = list(latest.values())
    return tables_by_date


def stage_counts(records):
    for dump_date, latest in latest_after_each_dump(records).items():
        outcomes = [
            parse(record)["outcome"]
            for record in records
            if record["dump_date"] == dump_date
        ]
        counts = {
            "records": len(outcomes),
            "pages": len(outcomes) - outcomes.count("malformed"),
            "articles": outcomes.count("article"),
            "latest": len(latest),
            "non_empty": sum(
                text.strip_markup(article["text"]) != "" for article in latest
            ),
            "chunks": len(chunk_rows(latest)),
        }
        yield from (
            {"dump_date": dump_date, "stage": s, "row_count": n}
            for s, n in counts.items()
        )


def current_articles(changes, up_to=float("inf")):
    """Replay the change feed through commit version ``up_to`` and return the remaining articles."""
    committed = [change for change in changes if change["_commit_version"] <= up_to]
    effective = [change for change in committed if change["_change_type"] in PRECEDENCE]
    effective.sort(
        key=lambda c: (c["_commit_version"], PRECEDENCE.index(c["_change_type"]))
    )
    return [
        omit_columns(change, "_change_type", "_commit_version", "_commit_timestamp")
        for change in {change["page_id"]: change for change in effective}.values()
        if change["_change_type"] != "delete"
    ]


def cleaned(article):
    plain_text = text.strip_markup(article["text"])
    return {
        **omit_columns(article, "text", "text_length"),
        "text_cleaned": plain_text,
        "text_length_original": article["text_length"],
        "text_length_cleaned": len(plain_text),
    }


def chunk_rows(articles):
    return [
        {
            "chunk_id": hashlib.md5(
                f"{article['page_id']}_{index}".encode()
            ).hexdigest(),
            "parent_id": article["page_id"],
            "chunk_text": chunk,
            "chunk_index": str(index),
            **pick_columns(article, "title revision_id timestamp"),
        }
        for article in articles
        for index, chunk in enumerate(text.chunks(text.strip_markup(article["text"])))
    ]


def index_rows(articles):
    return [
        {**row, "embedding": text.embed(row["chunk_text"])}
        for row in chunk_rows(articles)
    ]


def make_cosine_scorer(vectors):
    """Return a function that computes a query's cosine similarity to each vector, by key."""
    matrix = np.array(list(vectors.values()), float)

    def score_query(query):
        if not vectors:
            return {}
        norms = np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        return dict(
            zip(vectors, (matrix @ query / np.where(norms == 0, 1, norms)).tolist())
        )

    return score_query
