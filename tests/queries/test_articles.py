"""Test dump, snapshot and change feed queries against brute-force reference implementations."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

from corpusflow.plans import articles, feeds
from tests.brute_force import articles as brute
from tests.brute_force import text
from tests.support import assert_same_rows, pick_columns, records


def distinct_snapshots(data):
    return data.sql("SELECT DISTINCT * FROM article_snapshots")


def expected_comparisons(data):
    for article in brute.current_articles(data.rows("article_changes")):
        cleaned_text = text.strip_markup(article["text"])
        length = article["text_length"]
        yield {
            **pick_columns(article, "page_id title"),
            "length_original": length,
            "length_cleaned": len(cleaned_text),
            "markup_removed": None if length is None else length - len(cleaned_text),
            "original_preview": article["text"] and article["text"][:500],
            "cleaned_preview": cleaned_text[:500],
        }


def test_pick_latest_revision(spark, data):
    expected = []
    for page in map(brute.parse, data.rows("dump_pages")):
        if page["outcome"] == "article":
            revisions = page["revisions"]
            latest_revision = max(
                revisions,
                key=lambda rev: (rev["timestamp"] or datetime.min, rev["revision_id"]),
            )
            columns = "page_id title revision_id timestamp text text_length"
            row = pick_columns(brute.flatten(page, latest_revision), columns)
            expected.append(
                dict(row, record_id=page["record_id"], revision_count=len(revisions))
            )
    assert_same_rows(articles.pick_latest_revision(spark, data.dir), expected)


def test_dump_page_census(spark, data):
    sizes_by_key = defaultdict(list)
    for page in map(brute.parse, data.rows("dump_pages")):
        sizes_by_key[page["dump_date"], page["ns"], page["outcome"]].append(
            len(page["page_xml"])
        )
    columns = ["dump_date", "ns", "outcome", "record_count", "xml_chars"]
    expected = [
        dict(zip(columns, [*key, len(sizes), sum(sizes)]))
        for key, sizes in sizes_by_key.items()
    ]
    assert_same_rows(articles.dump_page_census(spark, data.dir), expected)


def test_resolve_redirects(spark, data):
    parsed = map(
        brute.parse, sorted(data.rows("dump_pages"), key=lambda row: row["record_id"])
    )
    pages = {
        (page["dump_date"], page["title"]): page for page in parsed if page["ns"] == 0
    }
    expected = []
    for redirect in (page for page in pages.values() if page["outcome"] == "redirect"):
        page, seen = redirect, set()
        while page and page["outcome"] == "redirect" and page["title"] not in seen:
            seen.add(page["title"])
            page = pages.get((page["dump_date"], page["redirect_title"]))
        status = (
            "dangling" if not page else "loop" if page["title"] in seen else "resolved"
        )
        target = (
            [page["page_id"], page["title"], len(seen)]
            if status == "resolved"
            else [None] * 3
        )
        row = dict(
            zip(["target_page_id", "target_title", "hops"], target), status=status
        )
        expected.append({**pick_columns(redirect, "dump_date page_id title"), **row})
    assert_same_rows(articles.resolve_redirects(spark, data.dir), expected)


def test_stage_counts(spark, data):
    expected = brute.stage_counts(data.rows("dump_pages"))
    assert_same_rows(articles.stage_counts(spark, data.dir), expected)


def test_approx_corpus_stats_is_within_error_bounds(spark, data):
    rows_by_dump = defaultdict(list)
    for row in data.rows("article_snapshots"):
        rows_by_dump[row["dump_date"]].append(row)
    estimates = records(articles.approx_corpus_stats(spark, data.dir))
    assert sorted(row["dump_date"] for row in estimates) == sorted(rows_by_dump)
    for estimate in estimates:
        rows = rows_by_dump[estimate["dump_date"]]
        contributors = {row["contributor_name"] for row in rows} - {None}
        lengths = [row["text_length"] for row in rows if row["text_length"] is not None]
        assert estimate["row_count"] == len(rows)
        assert abs(estimate["unique_contributors"] - len(contributors)) <= 0.03 * len(
            contributors
        )
        for name, probability in {"median": 0.5, "p90": 0.9, "p99": 0.99}.items():
            quantile = estimate[f"{name}_text_length"]
            assert quantile in lengths
            assert fmean(length < quantile for length in lengths) <= probability + 0.01
            assert fmean(length <= quantile for length in lengths) >= probability - 0.01


def test_strip_markup(spark, data):
    columns = "page_id dump_date text_cleaned text_length_cleaned"
    expected = [
        pick_columns(brute.cleaned(row), columns) for row in distinct_snapshots(data)
    ]
    assert_same_rows(articles.strip_markup(spark, data.dir), expected)


def test_chunk_text(spark, data):
    expected = [
        dict(
            pick_columns(row, "page_id dump_date"),
            chunk_index=str(n),
            chunk_text=c,
            chunk_size=len(c),
        )
        for row in distinct_snapshots(data)
        for n, c in enumerate(text.chunks(row["text"]))
    ]
    assert_same_rows(articles.chunk_text(spark, data.dir), expected)


def test_clean_changes(spark, data):
    expected = [brute.cleaned(change) for change in data.rows("article_changes")]
    for change in expected:
        if change["_change_type"] in ("update_preimage", "delete"):
            change.update(text_cleaned=None, text_length_cleaned=None)
    assert_same_rows(feeds.clean_changes(spark, data.dir), expected)


def test_cleaning_stats(spark, data):
    current_articles = brute.current_articles(data.rows("article_changes"))
    comparisons = list(expected_comparisons(data))

    def get_non_null_values(rows, column):
        return [row[column] for row in rows if row[column] is not None]

    def mean(column):
        return (
            fmean(get_non_null_values(comparisons, column))
            if get_non_null_values(comparisons, column)
            else None
        )

    expected = {
        "total_articles": len(current_articles),
        "unique_contributors": len(
            set(get_non_null_values(current_articles, "contributor_name"))
        ),
        "avg_original_length": mean("length_original"),
        "avg_cleaned_length": mean("length_cleaned"),
        "avg_markup_removed": mean("markup_removed"),
        "earliest_edit": min(
            get_non_null_values(current_articles, "timestamp"), default=None
        ),
        "latest_edit": max(
            get_non_null_values(current_articles, "timestamp"), default=None
        ),
    }
    assert_same_rows(feeds.cleaning_stats(spark, data.dir), [expected])


def test_compare_cleaning(spark, data):
    assert_same_rows(
        feeds.compare_cleaning(spark, data.dir), expected_comparisons(data)
    )


def test_top_markup_removed(spark, data):
    def sort_key(row):
        return (
            row["markup_removed"] is None,
            -(row["markup_removed"] or 0),
            row["page_id"],
        )

    top_rows = sorted(expected_comparisons(data), key=sort_key)[:10]
    expected = [{**row, "rank": rank} for rank, row in enumerate(top_rows, start=1)]
    assert_same_rows(feeds.top_markup_removed(spark, data.dir), expected)


def test_chunk_changes(spark, data):
    changes_by_page, expected = defaultdict(list), []
    for change in data.rows("article_changes"):
        changes_by_page[change["page_id"]].append(change)
    for history in changes_by_page.values():
        for version in {change["_commit_version"] for change in history}:
            before, after = (
                {
                    row["chunk_id"]: row
                    for row in brute.chunk_rows(
                        brute.current_articles(history, as_of_version)
                    )
                }
                for as_of_version in (version - 1, version)
            )
            for chunk_id, chunk in (before | after).items():
                old, new = (
                    snapshot.get(chunk_id, {}).get("chunk_text")
                    for snapshot in (before, after)
                )
                if old != new:
                    action = (
                        "insert"
                        if old is None
                        else "delete" if new is None else "update"
                    )
                    row = pick_columns(chunk, "chunk_id parent_id chunk_index")
                    row.update(_commit_version=version, action=action, chunk_text=new)
                    expected.append(row)
    assert_same_rows(feeds.chunk_changes(spark, data.dir), expected)
