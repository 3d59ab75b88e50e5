"""DuckDB reference SQL that computes the expected ``articles`` results from the input tables."""

CORPUS_STATS = """
SELECT dump_date, count(*) AS total_articles,
       count(DISTINCT contributor_name) AS unique_contributors,
       avg(text_length) AS avg_text_length, max(text_length) AS max_text_length,
       min(timestamp) AS earliest_edit, max(timestamp) AS latest_edit
FROM (SELECT DISTINCT * FROM article_snapshots)
GROUP BY dump_date
"""

LOADED_ARTICLES = "SELECT * FROM article_snapshots"

ARTICLE_PREVIEW = """
SELECT * EXCLUDE (dump_date), count(*) OVER () AS total_rows
FROM (SELECT DISTINCT * FROM article_snapshots)
WHERE dump_date = (SELECT max(dump_date) FROM article_snapshots)
ORDER BY page_id LIMIT 10
"""

NORMALIZED_TEXTS = r"""
SELECT DISTINCT page_id, dump_date,
       trim(regexp_replace(text, '[\p{Z}\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g')) AS text_normalized
FROM article_snapshots
"""
