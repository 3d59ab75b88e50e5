"""DuckDB reference SQL that computes the expected results of the ``feeds`` queries."""

_EFFECTIVE_CHANGES_CTE = """
effective AS (
  SELECT * FROM article_changes WHERE _change_type <> 'update_preimage'
  QUALIFY row_number() OVER (
    PARTITION BY page_id, _commit_version
    ORDER BY list_position(['update_postimage', 'insert', 'delete'], _change_type)) = 1
)"""

# The `held` CTE maps each (commit version, page) in the table to its row's source snapshot.
_SNAPSHOT_MERGE_CTES = """
RECURSIVE snapshots AS (
  SELECT *, dense_rank() OVER (ORDER BY dump_date) AS version
  FROM (SELECT DISTINCT * FROM article_snapshots)
),
held AS (
  SELECT version, page_id, revision_id, version AS taken FROM snapshots WHERE version = 1
  UNION ALL
  SELECT s.version, s.page_id,
         if(h.page_id IS NULL OR h.revision_id <> s.revision_id, s.revision_id, h.revision_id),
         if(h.page_id IS NULL OR h.revision_id <> s.revision_id, s.version, h.taken)
  FROM snapshots s LEFT JOIN held h USING (page_id)
  WHERE s.version = (SELECT max(version) + 1 FROM held)
)"""

LATEST_ARTICLES = f"""
WITH {_SNAPSHOT_MERGE_CTES}
SELECT s.* EXCLUDE (dump_date, version)
FROM held h JOIN snapshots s ON s.page_id = h.page_id AND s.version = h.taken
WHERE h.version = (SELECT max(version) FROM snapshots)
"""

LATEST_CORPUS_STATS = f"""
SELECT count(*) AS total_articles, count(DISTINCT contributor_name) AS unique_contributors,
       avg(text_length) AS avg_text_length, max(text_length) AS max_text_length,
       min(timestamp) AS earliest_edit, max(timestamp) AS latest_edit
FROM ({LATEST_ARTICLES})
"""

SNAPSHOT_CHANGES = f"""
WITH {_SNAPSHOT_MERGE_CTES},
steps AS (
  SELECT page_id, version, earlier.taken AS old_row, later.taken AS new_row
  FROM (SELECT page_id, version + 1 AS version, taken FROM held) earlier
  FULL JOIN held later USING (page_id, version)
  WHERE earlier.taken IS DISTINCT FROM later.taken
),
images AS (
  SELECT page_id, version, old_row AS taken,
         if(new_row IS NULL, 'delete', 'update_preimage') AS _change_type FROM steps
  UNION ALL
  SELECT page_id, version, new_row, if(old_row IS NULL, 'insert', 'update_postimage') FROM steps
)
SELECT s.* EXCLUDE (dump_date, version), _change_type, i.version AS _commit_version,
       CAST(c.dump_date AS TIMESTAMP) AS _commit_timestamp
FROM images i
JOIN snapshots s ON s.page_id = i.page_id AND s.version = i.taken
JOIN (SELECT DISTINCT version, dump_date FROM snapshots) c ON c.version = i.version
"""

DISTINCT_CHANGES = "SELECT DISTINCT * FROM article_changes WHERE _commit_version >= 0"

NET_CHANGES = f"""
WITH {_EFFECTIVE_CHANGES_CTE},
counts AS (
  SELECT page_id, count(DISTINCT (_commit_version, _change_type)) AS change_count
  FROM article_changes WHERE _change_type <> 'update_preimage' GROUP BY page_id
)
SELECT * FROM effective JOIN counts USING (page_id)
QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY page_id)
"""

APPLIED_CHANGES = f"""
WITH {_EFFECTIVE_CHANGES_CTE},
stored AS (
  SELECT page_id FROM effective WHERE _commit_version <= 12
  GROUP BY page_id HAVING arg_max(_change_type, _commit_version) <> 'delete'
)
SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp),
       CASE WHEN _commit_version <= 12 THEN 'kept'
            WHEN page_id IN (SELECT page_id FROM stored) THEN 'updated'
            ELSE 'inserted' END AS action
FROM effective
QUALIFY _commit_version = max(_commit_version) OVER (PARTITION BY page_id)
    AND _change_type <> 'delete'
"""

CHANGE_SUMMARY = """
SELECT _change_type, count(*) AS change_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, _change_type) AS INT) AS rank
FROM (SELECT DISTINCT * FROM article_changes)
GROUP BY _change_type
"""

CHANGE_SAMPLES = """
SELECT _change_type,
       CAST(row_number() OVER (PARTITION BY _change_type ORDER BY _commit_version, page_id) AS INT)
         AS rank,
       _commit_version, _commit_timestamp, page_id, title,
       count(*) OVER (PARTITION BY _change_type) AS type_count
FROM (SELECT DISTINCT * FROM article_changes)
QUALIFY rank <= 5
"""

FEED_PROBLEMS = f"""
WITH {_EFFECTIVE_CHANGES_CTE},
compared AS (
  SELECT c.page_id, c._commit_version, c._change_type AS kind,
         coalesce(e._change_type <> 'delete', false) AS existed,
         c.revision_id IS DISTINCT FROM e.revision_id AS differs
  FROM (SELECT DISTINCT * FROM article_changes) c
  ASOF LEFT JOIN effective e ON c.page_id = e.page_id AND c._commit_version > e._commit_version
)
SELECT page_id, _commit_version, 'missing_page' AS problem
FROM compared WHERE kind <> 'insert' AND NOT existed
UNION
SELECT page_id, _commit_version, 'duplicate_insert' FROM compared WHERE existed
GROUP BY page_id, _commit_version HAVING bool_or(kind = 'insert') AND NOT bool_or(kind = 'delete')
UNION
SELECT page_id, _commit_version, 'stale_image'
FROM compared WHERE existed AND differs AND kind IN ('update_preimage', 'delete')
UNION
SELECT page_id, _commit_version, 'unpaired_update' FROM compared WHERE kind LIKE 'update%'
GROUP BY page_id, _commit_version HAVING count(*) = 1
"""

ARTICLE_HISTORY = f"""
WITH {_EFFECTIVE_CHANGES_CTE}
SELECT page_id, _commit_version AS valid_from_version,
       lead(_commit_version) OVER history AS valid_to_version,
       lead(if(_change_type = 'delete', 'delete', 'update')) OVER history AS ended_by,
       title, revision_id, timestamp, text_length
FROM effective
WINDOW history AS (PARTITION BY page_id ORDER BY _commit_version)
QUALIFY _change_type <> 'delete'
"""
