"""Plain-SQL statements (DuckDB) of what the result-page queries return.

The stop page is stated directly: the first page number from 1 on that has
no good file (status 200 with a non-empty results array), found by testing
the page numbers 1..15 against the landed files (16 when all are good).
"""

from __future__ import annotations

_GOOD = """SELECT DISTINCT snapshot_id, search, page FROM result_pages
WHERE status = 200 AND len(results) > 0"""

_TERMS = "SELECT DISTINCT snapshot_id, search FROM result_pages"

_STOPS = f"""SELECT t.snapshot_id, t.search,
  coalesce(min(r.n) FILTER (WHERE g.page IS NULL), 16) AS stop_page
FROM ({_TERMS}) t CROSS JOIN range(1, 16) AS r(n)
LEFT JOIN ({_GOOD}) g ON g.snapshot_id = t.snapshot_id AND g.search = t.search AND g.page = r.n
GROUP BY t.snapshot_id, t.search"""

_FILES = """SELECT * EXCLUDE (copy_no) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, search, page ORDER BY landed_at) AS copy_no
  FROM result_pages) WHERE copy_no = 1"""

_KEPT = f"""SELECT f.* FROM ({_FILES}) f JOIN ({_STOPS}) s
  ON f.snapshot_id = s.snapshot_id AND f.search = s.search
WHERE f.page >= 1 AND f.page < s.stop_page AND f.page <= 15"""

PAGE_CUTOFF_SQL = f"""SELECT snapshot_id, search, search_index, page, CAST(len(results) AS INTEGER) AS n_results
FROM ({_KEPT})"""

_FLAT = """p['title'] AS title, p['company']['display_name'] AS company,
  p['location']['display_name'] AS location, p['salary_min'] AS salary_min, p['salary_max'] AS salary_max,
  p['salary_is_predicted'] AS salary_is_predicted, p['created'] AS created,
  p['category']['label'] AS category, p['description'] AS description"""


def _posts(files: str) -> str:
    return f"""SELECT snapshot_id, search, search_index, page,
    CAST(generate_subscripts(results, 1) AS INTEGER) AS position, unnest(results) AS p
  FROM ({files})"""


FLATTEN_POSTINGS_SQL = f"""SELECT snapshot_id, search_index, page, position, {_FLAT}
FROM ({_posts(f"SELECT * FROM ({_FILES}) WHERE results IS NOT NULL")})"""

_RANKED = f"""SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY search_index, page, position) AS ingest_rank
FROM ({_posts(_KEPT)})"""

UNION_SEARCHES_SQL = f"""SELECT snapshot_id, ingest_rank, search, search_index, page, position FROM ({_RANKED})"""

INGEST_RESULT_PAGES_SQL = f"""SELECT snapshot_id, search, search_index, page, position, ingest_rank, {_FLAT}
FROM ({_RANKED})"""

SEARCH_YIELD_SQL = f"""WITH s AS ({_STOPS}),
k AS (SELECT snapshot_id, search, count(*) AS pages_kept, sum(len(results)) AS postings_kept
      FROM ({_KEPT}) GROUP BY snapshot_id, search),
st AS (SELECT snapshot_id, search, page, status FROM ({_FILES}))
SELECT s.snapshot_id, s.search, CAST(coalesce(k.pages_kept, 0) AS INTEGER) AS pages_kept,
  CAST(coalesce(k.postings_kept, 0) AS BIGINT) AS postings_kept, CAST(s.stop_page AS INTEGER) AS stop_page,
  CASE WHEN s.stop_page = 16 THEN 'limit'
       WHEN st.status IS NULL THEN 'absent'
       WHEN st.status <> 200 THEN 'status'
       ELSE 'empty' END AS stop_reason
FROM s LEFT JOIN k ON s.snapshot_id = k.snapshot_id AND s.search = k.search
LEFT JOIN st ON st.snapshot_id = s.snapshot_id AND st.search = s.search AND st.page = s.stop_page"""

DISCARDED_PAGES_SQL = f"""WITH numbered AS (
  SELECT snapshot_id, search, page, status, CAST(len(results) AS INTEGER) AS n_results,
    row_number() OVER (PARTITION BY snapshot_id, search, page ORDER BY landed_at) AS copy_no
  FROM result_pages),
s AS ({_STOPS})
SELECT snapshot_id, search, page, status, n_results, 'duplicate' AS reason FROM numbered WHERE copy_no > 1
UNION ALL
SELECT n.snapshot_id, n.search, n.page, n.status, n.n_results,
  CASE WHEN n.status <> 200 THEN 'status'
       WHEN coalesce(n.n_results, 0) = 0 THEN 'empty'
       WHEN n.page > s.stop_page THEN 'after_stop'
       ELSE 'over_limit' END AS reason
FROM numbered n JOIN s ON n.snapshot_id = s.snapshot_id AND n.search = s.search
WHERE n.copy_no = 1 AND NOT (n.page >= 1 AND n.page < s.stop_page AND n.page <= 15)"""

SEARCH_OVERLAP_SQL = f"""WITH p AS (
  SELECT snapshot_id, title, company, location, count(*) AS n, count(DISTINCT search) AS terms
  FROM ({INGEST_RESULT_PAGES_SQL}) GROUP BY snapshot_id, title, company, location)
SELECT snapshot_id, CAST(sum(n) AS BIGINT) AS delivered, count(*) AS distinct_postings,
  CAST(sum(n) AS BIGINT) - count(*) AS repeated,
  count(*) FILTER (WHERE terms > 1) AS multi_term_postings,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE CAST(100 AS DOUBLE) * count(*) FILTER (WHERE terms > 1) / count(*) END AS multi_term_pct
FROM p GROUP BY snapshot_id"""
