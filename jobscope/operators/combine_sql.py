"""Plain-SQL statements (DuckDB) of what the queries on combined sources and similar employers return."""

from __future__ import annotations

from jobscope.operators.clean_sql import hits_sql, normalised_sql, terms_sql
from jobscope.operators.load_sql import PAGE_RAW_SQL, WRITTEN_DATE_SQL


def _source(name: str, raw: str) -> str:
    rows = normalised_sql(raw)
    return f"""SELECT '{name}' AS source, coalesce(n.company, 'Unknown') AS company_name, n.title, {WRITTEN_DATE_SQL} AS posted,
  n.location, n.category, n.salary_min, n.salary_max, coalesce(h.skills, []::VARCHAR[]) AS skills
FROM ({rows}) n LEFT JOIN ({hits_sql(rows, terms_sql())}) h ON h.snapshot_id = n.snapshot_id AND h.ingest_seq = n.ingest_seq
WHERE n.title IS NOT NULL"""


def _first(value: str, present: str, order: str) -> str:
    return f"""SELECT company_name, title, {value} FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name, title ORDER BY {order}) AS place FROM p WHERE {present}) WHERE place = 1"""


COMBINE_SOURCES_SQL = f"""WITH p AS MATERIALIZED ({_source("raw", "raw_postings")}
UNION ALL {_source("pages", PAGE_RAW_SQL)}),
l AS ({_first("location", "location IS NOT NULL", "location = 'Deutschland', posted DESC NULLS LAST, location")}),
c AS ({_first("category", "category IS NOT NULL", "category = 'Unknown', posted DESC NULLS LAST, category")}),
s AS ({_first("salary_min, salary_max", "salary_min IS NOT NULL", "posted DESC NULLS LAST, salary_min, salary_max NULLS LAST")}),
j AS (SELECT company_name, title, list_sort(list_distinct(flatten(list(skills)))) AS skills, count(*) AS postings,
        CAST(count(DISTINCT source) AS INTEGER) AS sources FROM p GROUP BY company_name, title)
SELECT company_name, title, l.location, c.category, s.salary_min, s.salary_max, j.skills, j.postings, j.sources
FROM j LEFT JOIN l USING (company_name, title) LEFT JOIN c USING (company_name, title) LEFT JOIN s USING (company_name, title)"""

UPSKILLING_PRIORITIES_SQL = """WITH p AS (SELECT DISTINCT c.company_id, c.company_name, s.skill_name
  FROM companies c JOIN jobs j ON j.company_id = c.company_id JOIN job_skills s ON s.job_id = j.job_id),
n AS (SELECT company_id, company_name, count(*) AS skills FROM p GROUP BY company_id, company_name),
l AS (SELECT a.company_id, b.company_id AS peer, count(*) / any_value(n.skills) AS likeness
      FROM p a JOIN p b ON b.skill_name = a.skill_name AND b.company_id <> a.company_id JOIN n ON n.company_id = b.company_id
      GROUP BY a.company_id, b.company_id),
t AS (SELECT company_id, sum(likeness) AS likeness FROM l GROUP BY company_id),
w AS (SELECT l.company_id, p.skill_name, sum(l.likeness) AS likeness FROM l JOIN p ON p.company_id = l.peer GROUP BY l.company_id, p.skill_name)
SELECT n.company_id, n.company_name, m.skill_name, CAST(100 AS DOUBLE) * coalesce(w.likeness, 0) / t.likeness AS peer_pct,
  (SELECT count(*) FROM p WHERE p.skill_name = m.skill_name) AS employers
FROM n CROSS JOIN (SELECT DISTINCT skill_name FROM job_skills) m
LEFT JOIN t ON t.company_id = n.company_id LEFT JOIN w ON w.company_id = n.company_id AND w.skill_name = m.skill_name
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.company_id = n.company_id AND p.skill_name = m.skill_name)"""
