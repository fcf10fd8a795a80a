"""Plain-SQL statements (DuckDB) of what the data-quality reports return."""

from __future__ import annotations

from jobscope.operators.clean_sql import CLEAN_POSTINGS_SQL, DEDUP_POSTINGS_SQL, normalised_sql
from jobscope.schemas import RAW_COLUMNS

_NORMAL = normalised_sql("raw_postings")


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * {num} / {den} END"


_PROFILE_PARTS = "\nUNION ALL\n".join(
    f"SELECT snapshot_id, '{c}' AS column_name, "
    f"'{'double' if c.startswith('salary_m') else 'string'}' AS data_type, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls, count(*) AS total_rows "
    f"FROM n GROUP BY snapshot_id"
    for c in RAW_COLUMNS
)

PROFILE_COLUMNS_SQL = f"WITH n AS ({_NORMAL})\n{_PROFILE_PARTS}"

DUPLICATE_STATS_SQL = f"""WITH b AS (SELECT snapshot_id, count(*) AS rows_before FROM raw_postings GROUP BY snapshot_id),
a AS (SELECT snapshot_id, count(*) AS rows_after FROM ({DEDUP_POSTINGS_SQL}) GROUP BY snapshot_id)
SELECT b.snapshot_id, b.rows_before, a.rows_after, b.rows_before - a.rows_after AS removed,
  {_pct("(b.rows_before - a.rows_after)", "b.rows_before")} AS removed_pct
FROM b JOIN a USING (snapshot_id)"""

MISSING_COMPANY_COUNT_SQL = f"""SELECT snapshot_id, count(*) FILTER (WHERE company IS NULL) AS missing_company,
  count(*) AS clean_rows
FROM ({DEDUP_POSTINGS_SQL}) GROUP BY snapshot_id"""

SALARY_COVERAGE_SQL = f"""SELECT snapshot_id, with_salary, clean_rows, {_pct("with_salary", "clean_rows")} AS salary_pct
FROM (SELECT snapshot_id, count(*) FILTER (WHERE salary_min IS NOT NULL) AS with_salary,
        count(*) AS clean_rows
      FROM ({DEDUP_POSTINGS_SQL}) GROUP BY snapshot_id)"""

SNAPSHOT_QUALITY_SQL = f"""WITH r AS (SELECT snapshot_id, count(*) AS raw_rows FROM raw_postings GROUP BY snapshot_id),
d AS (SELECT snapshot_id, count(*) AS clean_rows,
        count(*) FILTER (WHERE company IS NULL) AS missing_company,
        count(*) FILTER (WHERE title IS NULL) AS untitled
      FROM ({DEDUP_POSTINGS_SQL}) GROUP BY snapshot_id),
c AS (SELECT snapshot_id, count(*) FILTER (WHERE has_salary_data) AS with_salary,
        count(*) FILTER (WHERE len(extracted_skills) > 0) AS with_skill
      FROM ({CLEAN_POSTINGS_SQL}) GROUP BY snapshot_id)
SELECT r.snapshot_id, r.raw_rows, d.clean_rows, d.missing_company, c.with_salary, c.with_skill,
  d.untitled, {_pct("c.with_salary", "d.clean_rows")} AS salary_pct,
  {_pct("c.with_skill", "d.clean_rows")} AS skill_pct
FROM r JOIN d USING (snapshot_id) JOIN c USING (snapshot_id)"""

STORED_VALUE_AUDIT_SQL = """WITH t AS (
  SELECT count(*) AS total_jobs,
    count(*) FILTER (WHERE location = 'NaN') AS location_nan_text,
    count(*) FILTER (WHERE category = 'NaN') AS category_nan_text,
    count(*) FILTER (WHERE isnan(salary_min)) AS salary_min_nan,
    count(*) FILTER (WHERE isnan(salary_max)) AS salary_max_nan,
    count(*) FILTER (WHERE salary_is_predicted AND NOT has_salary_data) AS predicted_without_flag
  FROM jobs)
SELECT 'location_nan_text' AS check_name, location_nan_text AS rows, total_jobs FROM t
UNION ALL SELECT 'category_nan_text', category_nan_text, total_jobs FROM t
UNION ALL SELECT 'salary_min_nan', salary_min_nan, total_jobs FROM t
UNION ALL SELECT 'salary_max_nan', salary_max_nan, total_jobs FROM t
UNION ALL SELECT 'predicted_without_flag', predicted_without_flag, total_jobs FROM t"""


def _key(name: str, table: str, cols: str) -> str:
    nulls = " OR ".join(f"{c.strip()} IS NULL" for c in cols.split(","))
    return (
        f"SELECT '{name}' AS constraint_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1 OR any_null), 0) AS BIGINT) AS violations "
        f"FROM (SELECT count(*) AS n, bool_or({nulls}) AS any_null FROM {table} GROUP BY {cols})"
    )


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        _key("companies_pk", "companies", "company_id"),
        _key("jobs_pk", "jobs", "job_id"),
        _key("job_skills_pk", "job_skills", "job_id, skill_name"),
        _key("companies_name_unique", "companies", "company_name"),
        "SELECT 'companies_name_not_null', count(*) FROM companies WHERE company_name IS NULL",
        "SELECT 'jobs_title_not_null', count(*) FROM jobs WHERE title IS NULL",
        "SELECT 'job_skills_skill_not_null', count(*) FROM job_skills WHERE skill_name IS NULL",
        "SELECT 'jobs_company_fk', count(*) FROM jobs j WHERE j.company_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = j.company_id)",
        "SELECT 'job_skills_job_fk', count(*) FROM job_skills s WHERE s.job_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = s.job_id)",
    ]
)
