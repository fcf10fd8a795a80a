"""Plain-SQL statements (DuckDB) of what the store analytics return.

Ties break by name ascending in binary (code-point) order with NULL last,
the same rule the DataFrame rankings use.
"""

from __future__ import annotations

from jobscope.operators.clean_sql import CLEAN_POSTINGS_SQL


def _pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE CAST(100 AS DOUBLE) * {num} / {den} END"


def _top(counts: str, count_col: str, name_col: str, cols: str, k: int = 10) -> str:
    return f"""SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {count_col} DESC, {name_col} ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({counts}))
WHERE rank <= {k}"""


def _top_per_group(counts: str, group: str, cols: str, k: int = 10) -> str:
    return f"""SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {group}
      ORDER BY job_count DESC, skill_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({counts}))
WHERE rank <= {k}"""


_CITY = "location IS NOT NULL AND location <> 'Deutschland'"

KPI_TOTALS_SQL = """SELECT (SELECT count(*) FROM jobs) AS total_jobs,
  (SELECT count(*) FROM companies) AS total_companies"""

TOP_SKILLS_SQL = _top(
    "SELECT skill_name, count(*) AS mentions FROM job_skills GROUP BY skill_name",
    "mentions",
    "skill_name",
    "rank, skill_name, mentions",
)

TOP_CITIES_SQL = _top(
    f"SELECT location, count(*) AS job_count FROM jobs WHERE {_CITY} GROUP BY location",
    "job_count",
    "location",
    "rank, location, job_count",
)

TOP_COMPANIES_SQL = _top(
    "SELECT c.company_name, count(*) AS job_count FROM jobs j "
    "JOIN companies c ON j.company_id = c.company_id GROUP BY c.company_name",
    "job_count",
    "company_name",
    "rank, company_name, job_count",
)

JOBS_BY_CATEGORY_SQL = """SELECT category, count(*) AS job_count FROM jobs GROUP BY category
ORDER BY job_count DESC, category ASC NULLS LAST"""

LIST_CITIES_SQL = f"SELECT DISTINCT location FROM jobs WHERE {_CITY} ORDER BY location"

FILTER_CITIES_SQL = f"SELECT job_id, location FROM jobs WHERE {_CITY}"

JOBS_BY_CITY_SQL = """SELECT j.title, c.company_name, j.category
FROM jobs j JOIN companies c ON j.company_id = c.company_id
WHERE j.location = 'Berlin'"""

CITY_JOB_COUNT_SQL = f"SELECT 'Berlin' AS city, count(*) AS job_count FROM ({JOBS_BY_CITY_SQL})"

MARKET_SKILLS_SQL = "SELECT DISTINCT skill_name FROM job_skills ORDER BY skill_name"

DATE_SPAN_SQL = """SELECT min(created_date) AS min_date, max(created_date) AS max_date,
  count(DISTINCT created_date) AS distinct_dates FROM jobs"""

DAILY_COUNTS_SQL = """SELECT created_date, count(*) AS job_count FROM jobs GROUP BY created_date
ORDER BY created_date ASC NULLS LAST"""

CATEGORY_COVERAGE_SQL = f"""SELECT unknown_jobs, null_jobs, total_jobs, {_pct("unknown_jobs", "total_jobs")} AS unknown_pct
FROM (SELECT count(*) FILTER (WHERE category = 'Unknown') AS unknown_jobs,
        count(*) FILTER (WHERE category IS NULL) AS null_jobs, count(*) AS total_jobs FROM jobs)"""

SKILL_DETECTION_RATE_SQL = f"""SELECT jobs_with_skill, total_jobs, {_pct("jobs_with_skill", "total_jobs")} AS detection_pct
FROM (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = j.job_id)) AS jobs_with_skill,
        count(*) AS total_jobs FROM jobs j)"""

_ELIGIBLE = """EXISTS (SELECT 1 FROM jobs j JOIN job_skills s ON s.job_id = j.job_id
  WHERE j.company_id = c.company_id)"""

GAP_COVERAGE_SQL = f"""SELECT eligible_companies, total_companies,
  {_pct("eligible_companies", "total_companies")} AS coverage_pct
FROM (SELECT count(*) FILTER (WHERE {_ELIGIBLE}) AS eligible_companies, count(*) AS total_companies
      FROM companies c)"""

DASHBOARD_FIGURES_SQL = f"""WITH j AS (
  SELECT count(*) AS total_jobs,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = jobs.job_id)) AS skill_jobs,
    count(*) FILTER (WHERE category = 'Unknown') AS unknown_category_jobs,
    count(*) FILTER (WHERE category IS NULL) AS null_category_jobs,
    count(*) FILTER (WHERE has_salary_data) AS salary_jobs,
    min(created_date) AS min_date, max(created_date) AS max_date,
    count(DISTINCT created_date) AS distinct_dates
  FROM jobs),
c AS (SELECT count(*) AS total_companies, count(*) FILTER (WHERE {_ELIGIBLE}) AS gap_companies
      FROM companies c)
SELECT total_jobs, total_companies, skill_jobs, {_pct("skill_jobs", "total_jobs")} AS skill_pct,
  unknown_category_jobs, null_category_jobs,
  {_pct("unknown_category_jobs", "total_jobs")} AS unknown_category_pct,
  salary_jobs, {_pct("salary_jobs", "total_jobs")} AS salary_pct,
  gap_companies, {_pct("gap_companies", "total_companies")} AS gap_pct,
  min_date, max_date, distinct_dates
FROM j, c"""

TOP_SKILLS_BY_CATEGORY_SQL = _top_per_group(
    "SELECT j.category, s.skill_name, count(*) AS job_count FROM jobs j "
    "JOIN job_skills s ON s.job_id = j.job_id GROUP BY j.category, s.skill_name",
    "category",
    "category, rank, skill_name, job_count",
)

TOP_SKILLS_BY_CITY_SQL = _top_per_group(
    "SELECT j.location, s.skill_name, count(*) AS job_count FROM jobs j "
    f"JOIN job_skills s ON s.job_id = j.job_id WHERE j.{_CITY.replace(' AND location', ' AND j.location')} "
    "GROUP BY j.location, s.skill_name",
    "location",
    "location, rank, skill_name, job_count",
)

POSTING_TOP_SKILLS_SQL = _top(
    f"""SELECT skill_name, count(*) AS mentions FROM (
  SELECT DISTINCT title, company, unnest(extracted_skills) AS skill_name
  FROM ({CLEAN_POSTINGS_SQL}) WHERE title IS NOT NULL) GROUP BY skill_name""",
    "mentions",
    "skill_name",
    "rank, skill_name, mentions",
)

SCAN_TABLES_SQL = """SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS row_count,
  'company_id,company_name' AS column_names
UNION ALL SELECT 'jobs', (SELECT count(*) FROM jobs),
  'job_id,title,company_id,location,salary_min,salary_max,has_salary_data,salary_is_predicted,created_date,category'
UNION ALL SELECT 'job_skills', (SELECT count(*) FROM job_skills), 'job_id,skill_name'"""

SALARY_BANDS_BY_CITY_SQL = f"""WITH j AS (
  SELECT location, has_salary_data AND salary_min IS NOT NULL AND NOT isnan(salary_min) AS salaried,
    CASE WHEN isnan(salary_min) THEN NULL ELSE salary_min END AS low,
    CASE WHEN isnan(salary_max) THEN NULL ELSE salary_max END AS high
  FROM jobs WHERE {_CITY})
SELECT location, count(*) AS total_jobs, count(*) FILTER (WHERE salaried) AS salary_jobs,
  {_pct("count(*) FILTER (WHERE salaried)", "count(*)")} AS salary_pct,
  min(low) FILTER (WHERE salaried) AS min_salary, max(high) FILTER (WHERE salaried) AS max_salary,
  avg(low) FILTER (WHERE salaried) AS avg_salary_min, avg(high) FILTER (WHERE salaried) AS avg_salary_max
FROM j GROUP BY location"""
