"""Plain-SQL statements (DuckDB) of what the load queries return.

The clean rows come from ``clean_sql``; loading every snapshot in
``snapshot_id`` order is stated set-wise: a new company, job or skill pair
belongs to the first snapshot that mentions it.
"""

from __future__ import annotations

from jobscope.operators.clean_sql import CLEAN_POSTINGS_SQL, clean_sql, normalised_sql
from jobscope.operators.paging_sql import INGEST_RESULT_PAGES_SQL

_FLAG = """CASE WHEN try_cast(salary_is_predicted AS DOUBLE) IS NULL
    OR isnan(try_cast(salary_is_predicted AS DOUBLE)) THEN NULL
  ELSE try_cast(salary_is_predicted AS DOUBLE) <> 0 END"""

WRITTEN_DATE_SQL = """CASE WHEN regexp_full_match(substr(created, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  THEN CAST(try_strptime(substr(created, 1, 10), '%Y-%m-%d') AS DATE) END"""


def _ctes(clean: str) -> str:
    return f"""c AS ({clean}),
k AS (SELECT co.company_name AS company, j.title, min(j.job_id) AS job_id
      FROM jobs j JOIN companies co ON j.company_id = co.company_id GROUP BY co.company_name, j.title),
f AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY title, company ORDER BY snapshot_id, ingest_seq) AS rn
        FROM c WHERE title IS NOT NULL) WHERE rn = 1),
nj AS (SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.company = f.company AND k.title = f.title)),
p AS (SELECT title, company, skill_name, min(snapshot_id) AS first_snapshot FROM (
        SELECT title, company, snapshot_id, unnest(extracted_skills) AS skill_name FROM c WHERE title IS NOT NULL)
      GROUP BY title, company, skill_name),
np AS (SELECT p.*, k.job_id FROM p LEFT JOIN k ON k.company = p.company AND k.title = p.title
       WHERE k.job_id IS NULL OR NOT EXISTS (
         SELECT 1 FROM job_skills s WHERE s.job_id = k.job_id AND s.skill_name = p.skill_name)),
nc AS (SELECT company, min(snapshot_id) AS first_snapshot FROM c
       WHERE NOT EXISTS (SELECT 1 FROM companies s WHERE s.company_name = c.company) GROUP BY company)"""


_C = f"WITH {_ctes(CLEAN_POSTINGS_SQL)}\n"

CONFORM_JOB_COLUMNS_SQL = f"""SELECT ingest_seq, title, location, salary_min, salary_max, has_salary_data,
  {_FLAG} AS salary_is_predicted, {WRITTEN_DATE_SQL} AS created_date, category
FROM ({CLEAN_POSTINGS_SQL})"""

UPSERT_COMPANIES_SQL = _C + """SELECT company_name, false AS is_new FROM companies
UNION ALL SELECT company, true FROM nc"""

RESOLVE_COMPANY_IDS_SQL = _C + """SELECT c.ingest_seq, c.company,
  (SELECT min(s.company_id) FROM companies s WHERE s.company_name = c.company) AS stored_company_id
FROM c"""

INSERT_NEW_JOBS_SQL = _C + """SELECT company AS company_name, title, ingest_seq AS source_seq, location, category
FROM nj"""

RESOLVE_JOB_IDS_SQL = _C + """SELECT c.ingest_seq, k.job_id AS stored_job_id,
  CASE WHEN k.job_id IS NULL THEN f.ingest_seq END AS owner_seq
FROM c LEFT JOIN k ON k.company = c.company AND k.title = c.title
LEFT JOIN f ON f.company = c.company AND f.title = c.title
WHERE c.title IS NOT NULL"""

INSERT_JOB_SKILLS_SQL = _C + "SELECT company AS company_name, title, skill_name FROM np"

REJECTED_POSTINGS_SQL = f"""SELECT ingest_seq, snapshot_id, company, location, 'missing_title' AS reason
FROM ({CLEAN_POSTINGS_SQL}) WHERE title IS NULL"""

LOAD_SUMMARY_SQL = _C + """, i AS (
  SELECT snapshot_id, count(DISTINCT company) AS companies,
    count(*) FILTER (WHERE title IS NOT NULL) AS jobs,
    CAST(coalesce(sum(len(extracted_skills)) FILTER (WHERE title IS NOT NULL), 0) AS BIGINT) AS skills,
    count(*) FILTER (WHERE title IS NULL) AS rejected
  FROM c GROUP BY snapshot_id)
SELECT i.snapshot_id, i.companies, i.jobs, i.skills, i.rejected,
  (SELECT count(*) FROM nc WHERE nc.first_snapshot = i.snapshot_id) AS companies_inserted,
  (SELECT count(*) FROM nj WHERE nj.snapshot_id = i.snapshot_id) AS jobs_inserted,
  (SELECT count(*) FROM np WHERE np.first_snapshot = i.snapshot_id) AS skills_inserted
FROM i"""

WRITE_TABLES_SQL = _C + """SELECT 'companies' AS table_name, (SELECT count(*) FROM companies) AS rows_before,
  (SELECT count(*) FROM nc) AS rows_appended,
  (SELECT count(*) FROM companies) + (SELECT count(*) FROM nc) AS rows_after
UNION ALL SELECT 'jobs', (SELECT count(*) FROM jobs), (SELECT count(*) FROM nj),
  (SELECT count(*) FROM jobs) + (SELECT count(*) FROM nj)
UNION ALL SELECT 'job_skills', (SELECT count(*) FROM job_skills), (SELECT count(*) FROM np),
  (SELECT count(*) FROM job_skills) + (SELECT count(*) FROM np)"""


def final_jobs_sql(clean: str, with_id: bool = False) -> str:
    """The final job rows after loading ``clean`` into the stored tables; new jobs have no id yet."""
    return f"""WITH {_ctes(clean)},
stored AS (
  SELECT j.job_id, co.company_name, j.title, j.location, j.salary_min, j.salary_max, j.has_salary_data,
    j.salary_is_predicted, j.created_date, j.category
  FROM jobs j LEFT JOIN companies co ON j.company_id = co.company_id),
stored_skills AS (
  SELECT job_id, skill_name FROM job_skills
  UNION SELECT job_id, skill_name FROM np WHERE job_id IS NOT NULL)
SELECT {"s.job_id, " if with_id else ""}s.company_name, s.title, s.location, s.salary_min, s.salary_max, s.has_salary_data,
  s.salary_is_predicted, s.created_date, s.category,
  coalesce((SELECT list_sort(list(DISTINCT x.skill_name)) FROM stored_skills x WHERE x.job_id = s.job_id),
           []::VARCHAR[]) AS skills
FROM stored s
UNION ALL
SELECT {"NULL, " if with_id else ""}n.company, n.title, n.location, n.salary_min, n.salary_max, n.has_salary_data,
  {_FLAG.replace("salary_is_predicted", "n.salary_is_predicted")}, {WRITTEN_DATE_SQL.replace("created", "n.created")}, n.category,
  coalesce((SELECT list_sort(list(DISTINCT x.skill_name)) FROM np x
            WHERE x.job_id IS NULL AND x.company = n.company AND x.title = n.title), []::VARCHAR[])
FROM nj n"""


LOAD_TABLES_SQL = final_jobs_sql(CLEAN_POSTINGS_SQL)

PAGE_RAW_SQL = f"""(SELECT ingest_rank AS ingest_seq, snapshot_id, title, company, location, salary_min, salary_max,
  salary_is_predicted, created, category, description FROM ({INGEST_RESULT_PAGES_SQL})) AS raw"""

REFRESH_DATASET_SQL = final_jobs_sql(clean_sql(PAGE_RAW_SQL))

WRITE_RAW_CSV_SQL = "SELECT snapshot_id, count(*) AS rows_written FROM raw_postings GROUP BY snapshot_id"

SCAN_RAW_CSV_SQL = normalised_sql("raw_postings")

WRITE_CLEAN_CSV_SQL = f"""SELECT ingest_seq,
  '[' || array_to_string(list_transform(extracted_skills, lambda x: '''' || x || ''''), ', ') || ']' AS skills_text
FROM ({CLEAN_POSTINGS_SQL})"""

SCAN_CLEAN_CSV_SQL = CLEAN_POSTINGS_SQL
