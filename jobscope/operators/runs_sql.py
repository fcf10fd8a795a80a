"""Plain-SQL statements (DuckDB) of what the queries on employers, runs and vocabulary return."""

from __future__ import annotations

from jobscope.functions.names import LEGAL_FORMS, WHITE_SPACE
from jobscope.operators.clean_sql import CLEAN_POSTINGS_SQL, clean_sql, deduped_sql, hits_sql, terms_sql
from jobscope.operators.load_sql import PAGE_RAW_SQL, final_jobs_sql

_FORMS = ", ".join(f"'{form}'" for form in LEGAL_FORMS)


def name_key_sql(name: str) -> str:
    words = f"string_split(regexp_replace(regexp_replace(lower({name}), '{WHITE_SPACE}+', ' ', 'g'), '^ | $', '', 'g'), ' ')"
    plain = f"lambda w: CASE WHEN replace(w, '.', '') IN ({_FORMS}) THEN replace(w, '.', '') ELSE w END"
    return f"array_to_string(list_transform({words}, {plain}), ' ')"


COMPANY_NAME_VARIANTS_SQL = f"""WITH n AS (SELECT {name_key_sql("company_name")} AS name_key, company_name, company_id FROM companies)
SELECT name_key, list_sort(list(DISTINCT company_name)) AS company_names,
  CAST(count(DISTINCT company_name) AS INTEGER) AS n_names,
  (SELECT count(*) FROM jobs j JOIN n m ON j.company_id = m.company_id WHERE m.name_key = n.name_key) AS jobs
FROM n GROUP BY name_key HAVING count(DISTINCT company_name) > 1"""

CONSOLIDATE_STORE_SQL = f"""WITH j AS (
  SELECT *, {name_key_sql("company_name")} AS employer FROM ({final_jobs_sql(CLEAN_POSTINGS_SQL, with_id=True)}) WHERE company_name IS NOT NULL),
s AS (SELECT employer, company_name, row_number() OVER (PARTITION BY employer ORDER BY count(*) DESC, company_name) AS place
      FROM j GROUP BY employer, company_name),
r AS (SELECT j.*, row_number() OVER (PARTITION BY j.employer, j.title ORDER BY s.place, j.job_id NULLS LAST) AS rank
      FROM j JOIN s ON s.employer = j.employer AND s.company_name = j.company_name),
c AS (SELECT *, CASE WHEN isnan(salary_min) THEN NULL ELSE salary_min END AS low FROM r WHERE rank = 1)
SELECT s.company_name, c.title, nullif(c.location, 'NaN') AS location, c.low AS salary_min,
  CASE WHEN isnan(c.salary_max) THEN NULL ELSE c.salary_max END AS salary_max, c.low IS NOT NULL AS has_salary_data,
  CASE WHEN c.salary_is_predicted AND c.low IS NULL THEN NULL ELSE c.salary_is_predicted END AS salary_is_predicted,
  c.created_date, nullif(c.category, 'NaN') AS category,
  (SELECT list_sort(list_distinct(flatten(list(r.skills)))) FROM r WHERE r.employer = c.employer AND r.title = c.title) AS skills
FROM c JOIN s ON s.employer = c.employer AND s.place = 1"""

_RUNS = """SELECT r.snapshot_id, min(p.fetched_at) AS seen_at, row_number() OVER (ORDER BY r.snapshot_id) AS number
FROM (SELECT DISTINCT snapshot_id FROM c) r JOIN result_pages p ON p.snapshot_id = r.snapshot_id GROUP BY r.snapshot_id"""

_C = f"WITH c AS ({clean_sql(PAGE_RAW_SQL)}),\nr AS ({_RUNS})"

POSTING_LIFETIMES_SQL = f"""{_C},
j AS (SELECT company, title, min(snapshot_id) AS first_run, max(snapshot_id) AS last_run, count(DISTINCT snapshot_id) AS runs_seen
      FROM c WHERE title IS NOT NULL GROUP BY company, title)
SELECT j.company AS company_name, j.title, j.first_run, j.last_run, a.seen_at AS first_seen, z.seen_at AS last_seen, j.runs_seen,
  (SELECT count(*) FROM r WHERE r.snapshot_id BETWEEN j.first_run AND j.last_run
     AND NOT EXISTS (SELECT 1 FROM c WHERE c.snapshot_id = r.snapshot_id AND c.company = j.company AND c.title = j.title)) AS runs_missed,
  j.last_run = (SELECT max(snapshot_id) FROM r) AS is_open
FROM j JOIN r a ON a.snapshot_id = j.first_run JOIN r z ON z.snapshot_id = j.last_run"""

MARKET_CHANGES_SQL = f"""{_C},
d AS (SELECT r.number, c.company, c.title, arg_min(struct_pack(location := c.location, low := c.salary_min, high := c.salary_max,
        category := c.category), c.ingest_seq) AS details
      FROM c JOIN r ON r.snapshot_id = c.snapshot_id WHERE c.title IS NOT NULL GROUP BY r.number, c.company, c.title),
e AS (SELECT coalesce(a.number, b.number + 1) AS number, coalesce(a.company, b.company) AS company, coalesce(a.title, b.title) AS title,
        CASE WHEN b.number IS NULL THEN 'opened' WHEN a.number IS NULL THEN 'closed' ELSE 'changed' END AS change,
        coalesce(a.details, b.details) AS x, a.details IS NOT DISTINCT FROM b.details AS same
      FROM d a FULL JOIN d b ON b.number = a.number - 1 AND b.company = a.company AND b.title = a.title)
SELECT r.snapshot_id, e.company AS company_name, e.title, e.change, e.x.location, e.x.low AS salary_min, e.x.high AS salary_max, e.x.category
FROM e JOIN r ON r.number = e.number WHERE NOT same"""

SKILL_TRENDS_SQL = f"""{_C},
s AS (SELECT t.skill_name, r.snapshot_id, r.seen_at, epoch_us(r.seen_at) / 2592000000000 AS x,
        CAST(100 AS DOUBLE) * (SELECT count(*) FROM c WHERE c.snapshot_id = r.snapshot_id AND list_contains(c.extracted_skills, t.skill_name))
          / (SELECT count(*) FROM c WHERE c.snapshot_id = r.snapshot_id) AS y
      FROM (SELECT DISTINCT skill_name FROM skill_terms WHERE is_default) t CROSS JOIN r),
f AS (SELECT skill_name, regr_slope(y, x) AS b, avg(x) AS mx, avg(y) AS my FROM s GROUP BY skill_name)
SELECT s.skill_name, count(*) AS runs, arg_min(y, (seen_at, snapshot_id)) AS first_pct, arg_max(y, (seen_at, snapshot_id)) AS last_pct,
  avg(y) AS mean_pct, CASE WHEN count(DISTINCT seen_at) > 1 THEN any_value(b) END AS slope,
  CASE WHEN count(*) > 2 AND count(DISTINCT seen_at) > 1
       THEN sqrt(sum(pow(y - my - b * (x - mx), 2)) / (count(*) - 2) / sum(pow(x - mx, 2))) END AS slope_error
FROM s JOIN f ON s.skill_name = f.skill_name GROUP BY s.skill_name"""

SKILL_DEMAND_BY_RUN_SQL = """WITH s AS (
  SELECT j.job_id, l.first_snapshot FROM jobs j LEFT JOIN job_loads l ON l.job_id = j.job_id),
m AS (SELECT DISTINCT job_id, skill_name FROM job_skills WHERE job_id IN (SELECT job_id FROM jobs))
SELECT r.first_snapshot, k.skill_name, (
    SELECT count(*) FROM s JOIN m ON m.job_id = s.job_id
    WHERE m.skill_name = k.skill_name AND s.first_snapshot IS NOT DISTINCT FROM r.first_snapshot) AS jobs, r.run_jobs
FROM (SELECT first_snapshot, count(*) AS run_jobs FROM s GROUP BY first_snapshot) r CROSS JOIN (SELECT DISTINCT skill_name FROM m) k"""

_UNITS = """SELECT title, company, bool_or(is_default) AS covered, list(DISTINCT skill_name) FILTER (WHERE NOT is_default) AS terms
FROM m GROUP BY title, company
UNION ALL SELECT NULL, company, bool_or(is_default), list(DISTINCT skill_name) FILTER (WHERE NOT is_default) FROM m GROUP BY company"""

VOCABULARY_GAIN_SQL = f"""WITH d AS (SELECT * FROM ({deduped_sql("raw_postings")}) WHERE title IS NOT NULL),
h AS ({hits_sql("SELECT * FROM d", terms_sql("true"))}),
m AS (SELECT d.title, coalesce(d.company, 'Unknown') AS company, x.skill_name, coalesce(t.is_default, false) AS is_default
      FROM d LEFT JOIN (SELECT snapshot_id, ingest_seq, unnest(skills) AS skill_name FROM h) x
        ON x.snapshot_id = d.snapshot_id AND x.ingest_seq = d.ingest_seq
      LEFT JOIN skill_terms t ON t.skill_name = x.skill_name),
u AS ({_UNITS}),
w AS (SELECT DISTINCT skill_name FROM skill_terms WHERE NOT is_default UNION ALL SELECT NULL)
SELECT w.skill_name, count(*) FILTER (WHERE u.title IS NOT NULL AND hit) AS jobs,
  count(*) FILTER (WHERE u.title IS NOT NULL AND hit AND NOT covered) AS new_jobs,
  count(*) FILTER (WHERE u.title IS NULL AND hit AND NOT covered) AS new_companies,
  count(*) FILTER (WHERE u.title IS NOT NULL AND covered) AS covered_jobs, count(*) FILTER (WHERE u.title IS NOT NULL) AS total_jobs,
  count(*) FILTER (WHERE u.title IS NULL AND covered) AS covered_companies, count(*) FILTER (WHERE u.title IS NULL) AS total_companies
FROM w CROSS JOIN LATERAL (
  SELECT u.*, coalesce(CASE WHEN w.skill_name IS NULL THEN len(list_filter(terms, lambda t: t IS NOT NULL)) > 0 ELSE list_contains(terms, w.skill_name) END, false) AS hit FROM u) u
GROUP BY w.skill_name"""
