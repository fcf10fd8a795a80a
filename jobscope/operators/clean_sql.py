"""Plain-SQL statements (DuckDB) of what the cleaning queries return.

Each constant states in plain SQL what the matching DataFrame operator
returns, over tables registered under their own names; the tests run both
and compare.  The skill matcher uses RE2, which has no lookaround, so a
word edge is written as "start of text or a non-word character" and a
punctuation edge as "a word character" (both consume the neighbour, which
does not change whether a match exists).
"""

from __future__ import annotations

from jobscope.functions.missing import MISSING_TOKENS
from jobscope.schemas import RAW_COLUMNS, RAW_TEXT_COLUMNS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
_W = r"[\p{L}\p{N}_]"
_NW = r"[^\p{L}\p{N}_]"


def _normal_column(c: str) -> str:
    if c in RAW_TEXT_COLUMNS:
        return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def normalised_sql(source: str) -> str:
    cols = ",\n  ".join(_normal_column(c) for c in RAW_COLUMNS)
    return f"SELECT ingest_seq, snapshot_id,\n  {cols}\nFROM {source}"


def deduped_sql(source: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY snapshot_id, title, company, location ORDER BY ingest_seq) AS rn
  FROM ({normalised_sql(source)}))
WHERE rn = 1"""


def terms_sql(where: str = "is_default", boundary: str = "word") -> str:
    low = "lower(skill_name)"
    if boundary == "token":
        head, tail = f"'(^|{_NW})'", f"'($|{_NW})'"
    else:
        head = (
            f"CASE WHEN regexp_matches(left({low}, 1), '{_W}') "
            f"THEN '(^|{_NW})' ELSE '{_W}' END"
        )
        tail = (
            f"CASE WHEN regexp_matches(right({low}, 1), '{_W}') "
            f"THEN '($|{_NW})' ELSE '{_W}' END"
        )
    return (
        f"SELECT term_order, skill_name, {low} AS term,\n"
        f"  {head} || '\\Q' || {low} || '\\E' || {tail} AS pat\n"
        f"FROM skill_terms WHERE {where} AND skill_name IS NOT NULL"
    )


def hits_sql(rows: str, terms: str, text: str = "description") -> str:
    """Per row of ``rows`` (snapshot_id, ingest_seq): found terms in order."""
    return f"""SELECT r.snapshot_id, r.ingest_seq,
    list(t.skill_name ORDER BY t.term_order) AS skills
  FROM ({rows}) r JOIN ({terms}) t
    ON strpos(lower(r.{text}), t.term) > 0 AND regexp_matches(lower(r.{text}), t.pat)
  GROUP BY r.snapshot_id, r.ingest_seq"""


def clean_sql(source: str = "raw_postings") -> str:
    """Clean rows of a raw source with the default vocabulary."""
    return f"""WITH d AS ({deduped_sql(source)}),
h AS ({hits_sql("SELECT * FROM d", terms_sql())})
SELECT d.ingest_seq, d.snapshot_id, d.title, coalesce(d.company, 'Unknown') AS company,
  d.location, d.salary_min, d.salary_max, d.salary_is_predicted, d.created, d.category,
  d.description, d.salary_min IS NOT NULL AS has_salary_data,
  coalesce(h.skills, []::VARCHAR[]) AS extracted_skills
FROM d LEFT JOIN h ON d.snapshot_id = h.snapshot_id AND d.ingest_seq = h.ingest_seq"""


def _tagged(where: str, boundary: str) -> str:
    rows = normalised_sql("raw_postings")
    return f"""WITH n AS ({rows}),
h AS ({hits_sql("SELECT * FROM n", terms_sql(where, boundary))})
SELECT n.ingest_seq, coalesce(h.skills, []::VARCHAR[]) AS skills
FROM n LEFT JOIN h ON n.snapshot_id = h.snapshot_id AND n.ingest_seq = h.ingest_seq"""


DEDUP_POSTINGS_SQL = deduped_sql("raw_postings")

FILL_UNKNOWN_COMPANY_SQL = f"""SELECT ingest_seq, coalesce(company, 'Unknown') AS company,
  company IS NULL AS filled
FROM ({DEDUP_POSTINGS_SQL})"""

FLAG_SALARY_SQL = f"""SELECT ingest_seq, salary_min IS NOT NULL AS has_salary_data
FROM ({DEDUP_POSTINGS_SQL})"""

EXTRACT_SKILLS_SQL = _tagged("is_default", "word")
EXTRACT_SKILLS_TOKEN_SQL = _tagged("is_default", "token")
EXTRACT_SKILLS_CUSTOM_SQL = _tagged("true", "word")

CLEAN_POSTINGS_SQL = clean_sql("raw_postings")

EXPLODE_SKILLS_SQL = f"""SELECT ingest_seq, snapshot_id, unnest(extracted_skills) AS skill_name
FROM ({CLEAN_POSTINGS_SQL})"""

PREVIEW_SKILLS_SQL = f"""SELECT snapshot_id, CAST(rank AS INTEGER) AS rank, ingest_seq, title, extracted_skills
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY ingest_seq) AS rank
      FROM ({CLEAN_POSTINGS_SQL}))
WHERE rank <= 10"""
