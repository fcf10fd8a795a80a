"""Plain-SQL statements (DuckDB) of what the skill-gap queries return."""

from __future__ import annotations

from jobscope.operators.briefing import EMPTY_COMPANY, EMPTY_MARKET, EMPTY_MISSING, PROMPT_TEMPLATE

_PAIRS = """SELECT DISTINCT c.company_name, s.skill_name
FROM companies c JOIN jobs j ON j.company_id = c.company_id
JOIN job_skills s ON s.job_id = j.job_id"""

_SETS = f"""SELECT company_name, list_sort(list(skill_name)) AS company_skills
FROM ({_PAIRS}) GROUP BY company_name"""

_MARKET = "SELECT list_sort(list(DISTINCT skill_name)) AS market FROM job_skills WHERE skill_name IS NOT NULL"

COMPANIES_WITH_SKILLS_SQL = f"SELECT DISTINCT company_name FROM ({_PAIRS}) ORDER BY company_name"

COMPANY_SKILLS_SQL = f"SELECT company_name, skill_name FROM ({_PAIRS}) ORDER BY company_name, skill_name"

_GAP = f"""SELECT s.company_name, s.company_skills,
  list_sort(list_filter(coalesce(m.market, []::VARCHAR[]), lambda x: NOT list_contains(s.company_skills, x))) AS missing_skills,
  coalesce(m.market, []::VARCHAR[]) AS market
FROM ({_SETS}) s, ({_MARKET}) m"""

SKILL_GAP_SQL = f"SELECT company_name, company_skills, missing_skills FROM ({_GAP})"

SKILL_GAP_SIZES_SQL = f"""SELECT company_name, CAST(len(company_skills) AS INTEGER) AS n_skills,
  CAST(len(missing_skills) AS INTEGER) AS n_missing, CAST(len(market) AS INTEGER) AS n_market,
  CAST(100 AS DOUBLE) * len(company_skills) / len(market) AS coverage_pct
FROM ({_GAP})"""


def _text(arr: str, empty: str) -> str:
    return f"CASE WHEN len({arr}) = 0 THEN '{empty}' ELSE array_to_string({arr}, ', ') END"


_TEMPLATE = PROMPT_TEMPLATE.replace("'", "''")

BRIEFING_PROMPTS_SQL = f"""SELECT company_name, company_text, market_text, missing_text,
  printf('{_TEMPLATE}', company_name, company_text, market_text, missing_text) AS prompt
FROM (SELECT company_name, {_text("company_skills", EMPTY_COMPANY)} AS company_text,
        {_text("market", EMPTY_MARKET)} AS market_text,
        {_text("missing_skills", EMPTY_MISSING)} AS missing_text
      FROM ({_GAP}))"""
