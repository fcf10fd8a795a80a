"""Column expressions: missing values, skill matching, dates, ratios, gaps."""

from jobscope.functions.columns import (
    COUNTRY_LOCATION,
    UNKNOWN_CATEGORY,
    UNKNOWN_COMPANY,
    is_city,
    missing_skills,
    numeric_flag,
    pct,
    written_date,
)
from jobscope.functions.missing import MISSING_TOKENS, nan_to_null, normalise_missing, null_if_missing
from jobscope.functions.skills import (
    explode_skills_column,
    has_any_skill,
    parse_skill_list,
    skill_list_literal,
    skills_in,
    term_pattern,
    vocabulary_from_terms,
    with_skills,
)

__all__ = [
    "COUNTRY_LOCATION",
    "explode_skills_column",
    "has_any_skill",
    "MISSING_TOKENS",
    "UNKNOWN_CATEGORY",
    "UNKNOWN_COMPANY",
    "is_city",
    "missing_skills",
    "nan_to_null",
    "normalise_missing",
    "null_if_missing",
    "numeric_flag",
    "parse_skill_list",
    "pct",
    "skill_list_literal",
    "skills_in",
    "term_pattern",
    "vocabulary_from_terms",
    "with_skills",
    "written_date",
]
