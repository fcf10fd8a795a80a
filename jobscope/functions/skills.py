"""Skill matching as native column expressions.

A vocabulary term is found in a description when its lowercase form occurs
in the lowercased text as a whole word.  "Whole word" follows the rule of
a regex word boundary on Unicode text: at each edge of the term that is a
word character (a Unicode letter, number or underscore) the neighbouring
text character must not be one, and at each edge that is punctuation the
neighbour must be one.  So ``Excel`` misses "excellent", ``SQL`` misses
"MySQL" but matches "T-SQL", ``C#`` matches "C#9" but not "C# " and
``.NET`` matches "ASP.NET" but not " .NET".  The ``token`` boundary only
forbids an adjacent word character, so "C# und .NET" yields both terms.

The vocabulary is one constant array of terms, filtered per text by a cheap
``contains`` and, where that hits, the term's regex.  The plan has the same
few expressions for any number of terms.  The text is lowered once, in its
own projection.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_CLASS = r"[\p{L}\p{N}_]"
"""Word characters: Unicode letters, numbers and the underscore."""

BOUNDARIES = ("word", "token")

MAX_VOCABULARY_TERMS = 200_000
"""Largest vocabulary fetched from a terms table (shipped to every task)."""


def is_word_char(ch: str) -> bool:
    """True for a Unicode letter, number or underscore."""
    return ch == "_" or unicodedata.category(ch)[0] in ("L", "N")


def _quote(literal: str) -> str:
    return r"\Q" + literal.replace(r"\E", r"\E\\E\Q") + r"\E"


def term_pattern(term: str, boundary: str = "word") -> str:
    """Java regex that finds the lowercased ``term`` in lowercased text."""
    if boundary not in BOUNDARIES:
        raise ValueError(f"boundary must be one of {BOUNDARIES}, got {boundary!r}")
    low = term.lower()
    if not low:
        raise ValueError("empty skill term")
    if boundary == "token":
        return f"(?<!{WORD_CLASS}){_quote(low)}(?!{WORD_CLASS})"
    head = f"(?<!{WORD_CLASS})" if is_word_char(low[0]) else f"(?<={WORD_CLASS})"
    tail = f"(?!{WORD_CLASS})" if is_word_char(low[-1]) else f"(?={WORD_CLASS})"
    return head + _quote(low) + tail


def _unique(terms: Iterable[str]) -> list[str]:
    seen: set[str] = set()
    out = []
    for t in terms:
        if t is not None and t not in seen:
            seen.add(t)
            out.append(t)
    return out


def _term_array(vocabulary: Iterable[str], boundary: str) -> Column:
    """The vocabulary as a constant array of (name, lowered term, pattern)."""
    terms = [{"name": t, "low": t.lower(), "pattern": term_pattern(t, boundary)} for t in _unique(vocabulary)]
    return F.from_json(F.lit(json.dumps(terms)), "array<struct<name: string, low: string, pattern: string>>")


def _occurs_in(text_lower: Column):
    return lambda term: text_lower.contains(term["low"]) & F.regexp_like(text_lower, term["pattern"])


def skills_in(text_lower: Column, vocabulary: Sequence[str], boundary: str = "word") -> Column:
    """Array of the vocabulary terms found in already-lowercased text.

    Terms keep vocabulary order and spelling and appear once each; NULL
    text gives ``[]``.
    """
    return F.filter(_term_array(vocabulary, boundary), _occurs_in(text_lower))["name"]


def has_any_skill(text_lower: Column, vocabulary: Sequence[str], boundary: str = "word") -> Column:
    """True when lowercased text mentions any vocabulary term; stops at the first."""
    return F.coalesce(F.exists(_term_array(vocabulary, boundary), _occurs_in(text_lower)), F.lit(False))


def explode_skills_column(skills: Column, name: str = "skill_name"):
    """One row per array element, as a column for ``select``.

    ``explode_outer`` plus a NULL filter by the caller keeps Catalyst from
    inferring a ``size > 0`` filter and pushing it (with the whole matcher)
    below the projection that computes the array.
    """
    return F.explode_outer(skills).alias(name)


def with_skills(
    df: DataFrame,
    vocabulary: Sequence[str],
    text_col: str = "description",
    out_col: str = "extracted_skills",
    boundary: str = "word",
) -> DataFrame:
    """Add ``out_col`` with the terms found in ``text_col``.

    The lowered text lives in its own projection, which Catalyst keeps
    separate because every term uses the lowered value.
    """
    lowered = "__text_lc"
    staged = df.withColumn(lowered, F.lower(F.col(text_col)))
    return staged.withColumn(out_col, skills_in(F.col(lowered), vocabulary, boundary)).drop(lowered)


def vocabulary_from_terms(terms: DataFrame, default_only: bool = True) -> list[str]:
    """Skill names of a ``skill_terms`` table in ``term_order``.

    The vocabulary is a parameter of the job, bounded by
    ``MAX_VOCABULARY_TERMS``; at most that many rows plus one are fetched to
    prove the bound.
    """
    if default_only:
        terms = terms.where(F.col("is_default"))
    rows = (
        terms.where(F.col("skill_name").isNotNull())
        .select("term_order", "skill_name")
        .orderBy("term_order", "skill_name")
        .limit(MAX_VOCABULARY_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_VOCABULARY_TERMS:
        raise ValueError(f"skill_terms holds more than {MAX_VOCABULARY_TERMS} terms")
    return _unique(r["skill_name"] for r in rows)


def skill_list_literal(skills: Column) -> Column:
    """Encode a skill array as a bracketed list literal: ``['Python', 'SQL']``."""
    quoted = F.transform(skills, lambda s: F.concat(F.lit("'"), s, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def parse_skill_list(text: Column) -> Column:
    """Decode a list literal written by ``skill_list_literal`` back to an array; NULL gives an empty one."""
    inside = F.regexp_extract(text, r"(?s)^\['(.*)'\]$", 1)
    empty = F.array().cast("array<string>")
    return F.when(text.isNull() | (text == "[]"), empty).otherwise(F.split(inside, "', '"))
