"""Employer names as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
"""Every character with the Unicode property White_Space."""

# Legal forms of German, Austrian, Dutch, British and American companies, without full stops.
LEGAL_FORMS = (
    "ag", "bv", "co", "eg", "ek", "gbr", "gmbh", "inc", "kg", "kgaa", "ltd", "mbh", "ohg", "sa", "se", "ug",
)


def name_key(name: Column) -> Column:
    """What spellings of one employer's name have in common.

    Lower case, single blanks between words and none at either end, and legal
    forms without full stops: ``'ALT  G.m.b.H. '`` and ``'Alt GmbH'`` both give
    ``'alt gmbh'``.  Accents and the Unicode form of letters stay as they are.
    """
    single = F.regexp_replace(F.lower(name), f"{WHITE_SPACE}+", " ")
    words = F.split(F.regexp_replace(single, "^ | $", ""), " ")
    return F.array_join(F.transform(words, _plain_form), " ")


def _plain_form(word: Column) -> Column:
    bare = F.replace(word, F.lit("."), F.lit(""))
    return F.when(bare.isin(*LEGAL_FORMS), bare).otherwise(word)
