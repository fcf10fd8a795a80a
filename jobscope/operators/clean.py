"""Cleaning raw postings: missing values, first-row deduplication, company
fill, salary flag and skill tagging.

Order matters and is kept: deduplication runs on the raw company (so a
missing company and a literal ``Unknown`` are different keys) and before
skill tagging (so a dropped duplicate's skills are lost).  Within each
snapshot the first delivered row of each exact ``(title, company,
location)`` wins; NULL equals NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import UNKNOWN_COMPANY
from jobscope.functions.missing import normalise_missing
from jobscope.functions.skills import explode_skills_column, with_skills
from jobscope.schemas import RAW_POSTING_SCHEMA

DEDUP_KEYS = ("title", "company", "location")
"""Columns that identify a repeated posting within one snapshot."""

RAW_ORDER = [f.name for f in RAW_POSTING_SCHEMA.fields]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key by ``order``, NULL keys equal.

    ``row_number() == 1`` is planned as a window group limit, which also
    prunes each map task's rows before the shuffle, so a key holding a
    large share of all rows never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedup_postings(raw: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Normalise missing values, then keep the first row per snapshot and key."""
    normal = normalise_missing(raw.select(*RAW_ORDER))
    return first_per_key(normal, ["snapshot_id", *keys], ["ingest_seq"])


def fill_unknown_company(deduped: DataFrame, flag_col: str | None = None) -> DataFrame:
    """Replace a NULL company by ``Unknown``; optionally flag the filled rows."""
    if flag_col:
        deduped = deduped.withColumn(flag_col, F.col("company").isNull())
    return deduped.withColumn("company", F.coalesce(F.col("company"), F.lit(UNKNOWN_COMPANY)))


def flag_salary(df: DataFrame) -> DataFrame:
    """``has_salary_data``: the lower bound is present (zero counts)."""
    return df.withColumn("has_salary_data", F.col("salary_min").isNotNull())


def clean_postings(
    raw: DataFrame,
    vocabulary: Sequence[str],
    boundary: str = "word",
    filled_flag: str | None = None,
) -> DataFrame:
    """The clean snapshot rows: deduplicated, filled, flagged and tagged.

    ``filled_flag`` names an extra boolean column marking rows whose
    company was missing before the fill, for quality reports.
    """
    deduped = dedup_postings(raw)
    filled = fill_unknown_company(deduped, filled_flag)
    flagged = flag_salary(filled)
    return with_skills(flagged, vocabulary, boundary=boundary)


def tag_skills(raw: DataFrame, vocabulary: Sequence[str], boundary: str = "word") -> DataFrame:
    """``(ingest_seq, skills)`` for every raw row, without deduplication."""
    normal = normalise_missing(raw.select("ingest_seq", "description"))
    return with_skills(normal, vocabulary, out_col="skills", boundary=boundary).select(
        "ingest_seq", "skills"
    )


def explode_skills(clean: DataFrame) -> DataFrame:
    """One row per clean posting and extracted skill; none for ``[]``."""
    exploded = clean.select(
        "ingest_seq", "snapshot_id", explode_skills_column(F.col("extracted_skills"))
    )
    return exploded.where(F.col("skill_name").isNotNull())
