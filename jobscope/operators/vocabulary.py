"""What further vocabulary terms would add to skill coverage.

Rows are reduced to one row per job, with the terms it mentions, and those to
one per company, before anything is counted.  Such a set of terms is never
larger than the vocabulary, so an employer with a large share of all rows
stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.skills import has_any_skill, skills_in
from jobscope.operators.clean import dedup_postings, fill_unknown_company


def _mentions(rows: DataFrame, *keys: str) -> DataFrame:
    """``covered`` and the distinct ``terms`` of each key; ``rows`` have one row per term, or NULL."""
    return rows.groupBy(*keys).agg(F.bool_or("covered").alias("covered"), F.collect_set("term").alias("terms"))


def term_mentions(raw: DataFrame, default: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """One row per job and one per company (``title`` NULL) with what their clean postings mention.

    ``covered`` says that a default term is mentioned, ``terms`` holds the extra ones.
    """
    rows = fill_unknown_company(dedup_postings(raw)).where(F.col("title").isNotNull())
    text = rows.select("company", "title", F.lower("description").alias("text"))
    found = text.select(
        "company", "title", has_any_skill(F.col("text"), default).alias("covered"), skills_in(F.col("text"), extra).alias("terms")
    )
    jobs = _mentions(found.select("company", "title", "covered", F.explode_outer("terms").alias("term")), "company", "title")
    companies = _mentions(jobs.select("company", "covered", F.explode_outer("terms").alias("term")), "company")
    return jobs.unionByName(companies, allowMissingColumns=True)


def vocabulary_gain(mentions: DataFrame, extra: Sequence[str]) -> DataFrame:
    """Jobs and companies that each extra term adds to those covered today.

    ``mentions`` is the result of ``term_mentions``, written out, since it is read
    twice.  The row with a NULL ``skill_name`` counts all extra terms together.
    """
    job, covered = F.col("title").isNotNull(), F.col("covered")
    totals = mentions.agg(
        F.struct(
            F.count_if(job & covered).alias("covered_jobs"),
            F.count_if(job).alias("total_jobs"),
            F.count_if(~job & covered).alias("covered_companies"),
            F.count_if(~job).alias("total_companies"),
        )
    ).scalar()
    any_term = F.array(F.lit(None).cast("string"))
    found = mentions.where(F.size("terms") > 0).select("title", "covered", F.explode(F.concat("terms", any_term)).alias("found"))
    counts = found.groupBy("found").agg(
        F.count_if(job).alias("jobs"), F.count_if(job & ~covered).alias("new_jobs"), F.count_if(~job & ~covered).alias("new_companies")
    )
    names = [*dict.fromkeys(extra), None]
    wanted = mentions.sparkSession.createDataFrame([(name,) for name in names], "skill_name string")
    joined = wanted.join(counts, F.col("skill_name").eqNullSafe(F.col("found")), "left").drop("found")
    return joined.fillna(0, ["jobs", "new_jobs", "new_companies"]).select("*", F.inline(F.array(totals)))
