"""One list of jobs from the postings of several collections.

A job is an exact pair of employer and title.  Each of its values is the
newest that any of its postings gives, so a salary, city or category that
one collection lacks comes from the other.  The choice depends on dates and
values alone, never on the order of the postings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import COUNTRY_LOCATION, UNKNOWN_CATEGORY, is_city, pct, written_date
from jobscope.functions.missing import normalise_missing
from jobscope.functions.skills import with_skills
from jobscope.operators.clean import fill_unknown_company

JOB = ("company_name", "title")
"""Columns that identify a job."""


def source_postings(sources: dict[str, DataFrame], vocabulary: Sequence[str]) -> DataFrame:
    """The titled postings of all ``sources`` with their skills and written date.

    Missing tokens become NULL; a missing company becomes ``Unknown``.
    Repeated postings stay, descriptions do not.
    """
    parts = []
    for name, raw in sources.items():
        titled = fill_unknown_company(normalise_missing(raw)).where(F.col("title").isNotNull())
        parts.append(
            with_skills(titled, vocabulary, out_col="skills").select(
                F.lit(name).alias("source"),
                F.col("company").alias("company_name"),
                "title",
                written_date(F.col("created")).alias("posted"),
                "location",
                "category",
                "salary_min",
                "salary_max",
                "skills",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _newest(present: Column, *order: Column) -> Column:
    """The least of ``order`` among the latest-dated postings with a value, undated ones last."""
    age = F.coalesce(-F.unix_date("posted"), F.lit(2**31 - 1))
    return F.min(F.when(present, F.struct(order[0].alias("weak"), age.alias("age"), *order[1:])))


def combine_postings(postings: DataFrame) -> DataFrame:
    """One row per job with its best values.

    The country-level location and the category ``Unknown`` are taken only where
    no posting has another value.  A salary is taken as a pair, from a posting
    that has the lower bound.
    """
    low, high = F.col("salary_min"), F.col("salary_max")
    best = postings.groupBy(*JOB).agg(
        _newest(F.col("location").isNotNull(), F.col("location") == COUNTRY_LOCATION, F.col("location")).alias("place"),
        _newest(F.col("category").isNotNull(), F.col("category") == UNKNOWN_CATEGORY, F.col("category")).alias("kind"),
        _newest(low.isNotNull(), F.lit(False), low, high.isNull().alias("open"), high).alias("salary"),
        F.count(F.lit(1)).alias("postings"),
        F.size(F.collect_set("source")).alias("sources"),
    )
    mentions = postings.select(*JOB, F.explode("skills").alias("skill")).distinct()
    skills = mentions.groupBy(*JOB).agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return best.join(skills, list(JOB), "left").select(
        *JOB,
        F.col("place.location").alias("location"),
        F.col("kind.category").alias("category"),
        F.col("salary.salary_min").alias("salary_min"),
        F.col("salary.salary_max").alias("salary_max"),
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
        "postings",
        "sources",
    )


def source_coverage(postings: DataFrame) -> DataFrame:
    """Share of jobs with a salary, category, city and skill: per source, and combined (NULL source).

    A source's jobs count with whatever any of that source's postings gives.
    """
    known = {
        "salary_pct": F.col("salary_min").isNotNull(),
        "category_pct": F.col("category").isNotNull() & (F.col("category") != UNKNOWN_CATEGORY),
        "city_pct": is_city(F.col("location")),
        "skill_pct": F.size("skills") > 0,
    }
    per_source = postings.groupBy("source", *JOB).agg(*[F.max(has).alias(name) for name, has in known.items()])
    combined = per_source.groupBy(*JOB).agg(*[F.max(name).alias(name) for name in known])
    jobs = per_source.unionByName(combined.withColumn("source", F.lit(None).cast("string")))
    total = F.count(F.lit(1))
    return jobs.groupBy("source").agg(total.alias("jobs"), *[pct(F.count_if(F.col(name)), total).alias(name) for name in known])
