"""Employers stored under several spellings.

The store compares company names exactly, so one employer can have several
rows.  Spellings with an equal ``name_key`` count as one employer.  Jobs are
counted per company id before names come in, so an employer with a large
share of all jobs is one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.names import name_key


def jobs_per_spelling(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """``(name_key, company_name, company_id, jobs)`` per stored name; ``company_id`` is its smallest."""
    counts = jobs.groupBy("company_id").agg(F.count(F.lit(1)).alias("jobs"))
    named = companies.where(F.col("company_name").isNotNull()).join(counts, "company_id", "left")
    return (
        named.groupBy("company_name")
        .agg(F.min("company_id").alias("company_id"), F.coalesce(F.sum("jobs"), F.lit(0)).alias("jobs"))
        .select(name_key(F.col("company_name")).alias("name_key"), "company_name", "company_id", "jobs")
    )


def company_name_variants(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Employers with two or more stored spellings: the spellings and the jobs under all of them."""
    groups = jobs_per_spelling(companies, jobs).groupBy("name_key").agg(
        F.array_sort(F.collect_list("company_name")).alias("company_names"), F.sum("jobs").alias("jobs")
    )
    several = groups.where(F.size("company_names") > 1)
    return several.select("name_key", "company_names", F.size("company_names").alias("n_names"), "jobs")


def ranked_spellings(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every company id with its spelling's place within the employer and the id and name that are kept.

    Spellings rank by their jobs, most first, then by code point.  Returns
    ``(company_id, place, kept_id, kept_name)``.
    """
    order = Window.partitionBy("name_key").orderBy(F.desc("jobs"), "company_name")
    spellings = jobs_per_spelling(companies, jobs).select(
        "company_name",
        F.row_number().over(order).alias("place"),
        F.first("company_id").over(order).alias("kept_id"),
        F.first("company_name").over(order).alias("kept_name"),
    )
    return companies.join(spellings, "company_name").select("company_id", "place", "kept_id", "kept_name")
