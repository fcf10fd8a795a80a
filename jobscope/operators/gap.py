"""Skill gap: which market skills each employer never asks for.

The market is every distinct skill detected in any stored job.  A company
is eligible when at least one of its jobs has a skill; its skills are the
distinct skills over those jobs.  Companies without skills are left out of
the table operators, while the column function ``missing_skills`` returns
the whole market for an empty company set.

Per-company skill sets are bounded by the vocabulary, so ``collect_set``
per company is safe even for the hot ``Unknown`` employer; pairs are
deduplicated per company id (map-side) before they are named.  The market
itself is a scalar subquery: one array that Spark computes once a query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import missing_skills, pct

def company_skill_pairs(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Distinct ``(company_name, skill_name)`` over each company's jobs."""
    per_id = (
        jobs.select("job_id", "company_id")
        .join(job_skills.select("job_id", "skill_name"), "job_id")
        .select("company_id", "skill_name")
        .distinct()
    )
    named = per_id.join(companies.select("company_id", "company_name"), "company_id")
    return named.select("company_name", "skill_name").distinct()


def company_skill_sets(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """``(company_name, company_skills)`` for eligible companies, skills sorted."""
    pairs = company_skill_pairs(companies, jobs, job_skills)
    return pairs.groupBy("company_name").agg(
        F.array_sort(F.collect_set("skill_name")).alias("company_skills")
    )


def companies_with_skills(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Companies eligible for gap analysis, ascending."""
    pairs = company_skill_pairs(companies, jobs, job_skills)
    return pairs.select("company_name").distinct().orderBy("company_name")


def company_skills(
    companies: DataFrame, jobs: DataFrame, job_skills: DataFrame, company: str | None = None
) -> DataFrame:
    """Each company's distinct skills, sorted; ``company`` restricts to one name."""
    if company is not None:
        companies = companies.where(F.col("company_name") == F.lit(company))
        jobs = jobs.join(companies.select("company_id"), "company_id", "left_semi")
    pairs = company_skill_pairs(companies, jobs, job_skills)
    return pairs.orderBy("company_name", "skill_name")


def market_column(job_skills: DataFrame) -> Column:
    """The market: every distinct stored skill, sorted by code point."""
    return job_skills.agg(F.array_sort(F.collect_set("skill_name"))).scalar()


def skill_gap(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """For every eligible company, its skills and the market skills it lacks."""
    market = market_column(job_skills)
    sets = company_skill_sets(companies, jobs, job_skills)
    return sets.select(
        "company_name",
        "company_skills",
        missing_skills(market, F.col("company_skills")).alias("missing_skills"),
    )


def skill_gap_sizes(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Gap sizes per eligible company and the share of the market it covers."""
    market = market_column(job_skills)
    sets = company_skill_sets(companies, jobs, job_skills)
    n_skills = F.size("company_skills")
    n_missing = F.size(missing_skills(market, F.col("company_skills")))
    return sets.select(
        "company_name",
        n_skills.cast("int").alias("n_skills"),
        n_missing.cast("int").alias("n_missing"),
        F.size(market).cast("int").alias("n_market"),
        pct(n_skills, F.size(market)).alias("coverage_pct"),
    )
