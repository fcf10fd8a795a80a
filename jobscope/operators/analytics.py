"""Market figures over the stored ``companies``, ``jobs`` and ``job_skills``.

Stored text is compared exactly as stored.  Counts are pre-aggregated on
the fact side before any join to a dimension, so a hot key (the
``Unknown`` employer, a staffing agency) collapses map-side instead of
flooding one join task.  Several one-row figures are combined by a union
and a single aggregate, not by joining one-row tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import COUNTRY_LOCATION, UNKNOWN_CATEGORY, is_city, pct
from jobscope.operators.clean import dedup_postings, fill_unknown_company
from jobscope.operators.ranking import top_k, top_k_per_group
from jobscope.functions.skills import explode_skills_column, with_skills


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in out.columns])


def kpi_totals(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows of ``jobs`` and of ``companies``, the ``Unknown`` company included."""
    return one_row(
        jobs.agg(F.count(F.lit(1)).alias("total_jobs")),
        companies.agg(F.count(F.lit(1)).alias("total_companies")),
    ).select("total_jobs", "total_companies")


def top_skills(job_skills: DataFrame, k: int = 10) -> DataFrame:
    """Skills ranked by the number of jobs that list them."""
    counts = job_skills.groupBy("skill_name").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, "mentions", "skill_name", k).select("rank", "skill_name", "mentions")


def top_cities(jobs: DataFrame, k: int = 10, country: str = COUNTRY_LOCATION) -> DataFrame:
    """Cities ranked by stored job count; missing and country-level left out."""
    counts = (
        jobs.where(is_city(F.col("location"), country))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    return top_k(counts, "job_count", "location", k).select("rank", "location", "job_count")


def jobs_per_company(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """``(company_name, job_count)``: jobs counted per id first, then named."""
    per_id = jobs.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(companies.select("company_id", "company_name"), "company_id", "inner")
    return named.groupBy("company_name").agg(F.sum("n").cast("bigint").alias("job_count"))


def top_companies(companies: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """Employers ranked by stored job count; ``Unknown`` competes like any name."""
    counts = jobs_per_company(companies, jobs)
    return top_k(counts, "job_count", "company_name", k).select("rank", "company_name", "job_count")


def jobs_by_category(jobs: DataFrame) -> DataFrame:
    """Jobs per category, NULL and ``Unknown`` as separate groups, no limit."""
    return (
        jobs.groupBy("category")
        .agg(F.count(F.lit(1)).alias("job_count"))
        .orderBy(F.col("job_count").desc(), F.col("category").asc_nulls_last())
    )


def filter_cities(jobs: DataFrame, country: str = COUNTRY_LOCATION) -> DataFrame:
    """Stored jobs with a real city: ``(job_id, location)``."""
    return jobs.where(is_city(F.col("location"), country)).select("job_id", "location")


def list_cities(jobs: DataFrame, country: str = COUNTRY_LOCATION) -> DataFrame:
    """Distinct city locations, ascending, for a city picker."""
    return filter_cities(jobs, country).select("location").distinct().orderBy("location")


def jobs_by_city(companies: DataFrame, jobs: DataFrame, city: str = "Berlin") -> DataFrame:
    """Title, company and category of the jobs at exactly ``city``."""
    at_city = jobs.where(F.col("location") == F.lit(city)).select("title", "company_id", "category")
    named = at_city.join(companies.select("company_id", "company_name"), "company_id", "inner")
    return named.select("title", "company_name", "category")


def city_job_count(companies: DataFrame, jobs: DataFrame, city: str = "Berlin") -> DataFrame:
    """Number of rows ``jobs_by_city`` lists for ``city``; 0 when none."""
    return jobs_by_city(companies, jobs, city).agg(F.count(F.lit(1)).alias("job_count")).select(
        F.lit(city).alias("city"), "job_count"
    )


def market_skills(job_skills: DataFrame) -> DataFrame:
    """Every skill detected in at least one stored job, ascending."""
    return job_skills.select("skill_name").distinct().orderBy("skill_name")


def date_span(jobs: DataFrame) -> DataFrame:
    """Earliest and latest posting date and the number of distinct dates."""
    return jobs.agg(
        F.min("created_date").alias("min_date"),
        F.max("created_date").alias("max_date"),
        F.count_distinct("created_date").alias("distinct_dates"),
    )


def daily_counts(jobs: DataFrame) -> DataFrame:
    """Jobs per posting date, ascending, NULL dates last."""
    return (
        jobs.groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("job_count"))
        .orderBy(F.col("created_date").asc_nulls_last())
    )


def category_coverage(jobs: DataFrame, unknown: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Share of jobs in the source's ``Unknown`` category, NULL count beside it."""
    counts = jobs.agg(
        F.count_if(F.col("category") == F.lit(unknown)).alias("unknown_jobs"),
        F.count_if(F.col("category").isNull()).alias("null_jobs"),
        F.count(F.lit(1)).alias("total_jobs"),
    )
    return counts.withColumn("unknown_pct", pct(F.col("unknown_jobs"), F.col("total_jobs")))


def _skilled_jobs(job_skills: DataFrame) -> DataFrame:
    return job_skills.select("job_id").distinct().withColumn("__skilled", F.lit(True))


def _jobs_with_skill_flag(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    return jobs.join(_skilled_jobs(job_skills), "job_id", "left")


def skill_detection_rate(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Share of stored jobs with at least one detected skill."""
    flagged = _jobs_with_skill_flag(jobs.select("job_id"), job_skills)
    counts = flagged.agg(
        F.count_if(F.col("__skilled").isNotNull()).alias("jobs_with_skill"),
        F.count(F.lit(1)).alias("total_jobs"),
    )
    return counts.withColumn("detection_pct", pct(F.col("jobs_with_skill"), F.col("total_jobs")))


def eligible_company_ids(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Company ids with at least one job that has a skill."""
    skilled = jobs.select("job_id", "company_id").join(
        job_skills.select("job_id"), "job_id", "left_semi"
    )
    return skilled.select("company_id").where(F.col("company_id").isNotNull()).distinct()


def _company_eligibility(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    eligible = eligible_company_ids(jobs, job_skills).withColumn("__eligible", F.lit(True))
    return companies.select("company_id").join(eligible, "company_id", "left").agg(
        F.count_if(F.col("__eligible").isNotNull()).alias("eligible_companies"),
        F.count(F.lit(1)).alias("total_companies"),
    )


def gap_coverage(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Share of stored companies eligible for skill-gap analysis."""
    counts = _company_eligibility(companies, jobs, job_skills)
    return counts.withColumn(
        "coverage_pct", pct(F.col("eligible_companies"), F.col("total_companies"))
    )


def dashboard_figures(
    companies: DataFrame, jobs: DataFrame, job_skills: DataFrame, unknown: str = UNKNOWN_CATEGORY
) -> DataFrame:
    """One-row market overview: every headline figure with its coverage."""
    flagged = _jobs_with_skill_flag(
        jobs.select("job_id", "category", "has_salary_data", "created_date"), job_skills
    )
    job_figures = flagged.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("__skilled").isNotNull()).alias("skill_jobs"),
        F.count_if(F.col("category") == F.lit(unknown)).alias("unknown_category_jobs"),
        F.count_if(F.col("category").isNull()).alias("null_category_jobs"),
        F.count_if(F.col("has_salary_data")).alias("salary_jobs"),
        F.min("created_date").alias("min_date"),
        F.max("created_date").alias("max_date"),
        F.count_distinct("created_date").alias("distinct_dates"),
    )
    company_figures = _company_eligibility(companies, jobs, job_skills).select(
        "total_companies", F.col("eligible_companies").alias("gap_companies")
    )
    row = one_row(job_figures, company_figures)
    return row.select(
        "total_jobs",
        "total_companies",
        "skill_jobs",
        pct(F.col("skill_jobs"), F.col("total_jobs")).alias("skill_pct"),
        "unknown_category_jobs",
        "null_category_jobs",
        pct(F.col("unknown_category_jobs"), F.col("total_jobs")).alias("unknown_category_pct"),
        "salary_jobs",
        pct(F.col("salary_jobs"), F.col("total_jobs")).alias("salary_pct"),
        "gap_companies",
        pct(F.col("gap_companies"), F.col("total_companies")).alias("gap_pct"),
        "min_date",
        "max_date",
        "distinct_dates",
    )


def _skill_counts_by(jobs: DataFrame, job_skills: DataFrame, group: str) -> DataFrame:
    pairs = jobs.select("job_id", group).join(job_skills.select("job_id", "skill_name"), "job_id")
    return pairs.groupBy(group, "skill_name").agg(F.count(F.lit(1)).alias("job_count"))


def top_skills_by_category(jobs: DataFrame, job_skills: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` skills within each stored category, NULL and ``Unknown`` included."""
    counts = _skill_counts_by(jobs, job_skills, "category")
    return top_k_per_group(counts, ["category"], "job_count", "skill_name", k).select(
        "category", "rank", "skill_name", "job_count"
    )


def top_skills_by_city(
    jobs: DataFrame, job_skills: DataFrame, k: int = 10, country: str = COUNTRY_LOCATION
) -> DataFrame:
    """Top ``k`` skills within each city of the stored jobs."""
    in_city = jobs.where(is_city(F.col("location"), country))
    counts = _skill_counts_by(in_city, job_skills, "location")
    return top_k_per_group(counts, ["location"], "job_count", "skill_name", k).select(
        "location", "rank", "skill_name", "job_count"
    )


def posting_top_skills(raw: DataFrame, vocabulary: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` skills straight from raw postings, without the store.

    A skill's mentions are the distinct ``(title, company)`` pairs with a
    clean row listing it; clean rows are deduplicated first, so a dropped
    duplicate's skills do not count.
    """
    clean = fill_unknown_company(dedup_postings(raw)).where(F.col("title").isNotNull())
    tagged = with_skills(clean.select("title", "company", "description"), vocabulary)
    pairs = tagged.select("title", "company", explode_skills_column(F.col("extracted_skills")))
    counts = pairs.where(F.col("skill_name").isNotNull()).distinct().groupBy("skill_name").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, "mentions", "skill_name", k).select("rank", "skill_name", "mentions")


def salary_bands_by_city(jobs: DataFrame, country: str = COUNTRY_LOCATION) -> DataFrame:
    """Salary range per city, always beside the share of jobs that carry one.

    A job counts as salaried when ``has_salary_data`` is true and its lower
    bound is a number (NULL and NaN left out); the bounds are averaged over
    those jobs.  Salary figures from a thin sample mislead, so every city
    row reports ``salary_jobs`` and ``salary_pct`` next to the amounts.
    """
    in_city = jobs.where(is_city(F.col("location"), country))
    low = F.when(~F.isnan("salary_min"), F.col("salary_min"))
    high = F.when(~F.isnan("salary_max"), F.col("salary_max"))
    salaried = F.col("has_salary_data") & low.isNotNull()
    per_city = in_city.groupBy("location").agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(salaried).alias("salary_jobs"),
        F.min(F.when(salaried, low)).alias("min_salary"),
        F.max(F.when(salaried, high)).alias("max_salary"),
        F.avg(F.when(salaried, low)).alias("avg_salary_min"),
        F.avg(F.when(salaried, high)).alias("avg_salary_max"),
    )
    return per_city.select(
        "location",
        "total_jobs",
        "salary_jobs",
        pct(F.col("salary_jobs"), F.col("total_jobs")).alias("salary_pct"),
        "min_salary",
        "max_salary",
        "avg_salary_min",
        "avg_salary_max",
    )
