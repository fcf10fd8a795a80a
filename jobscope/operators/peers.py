"""Upskilling priorities: which missing skills similar employers ask for most.

An employer is like another by the share of that employer's skills it also
has.  Pairs of employers are never formed: the likeness of all employers
that have both of two skills is summed first (one row per pair of skills),
and an employer's figures are sums of those rows over its own skills.
Employers with the same skills are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import missing_skills, pct
from jobscope.operators.gap import market_column


def employer_skill_sets(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """``(company_id, company_name, company_skills)`` of every company with a skill, skills sorted."""
    pairs = (
        jobs.select("job_id", "company_id")
        .join(job_skills.select("job_id", "skill_name"), "job_id")
        .select("company_id", "skill_name")
        .distinct()
    )
    sets = pairs.groupBy("company_id").agg(F.array_sort(F.collect_set("skill_name")).alias("company_skills"))
    named = sets.join(companies.select("company_id", "company_name"), "company_id")
    return named.select("company_id", "company_name", "company_skills").where(F.size("company_skills") > 0)


def upskilling_priorities(employers: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Every market skill an employer lacks, with its weight among similar employers.

    ``employers`` comes from ``employer_skill_sets`` and is read three times, so
    write it out first.  ``peer_pct`` is the likeness of the other employers that
    have the skill as a percentage of the likeness of all others, NULL when no
    other employer shares a skill; ``employers`` counts all that have the skill.
    """
    sets = employers.groupBy("company_skills").agg(F.count(F.lit(1)).alias("alike"))
    each = sets.select("company_skills", "alike", F.explode("company_skills").alias("skill"))
    both = each.select("alike", "skill", F.explode("company_skills").alias("other"), F.size("company_skills").alias("n"))
    shared = both.groupBy("skill", "other").agg(F.sum("alike").alias("employers"), F.sum(F.col("alike") / F.col("n")).alias("likeness"))

    own = F.col("skill") == F.col("other")
    sums = each.join(shared, "skill").groupBy("company_skills", "other").agg(
        F.sum("likeness").alias("likeness"),
        F.sum(F.when(own, F.col("likeness"))).alias("all_likeness"),
        F.sum(F.when(own, F.col("employers") - 1)).alias("shared_skills"),
    )
    # An employer is wholly like itself, so 1 of the likeness of all employers is its own.
    peers = sums.groupBy("company_skills").agg(
        F.map_from_entries(F.collect_list(F.struct("other", "likeness"))).alias("by_skill"),
        F.when(F.sum("shared_skills") > 0, F.sum("all_likeness") - 1).alias("others"),
    )
    lacking = employers.join(peers, "company_skills").select(
        "company_id",
        "company_name",
        "by_skill",
        "others",
        F.explode(missing_skills(market_column(job_skills), F.col("company_skills"))).alias("skill_name"),
    )
    counts = shared.where(own).select(F.col("skill").alias("skill_name"), "employers")
    return lacking.join(counts, "skill_name", "left").select(
        "company_id",
        "company_name",
        "skill_name",
        pct(F.coalesce(F.col("by_skill")[F.col("skill_name")], F.lit(0.0)), F.col("others")).alias("peer_pct"),
        F.coalesce("employers", F.lit(0)).alias("employers"),
    )
