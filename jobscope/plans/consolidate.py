"""Putting the store in order: one row per employer and job, missing values as NULL.

Loads compare company names exactly and never change stored rows, so spellings
of one employer pile up, and older loads left NaN where a value was missing.
Consolidation writes a new version of the store and switches to it when all its
tables are complete; a stop midway leaves the old version in use.  Where nothing
is left to do, nothing is written.

Beside its tables a version holds ``merged_ids`` (every company and job id merged
so far, with the id that stands for it now) and ``quarantined_jobs`` (jobs whose
company is not stored, with their skills).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.operators.clean import first_per_key
from jobscope.operators.employers import ranked_spellings
from jobscope.functions.missing import nan_to_null
from jobscope.schemas import JOBS_SCHEMA
from jobscope.session import materialise
from jobscope.sources.snapshots import read_or_none
from jobscope.sources.tables import Store

MERGED_SCHEMA = "table_name string, merged_id bigint, kept_id bigint"
QUARANTINE_SCHEMA = T.StructType([*JOBS_SCHEMA.fields]).add("skills", T.ArrayType(T.StringType()))

LEAKED = "NaN"
"""How older loads stored a missing location or category."""


def without_leaks(jobs: DataFrame) -> DataFrame:
    """Stored jobs with leaked missing values as NULL and the salary flags that follow from them."""
    low = nan_to_null(F.col("salary_min"))
    return jobs.withColumns(
        {
            "location": F.nullif("location", F.lit(LEAKED)),
            "category": F.nullif("category", F.lit(LEAKED)),
            "salary_min": low,
            "salary_max": nan_to_null(F.col("salary_max")),
            "has_salary_data": low.isNotNull(),
            "salary_is_predicted": F.when(low.isNotNull() | ~F.col("salary_is_predicted"), F.col("salary_is_predicted")),
        }
    )


def _merged(table: str, ids: DataFrame, old: str, new: str) -> DataFrame:
    return ids.where(F.col(old) != F.col(new)).select(F.lit(table).alias("table_name"), F.col(old).alias("merged_id"), F.col(new).alias("kept_id"))


def _with_earlier(merged: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """All merges so far; an id kept before and merged now leads to the id kept now."""
    if earlier is None:
        return merged
    now = merged.select("table_name", F.col("merged_id").alias("kept_id"), F.col("kept_id").alias("now"))
    moved = earlier.join(now, ["table_name", "kept_id"], "left")
    return moved.select("table_name", "merged_id", F.coalesce("now", "kept_id").alias("kept_id")).unionByName(merged)


def consolidate_store(store: Store) -> bool:
    """Merge employers and their jobs, clear leaked values and quarantine jobs without a company.

    Spellings with equal ``name_key`` are one employer under the name with most
    jobs (then the first by code point).  Its jobs with equal titles become one,
    with the attributes of the best-ranked spelling's and the skills of all.
    Returns whether a new version was published.
    """
    companies, jobs, job_skills = store.tables()
    spellings = materialise(ranked_spellings(companies, jobs))
    employed = jobs.join(spellings, "company_id")
    lost = jobs.join(spellings, "company_id", "left_anti")
    kept = first_per_key(employed, ["kept_id", "title"], ["place", "job_id"]).select("kept_id", "title", F.col("job_id").alias("kept_job"))
    job_ids = materialise(employed.select("job_id", "kept_id", "title").join(kept, ["kept_id", "title"]).select("job_id", "kept_job"))

    merged = materialise(_merged("companies", spellings, "company_id", "kept_id").unionByName(_merged("jobs", job_ids, "job_id", "kept_job")))
    if merged.isEmpty() and lost.isEmpty() and jobs.exceptAll(without_leaks(jobs)).isEmpty():
        return False

    draft = store.draft()
    draft.append("companies", spellings.where("company_id = kept_id").select("company_id", F.col("kept_name").alias("company_name")))
    first = employed.join(job_ids.where("job_id = kept_job"), "job_id", "left_semi")
    draft.append("jobs", without_leaks(first.withColumn("company_id", F.col("kept_id"))))
    moved = job_skills.join(job_ids, "job_id").select(F.col("kept_job").alias("job_id"), "skill_name")
    draft.append("job_skills", moved.distinct())

    earlier = read_or_none(store.spark, store.path("merged_ids"), MERGED_SCHEMA)
    _with_earlier(merged, earlier).write.parquet(draft.path("merged_ids"))
    skills = job_skills.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    quarantined = lost.join(skills, "job_id", "left").select(*QUARANTINE_SCHEMA.names)
    before = read_or_none(store.spark, store.path("quarantined_jobs"), QUARANTINE_SCHEMA)
    (quarantined if before is None else quarantined.unionByName(before)).write.parquet(draft.path("quarantined_jobs"))
    store.publish(draft)
    return True
