"""Merging clean postings into the stored ``companies``, ``jobs`` and
``job_skills`` tables.

The store is insert-only.  A job is identified by ``(title, company)``
without location: the first clean row of a key (by ``snapshot_id``, then
``ingest_seq``) gives the job its attributes, and every clean row of the
key contributes its skills.  Stored rows never change.

Loading snapshots one after another in ``snapshot_id`` order is the same
as one set-wise pass in which each new company, job and skill pair belongs
to the first snapshot that mentions it, so every figure here is a join or
an aggregate over all snapshots at once; no loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import numeric_flag, written_date
from jobscope.functions.skills import explode_skills_column
from jobscope.operators.clean import first_per_key

JOB_KEY = ("title", "company")
"""A clean row's job key; location is deliberately not part of it."""

JOB_ATTRIBUTES = (
    "location",
    "salary_min",
    "salary_max",
    "has_salary_data",
    "salary_is_predicted",
    "created_date",
    "category",
)


def conform_job_columns(clean: DataFrame) -> DataFrame:
    """Clean rows cast to the stored job columns; description dropped."""
    return clean.select(
        "ingest_seq",
        "title",
        "location",
        "salary_min",
        "salary_max",
        "has_salary_data",
        numeric_flag(F.col("salary_is_predicted")).alias("salary_is_predicted"),
        written_date(F.col("created")).alias("created_date"),
        "category",
    )


def titled(clean: DataFrame) -> DataFrame:
    """Clean rows that can become jobs."""
    return clean.where(F.col("title").isNotNull())


def rejected_postings(clean: DataFrame) -> DataFrame:
    """Clean rows without a title; they add no job and no skills."""
    return clean.where(F.col("title").isNull()).select(
        "ingest_seq", "snapshot_id", "company", "location", F.lit("missing_title").alias("reason")
    )


def company_ids_by_name(companies: DataFrame) -> DataFrame:
    """``(company, company_id)``: the smallest stored id of each exact name."""
    return companies.groupBy(F.col("company_name").alias("company")).agg(
        F.min("company_id").alias("company_id")
    )


def stored_job_keys(
    companies: DataFrame, jobs: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """``(title, company, job_id)``: the smallest job id of each stored key.

    ``wanted`` (rows with ``title`` and ``company``) restricts the lookup to
    keys a load can touch: semi-joins on the distinct titles and companies
    of the delta cut the stored rows before the name join and aggregate,
    so a small load does not shuffle the whole store.
    """
    named_companies = companies.select("company_id", F.col("company_name").alias("company"))
    job_rows = jobs.select("job_id", "title", "company_id")
    if wanted is not None:
        titles = wanted.select("title").where(F.col("title").isNotNull()).distinct()
        names = wanted.select("company").where(F.col("company").isNotNull()).distinct()
        named_companies = named_companies.join(names, "company", "left_semi")
        job_rows = job_rows.join(titles, "title", "left_semi")
    named = job_rows.join(named_companies, "company_id")
    return named.groupBy(*JOB_KEY).agg(F.min("job_id").alias("job_id"))


def resolve_company_ids(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Each clean row with the stored id of its exact company name, or NULL."""
    ids = company_ids_by_name(companies)
    return clean.select("ingest_seq", "company").join(ids, "company", "left").select(
        "ingest_seq", "company", F.col("company_id").alias("stored_company_id")
    )


def new_company_names(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean company names not yet stored, with the first snapshot naming them."""
    names = clean.groupBy("company").agg(F.min("snapshot_id").alias("first_snapshot"))
    stored = companies.select(F.col("company_name").alias("company"))
    return names.join(stored, "company", "left_anti")


def upsert_companies(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """The final companies: stored rows unchanged plus every new clean name."""
    new = new_company_names(clean, companies).select(
        F.col("company").alias("company_name"), F.lit(True).alias("is_new")
    )
    return companies.select("company_name", F.lit(False).alias("is_new")).unionByName(new)


def first_rows_per_key(clean: DataFrame) -> DataFrame:
    """The first titled clean row of each job key, by snapshot then sequence."""
    return first_per_key(titled(clean), JOB_KEY, ["snapshot_id", "ingest_seq"])


def insert_new_jobs_full(clean: DataFrame, companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """New jobs with all stored attributes, ``source_seq`` and ``first_snapshot``.

    The first row per key is taken before the anti-join, so a key with a
    large share of the rows is cut to one row per map task early.
    """
    first = first_rows_per_key(clean)
    new = first.join(stored_job_keys(companies, jobs, clean), list(JOB_KEY), "left_anti")
    conformed = new.select(
        "company",
        "title",
        F.col("ingest_seq").alias("source_seq"),
        F.col("snapshot_id").alias("first_snapshot"),
        "location",
        "salary_min",
        "salary_max",
        "has_salary_data",
        numeric_flag(F.col("salary_is_predicted")).alias("salary_is_predicted"),
        written_date(F.col("created")).alias("created_date"),
        "category",
    )
    return conformed


def insert_new_jobs(clean: DataFrame, companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per unseen job key: its first row's sequence, location and category."""
    return insert_new_jobs_full(clean, companies, jobs).select(
        F.col("company").alias("company_name"), "title", "source_seq", "location", "category"
    )


def resolve_job_ids(clean: DataFrame, companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every titled clean row mapped to its key's stored job or its key's first row."""
    first = first_rows_per_key(clean).select(*JOB_KEY, F.col("ingest_seq").alias("__first"))
    keys = first.join(stored_job_keys(companies, jobs, clean), list(JOB_KEY), "left").select(
        *JOB_KEY,
        F.col("job_id").alias("stored_job_id"),
        F.when(F.col("job_id").isNull(), F.col("__first")).alias("owner_seq"),
    )
    rows = titled(clean).select("ingest_seq", *JOB_KEY)
    return rows.join(keys, list(JOB_KEY), "left").select("ingest_seq", "stored_job_id", "owner_seq")


def skill_pairs(clean: DataFrame) -> DataFrame:
    """Distinct ``(title, company, skill_name)`` with the first snapshot naming it."""
    exploded = titled(clean).select(
        *JOB_KEY, "snapshot_id", explode_skills_column(F.col("extracted_skills"))
    )
    return exploded.where(F.col("skill_name").isNotNull()).groupBy(*JOB_KEY, "skill_name").agg(
        F.min("snapshot_id").alias("first_snapshot")
    )


def new_skill_pairs(
    clean: DataFrame, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Contributed pairs not already stored for the key's stored job.

    ``job_id`` is the stored job of the key, NULL for a key that is new.
    """
    keys = stored_job_keys(companies, jobs, clean)
    pairs = skill_pairs(clean).join(keys, list(JOB_KEY), "left")
    stored = job_skills.select("job_id", "skill_name").join(keys.select("job_id"), "job_id", "left_semi")
    return pairs.join(stored, ["job_id", "skill_name"], "left_anti")


def insert_job_skills(
    clean: DataFrame, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """``(company_name, title, skill_name)`` pairs a load adds."""
    return new_skill_pairs(clean, companies, jobs, job_skills).select(
        F.col("company").alias("company_name"), "title", "skill_name"
    )


def summarise_load(clean: DataFrame, new_names: DataFrame, new_jobs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Per snapshot: input figures of the load and the rows it really adds.

    The last three tables are what the load adds, each row with its
    ``first_snapshot``.  ``companies``, ``jobs`` and ``skills`` are the classic
    load figures (distinct names, titled rows, attempted skill inserts); the
    ``*_inserted`` counts assume every earlier snapshot was loaded first.
    """
    out = clean.groupBy("snapshot_id").agg(
        F.count_distinct("company").alias("companies"),
        F.count_if(F.col("title").isNotNull()).alias("jobs"),
        F.coalesce(
            F.sum(F.when(F.col("title").isNotNull(), F.size("extracted_skills"))), F.lit(0)
        ).cast("bigint").alias("skills"),
        F.count_if(F.col("title").isNull()).alias("rejected"),
    )
    added = {"companies_inserted": new_names, "jobs_inserted": new_jobs, "skills_inserted": new_pairs}
    for name, rows in added.items():
        counts = rows.groupBy(F.col("first_snapshot").alias("snapshot_id")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "snapshot_id", "left")
    return out.fillna(0, list(added))


def load_summary(
    clean: DataFrame, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """The summary of a load that has not run yet; see ``summarise_load``."""
    return summarise_load(
        clean,
        new_company_names(clean, companies),
        insert_new_jobs_full(clean, companies, jobs),
        new_skill_pairs(clean, companies, jobs, job_skills),
    )


def final_job_view(
    companies: DataFrame, jobs: DataFrame, job_skills: DataFrame, keep_id: bool = False
) -> DataFrame:
    """One row per stored job: employer name, attributes and sorted skills."""
    skills = job_skills.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    named = jobs.join(companies.select("company_id", "company_name"), "company_id", "left")
    with_skills = named.join(skills, "job_id", "left")
    return with_skills.select(
        *(["job_id"] if keep_id else []),
        "company_name",
        "title",
        *JOB_ATTRIBUTES,
        F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
    )


def merged_job_view(
    clean: DataFrame, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """The final job rows a load would leave, computed without writing.

    Stored jobs keep their attributes and gain the new pairs of their key;
    new jobs take their first row's attributes and all pairs of their key.
    """
    empty = F.array().cast("array<string>")
    new_pairs = new_skill_pairs(clean, companies, jobs, job_skills)
    to_stored = new_pairs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.collect_set("skill_name").alias("__added")
    )
    to_new = new_pairs.where(F.col("job_id").isNull()).groupBy(*JOB_KEY).agg(
        F.collect_set("skill_name").alias("__added")
    )
    stored_view = final_job_view(companies, jobs, job_skills, keep_id=True).join(
        to_stored, "job_id", "left"
    )
    new_view = insert_new_jobs_full(clean, companies, jobs).join(to_new, list(JOB_KEY), "left")
    stored_rows = stored_view.select(
        "company_name",
        "title",
        *JOB_ATTRIBUTES,
        F.array_sort(F.array_union("skills", F.coalesce(F.col("__added"), empty))).alias("skills"),
    )
    new_rows = new_view.select(
        F.col("company").alias("company_name"),
        "title",
        *JOB_ATTRIBUTES,
        F.array_sort(F.coalesce(F.col("__added"), empty)).alias("skills"),
    )
    return stored_rows.unionByName(new_rows)
