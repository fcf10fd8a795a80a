"""Fixed schemas of every table the package reads or writes.

Reading with an explicit schema avoids inference passes over the data and
keeps column types stable across snapshots.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TEXT_COLUMNS = (
    "title",
    "company",
    "location",
    "salary_is_predicted",
    "created",
    "category",
    "description",
)
"""Text columns of a raw posting; missing tokens are recognised in these."""

SALARY_COLUMNS = ("salary_min", "salary_max")

RAW_COLUMNS = (
    "title",
    "company",
    "location",
    "salary_min",
    "salary_max",
    "salary_is_predicted",
    "created",
    "category",
    "description",
)
"""The nine flat columns of a delivered posting, in delivery order."""

POSTING_STRUCT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("location", T.StructType([T.StructField("display_name", T.StringType())])),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("salary_is_predicted", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("category", T.StructType([T.StructField("label", T.StringType())])),
        T.StructField("description", T.StringType()),
    ]
)
"""One posting as the search API nests it inside a result page."""

RESULT_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("search", T.StringType()),
        T.StructField("search_index", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("results", T.ArrayType(POSTING_STRUCT)),
    ]
)
"""A landed result-page file: the envelope of one API page and its postings."""

RAW_POSTING_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("salary_is_predicted", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
"""A flat raw posting; ``ingest_seq`` is the delivery order within a snapshot."""

CLEAN_POSTING_SCHEMA = T.StructType(
    list(RAW_POSTING_SCHEMA.fields)
    + [
        T.StructField("has_salary_data", T.BooleanType()),
        T.StructField("extracted_skills", T.ArrayType(T.StringType())),
    ]
)
"""A cleaned posting: raw columns plus the salary flag and the skill list."""

COMPANIES_SCHEMA = T.StructType(
    [
        T.StructField("company_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
    ]
)

JOBS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary_min", T.DoubleType()),
        T.StructField("salary_max", T.DoubleType()),
        T.StructField("has_salary_data", T.BooleanType()),
        T.StructField("salary_is_predicted", T.BooleanType()),
        T.StructField("created_date", T.DateType()),
        T.StructField("category", T.StringType()),
    ]
)

JOB_SKILLS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("skill_name", T.StringType()),
    ]
)

JOB_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("first_snapshot", T.LongType()),
    ]
)
"""The collection run that first loaded each stored job."""

SKILL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_order", T.IntegerType()),
        T.StructField("skill_name", T.StringType()),
        T.StructField("is_default", T.BooleanType()),
    ]
)

STORE_SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "job_skills": JOB_SKILLS_SCHEMA,
}
"""The three stored tables, in the order a load appends to them."""
