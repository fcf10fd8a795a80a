"""Parquet tables: the input folders and the insert-only store.

A table lives at ``{folder}/{name}.parquet`` (a file or a folder of part
files).  The store keeps ``companies``, ``jobs`` and ``job_skills`` there;
readers always pass the fixed schema.

A load only appends to the store.  Work that changes stored rows writes all
tables anew into a version folder of its own and publishes it when complete,
so the tables switch together, a job stopped midway leaves the last version in
use, and earlier versions stay readable.  One job at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobscope.schemas import (
    JOB_LOADS_SCHEMA,
    JOB_SKILLS_SCHEMA,
    JOBS_SCHEMA,
    COMPANIES_SCHEMA,
    RAW_POSTING_SCHEMA,
    RESULT_PAGE_SCHEMA,
    SKILL_TERMS_SCHEMA,
    STORE_SCHEMAS,
)
from jobscope.sources.snapshots import read_or_none

TABLE_SCHEMAS: dict[str, StructType] = {
    "result_pages": RESULT_PAGE_SCHEMA,
    "raw_postings": RAW_POSTING_SCHEMA,
    "skill_terms": SKILL_TERMS_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "jobs": JOBS_SCHEMA,
    "job_skills": JOB_SKILLS_SCHEMA,
    "job_loads": JOB_LOADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its fixed schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


PUBLISHED_SCHEMA = "version string"

ADDED_KEYS = {"companies": ["company_id"], "jobs": ["job_id"], "job_skills": ["job_id", "skill_name"]}
"""What names a row that a load added, by table."""


class Store:
    """The stored ``companies``, ``jobs`` and ``job_skills`` under one folder."""

    TABLES = tuple(STORE_SCHEMAS)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _published(self) -> str | None:
        published = read_or_none(self.spark, f"{self.folder}/published", PUBLISHED_SCHEMA)
        return published.agg(F.max("version")).first()[0] if published is not None else None

    def path(self, name: str) -> str:
        """Where a table of the current version lies."""
        version = self._published()
        return table_path(f"{self.folder}/{version}" if version else self.folder, name)

    def draft(self) -> Store:
        """An empty new version; nobody reads it before it is published."""
        last = self._published()
        number = int(last.split("-")[1]) + 1 if last else 1
        return Store(self.spark, f"{self.folder}/version-{number:09d}-{uuid.uuid4().hex[:12]}")

    def publish(self, draft: Store) -> None:
        """Make a complete draft the current version."""
        row = self.spark.createDataFrame([(draft.folder.rpartition("/")[2],)], PUBLISHED_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")

    def added(self, name: str) -> DataFrame | None:
        """The rows of a table that recorded loads added: source, first run and key."""
        keys = [f for f in STORE_SCHEMAS[name].fields if f.name in ADDED_KEYS[name]]
        schema = StructType([*keys]).add("source", "string").add("first_snapshot", "long")
        return read_or_none(self.spark, self.path(f"added_{name}"), schema)

    def record_added(self, name: str, rows: DataFrame, source: str) -> None:
        """Record rows, with their ``first_snapshot``, as added by ``source``."""
        rows = rows.select(*ADDED_KEYS[name], F.lit(source).alias("source"), "first_snapshot")
        rows.write.mode("append").parquet(self.path(f"added_{name}"))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        """Create every missing table empty, with its schema."""
        for name in self.TABLES:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], STORE_SCHEMAS[name])
                empty.write.mode("ignore").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMAS[name]).parquet(self.path(name))

    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """``(companies, jobs, job_skills)`` as stored now."""
        return self.read("companies"), self.read("jobs"), self.read("job_skills")

    def append(self, name: str, rows: DataFrame) -> None:
        columns = [f.name for f in STORE_SCHEMAS[name].fields]
        rows.select(*columns).write.mode("append").parquet(self.path(name))

    def seed(self, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> None:
        """Initialise a new store with copies of the given tables.

        The store folder must not hold these tables yet; nothing is replaced.
        """
        for name, df in zip(self.TABLES, (companies, jobs, job_skills)):
            columns = [f.name for f in STORE_SCHEMAS[name].fields]
            df.select(*columns).write.mode("errorifexists").parquet(self.path(name))


def register_views(
    spark: SparkSession, companies: DataFrame, jobs: DataFrame, job_skills: DataFrame
) -> DataFrame:
    """Expose the stored tables to SQL under their names.

    Queries then bind values as parameters, e.g.
    ``spark.sql("SELECT * FROM jobs WHERE location = :city", args={"city": "Berlin"})``.
    Returns one row per table with its row count and column names.
    """
    parts = []
    for name, df in (("companies", companies), ("jobs", jobs), ("job_skills", job_skills)):
        df.createOrReplaceTempView(name)
        parts.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(",".join(df.columns)).alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL on registered views with bound named parameters."""
    return spark.sql(sql, args=params)
