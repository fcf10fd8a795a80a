"""The cleaning stage with its quality reports.

Cleaning a snapshot always comes with its reports, so every later figure
can state its coverage: the column profile of the raw rows, the duplicate
report, the count of companies filled as ``Unknown`` and the salary
coverage.  The profile and one per-snapshot count table (a single
keys-only shuffle) are written; the other reports are projections of the
written counts.  The clean rows are written as one snapshot folder per
``snapshot_id``; the reports, a few rows for each snapshot, are written
beside them as one table each, so their files do not grow in number with
the snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from jobscope.operators.clean import clean_postings
from jobscope.operators.quality import (
    duplicate_report,
    missing_company_report,
    profile_columns,
    salary_report,
    snapshot_counts,
)
from jobscope.schemas import CLEAN_POSTING_SCHEMA
from jobscope.sources.snapshots import write_snapshots

REPORTS = ("profile", "duplicates", "missing_company", "salary_coverage")

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "snapshot_id",
            "raw_rows",
            "clean_rows",
            "missing_company",
            "with_salary",
            "untitled",
        )
    ]
)
"""The per-snapshot count table the cleaning reports are derived from."""


@dataclass
class CleanStageResult:
    clean: DataFrame
    reports: dict[str, DataFrame]


def read_snapshots(schema: T.StructType, spark: SparkSession, path: str) -> DataFrame:
    """Read written snapshots with the columns of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def run_clean_stage(raw: DataFrame, vocabulary: Sequence[str], workdir: str) -> CleanStageResult:
    """Clean ``raw``; write the clean snapshots, the profile and the counts under the new folder ``workdir``."""
    spark = raw.sparkSession
    profile = profile_columns(raw)
    profile.write.parquet(f"{workdir}/reports/profile")
    snapshot_counts(raw).write.parquet(f"{workdir}/reports/counts")
    counts = read_snapshots(COUNTS_SCHEMA, spark, f"{workdir}/reports/counts")
    reports = {
        "profile": read_snapshots(profile.schema, spark, f"{workdir}/reports/profile"),
        "duplicates": duplicate_report(counts),
        "missing_company": missing_company_report(counts),
        "salary_coverage": salary_report(counts),
    }
    write_snapshots(clean_postings(raw, vocabulary), f"{workdir}/clean")
    clean = read_snapshots(CLEAN_POSTING_SCHEMA, spark, f"{workdir}/clean")
    return CleanStageResult(clean=clean, reports=reports)
