"""Data-quality reports: every headline figure comes with the share of the
data that supports it.

The per-snapshot reports avoid moving whole postings: a clean row is the
first row of its ``(snapshot_id, title, company, location)`` group, so
counting groups (with a partial, map-side aggregate) answers "how many
clean rows", and ``min_by(…, ingest_seq)`` picks the first row's flags
without a window over full rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import pct
from jobscope.functions.missing import normalise_missing
from jobscope.functions.skills import has_any_skill, with_skills
from jobscope.operators.clean import DEDUP_KEYS, dedup_postings
from jobscope.schemas import RAW_COLUMNS


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per snapshot and raw column: type, non-null and null counts, total rows."""
    normal = normalise_missing(raw.select("snapshot_id", *RAW_COLUMNS))
    types = {f.name: f.dataType.simpleString() for f in normal.schema.fields}
    counts = normal.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(f"nn_{c}") for c in RAW_COLUMNS],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"nn_{c}").alias("non_null"),
            )
            for c in RAW_COLUMNS
        ]
    )
    return counts.select("snapshot_id", "total_rows", F.inline(rows)).select(
        "snapshot_id",
        "column_name",
        "data_type",
        "non_null",
        (F.col("total_rows") - F.col("non_null")).alias("nulls"),
        "total_rows",
    )


def _clean_groups(raw: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """One row per clean posting with the flags of its first raw row.

    Flags are computed per raw row before the shuffle, so only keys and
    booleans move.
    """
    normal = normalise_missing(raw.select("ingest_seq", "snapshot_id", *RAW_COLUMNS))
    flags = [
        F.col("ingest_seq"),
        F.col("snapshot_id"),
        *[F.col(k) for k in DEDUP_KEYS],
        F.col("salary_min").isNotNull().alias("has_salary"),
    ]
    if vocabulary is not None:
        normal = normal.withColumn("__text_lc", F.lower("description"))
        flags.append(has_any_skill(F.col("__text_lc"), vocabulary).alias("has_skill"))
    rows = normal.select(*flags)
    aggs = [
        F.count(F.lit(1)).alias("n_raw"),
        F.min_by("has_salary", "ingest_seq").alias("has_salary"),
    ]
    if vocabulary is not None:
        aggs.append(F.min_by("has_skill", "ingest_seq").alias("has_skill"))
    return rows.groupBy("snapshot_id", *DEDUP_KEYS).agg(*aggs)


def snapshot_counts(raw: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Per snapshot, every count the cleaning reports need, in one aggregate.

    One keys-only shuffle serves the duplicate report, the filled-company
    count, the salary coverage and (with a vocabulary) the skill coverage.
    """
    aggs = [
        F.sum("n_raw").cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("company").isNull()).alias("missing_company"),
        F.count_if("has_salary").alias("with_salary"),
        F.count_if(F.col("title").isNull()).alias("untitled"),
    ]
    if vocabulary is not None:
        aggs.append(F.count_if("has_skill").alias("with_skill"))
    return _clean_groups(raw, vocabulary).groupBy("snapshot_id").agg(*aggs)


def duplicate_report(counts: DataFrame) -> DataFrame:
    removed = F.col("raw_rows") - F.col("clean_rows")
    return counts.select(
        "snapshot_id",
        F.col("raw_rows").alias("rows_before"),
        F.col("clean_rows").alias("rows_after"),
        removed.alias("removed"),
        pct(removed, F.col("raw_rows")).alias("removed_pct"),
    )


def missing_company_report(counts: DataFrame) -> DataFrame:
    return counts.select("snapshot_id", "missing_company", "clean_rows")


def salary_report(counts: DataFrame) -> DataFrame:
    return counts.select(
        "snapshot_id",
        "with_salary",
        "clean_rows",
        pct(F.col("with_salary"), F.col("clean_rows")).alias("salary_pct"),
    )


def quality_report(counts: DataFrame) -> DataFrame:
    return counts.select(
        "snapshot_id",
        "raw_rows",
        "clean_rows",
        "missing_company",
        "with_salary",
        "with_skill",
        "untitled",
        pct(F.col("with_salary"), F.col("clean_rows")).alias("salary_pct"),
        pct(F.col("with_skill"), F.col("clean_rows")).alias("skill_pct"),
    )


def duplicate_stats(raw: DataFrame) -> DataFrame:
    """Rows before and after deduplication per snapshot, removed and removed %."""
    return duplicate_report(snapshot_counts(raw))


def missing_company_count(raw: DataFrame) -> DataFrame:
    """Clean rows per snapshot whose company is missing before the fill."""
    return missing_company_report(snapshot_counts(raw))


def salary_coverage(raw: DataFrame) -> DataFrame:
    """Clean rows with a salary out of all clean rows, per snapshot."""
    return salary_report(snapshot_counts(raw))


def snapshot_quality(raw: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """One quality row per snapshot: duplicates, fills, salary and skill coverage."""
    return quality_report(snapshot_counts(raw, vocabulary))


def preview_skills(raw: DataFrame, vocabulary: Sequence[str], n: int = 10) -> DataFrame:
    """Title and skills of the first ``n`` clean rows of each snapshot.

    Skills are tagged after the limit, so only ``n`` rows per snapshot run
    the matcher.
    """
    clean = dedup_postings(raw).select("snapshot_id", "ingest_seq", "title", "description")
    w = Window.partitionBy("snapshot_id").orderBy("ingest_seq")
    first = clean.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    tagged = with_skills(first, vocabulary)
    return tagged.select("snapshot_id", "rank", "ingest_seq", "title", "extracted_skills")


def approx_distinct_counts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct companies, titles, locations and pairs.

    One pass with mergeable sketches; the relative standard deviation
    ``rsd`` keeps estimates well inside 5% of the exact counts.
    """
    normal = normalise_missing(raw.select("title", "company", "location"))
    pair = F.when(
        F.col("title").isNotNull() & F.col("company").isNotNull(),
        F.struct("title", "company"),
    )
    return normal.agg(
        F.approx_count_distinct("company", rsd).cast("double").alias("companies_est"),
        F.approx_count_distinct("title", rsd).cast("double").alias("titles_est"),
        F.approx_count_distinct("location", rsd).cast("double").alias("locations_est"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs_est"),
    )


def stored_value_audit(jobs: DataFrame) -> DataFrame:
    """Stored jobs whose missing values leaked in as NaN or as the text NaN."""
    checks = [
        ("location_nan_text", F.col("location") == F.lit("NaN")),
        ("category_nan_text", F.col("category") == F.lit("NaN")),
        ("salary_min_nan", F.isnan("salary_min")),
        ("salary_max_nan", F.isnan("salary_max")),
        ("predicted_without_flag", F.col("salary_is_predicted") & ~F.col("has_salary_data")),
    ]
    counts = jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        *[F.count_if(cond).alias(name) for name, cond in checks],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows")) for name, _ in checks]
    )
    return counts.select(F.inline(rows), "total_jobs")


def _key_violations(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).count()
    return counted.agg(
        F.coalesce(
            F.sum(F.when(any_null | (F.col("count") > 1), F.col("count"))), F.lit(0)
        ).cast("bigint").alias("violations")
    ).select(F.lit(name).alias("constraint_name"), "violations")


def _null_violations(df: DataFrame, name: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations"
    )


def _fk_violations(df: DataFrame, name: str, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows that refer to no parent; references are counted per key first, so a frequent one is one row."""
    refs = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    return refs.join(keys, "__ref", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations"
    )


def check_constraints(companies: DataFrame, jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Violations of the store's key, unique, not-null and foreign-key rules."""
    parts = [
        _key_violations(companies, "companies_pk", ["company_id"]),
        _key_violations(jobs, "jobs_pk", ["job_id"]),
        _key_violations(job_skills, "job_skills_pk", ["job_id", "skill_name"]),
        _key_violations(companies, "companies_name_unique", ["company_name"]),
        _null_violations(companies, "companies_name_not_null", "company_name"),
        _null_violations(jobs, "jobs_title_not_null", "title"),
        _null_violations(job_skills, "job_skills_skill_not_null", "skill_name"),
        _fk_violations(jobs, "jobs_company_fk", "company_id", companies, "company_id"),
        _fk_violations(job_skills, "job_skills_job_fk", "job_id", jobs, "job_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
