"""Quality reports on hand-made stores with planted problems."""

from __future__ import annotations

import math

from jobscope.operators import analytics as A
from jobscope.operators import quality as Q
from jobscope.schemas import COMPANIES_SCHEMA, JOB_SKILLS_SCHEMA, JOBS_SCHEMA, RAW_POSTING_SCHEMA

NAN = float("nan")


def store(spark):
    # Made-up store rows with every kind of violation planted once or twice.
    companies = spark.createDataFrame(
        [(1, "Acme"), (1, "Acme GmbH"), (2, None), (3, "Beta"), (4, "Beta"), (None, "Gamma")],
        COMPANIES_SCHEMA,
    )
    jobs = spark.createDataFrame(
        [
            (10, "Dev", 1, "NaN", NAN, 5.0, False, True, None, "NaN"),
            (10, None, 9, "Berlin", None, NAN, True, True, None, "Unknown"),
            (11, "Ops", None, None, 1.0, 2.0, None, True, None, None),
        ],
        JOBS_SCHEMA,
    )
    skills = spark.createDataFrame(
        [(10, "SQL"), (10, "SQL"), (12, "Python"), (11, None)], JOB_SKILLS_SCHEMA
    )
    return companies, jobs, skills


def test_constraint_violations(spark):
    got = {r["constraint_name"]: r["violations"] for r in Q.check_constraints(*store(spark)).collect()}
    assert got == {
        "companies_pk": 3,  # two rows share id 1, one id is NULL
        "jobs_pk": 2,
        "job_skills_pk": 3,  # a repeated pair and a NULL skill
        "companies_name_unique": 3,  # Beta twice and one NULL name
        "companies_name_not_null": 1,
        "jobs_title_not_null": 1,
        "job_skills_skill_not_null": 1,
        "jobs_company_fk": 1,  # company 9 does not exist; NULL is no reference
        "job_skills_job_fk": 1,  # job 12 does not exist
    }


def test_stored_value_audit(spark):
    _, jobs, _ = store(spark)
    got = {r["check_name"]: (r["rows"], r["total_jobs"]) for r in Q.stored_value_audit(jobs).collect()}
    assert got == {
        "location_nan_text": (1, 3),
        "category_nan_text": (1, 3),
        "salary_min_nan": (1, 3),
        "salary_max_nan": (1, 3),
        "predicted_without_flag": (1, 3),
    }


def test_coverage_on_empty_store(spark):
    companies = spark.createDataFrame([], COMPANIES_SCHEMA)
    jobs = spark.createDataFrame([], JOBS_SCHEMA)
    skills = spark.createDataFrame([], JOB_SKILLS_SCHEMA)
    [row] = A.dashboard_figures(companies, jobs, skills).collect()
    assert row["total_jobs"] == 0 and row["skill_pct"] is None and row["gap_pct"] is None
    assert row["min_date"] is None and row["distinct_dates"] == 0
    [span] = A.date_span(jobs).collect()
    assert (span["min_date"], span["max_date"], span["distinct_dates"]) == (None, None, 0)
    [cat] = A.category_coverage(jobs).collect()
    assert cat["unknown_pct"] is None
    assert A.top_skills(skills).count() == 0


def test_quality_reports_on_missing_tokens(spark):
    # Made-up raw rows: every text value a missing token, salaries NaN.
    rows = [
        (1, 3, "NA", "null", "", NAN, NAN, "None", "nan", "#N/A", "N/A"),
        (2, 3, "NA", "NULL", "<NA>", 0.0, None, "0", "2026-01-01", "IT", "Python"),
    ]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    profile = {r["column_name"]: (r["non_null"], r["nulls"]) for r in Q.profile_columns(raw).collect()}
    assert profile["title"] == (0, 2) and profile["company"] == (0, 2) and profile["location"] == (0, 2)
    assert profile["salary_min"] == (1, 1) and profile["salary_max"] == (0, 2)
    [dup] = Q.duplicate_stats(raw).collect()
    assert (dup["rows_before"], dup["rows_after"], dup["removed"]) == (2, 1, 1)
    assert math.isclose(dup["removed_pct"], 50.0)
    [sal] = Q.salary_coverage(raw).collect()
    assert (sal["with_salary"], sal["clean_rows"]) == (0, 1)
    [quality] = Q.snapshot_quality(raw, ["Python"]).collect()
    assert (quality["missing_company"], quality["untitled"], quality["with_skill"]) == (1, 1, 0)


def test_rankings_break_ties_by_code_point_with_null_last(spark):
    from jobscope.operators.ranking import top_k, top_k_per_group

    counts = spark.createDataFrame(
        [("b", 3), ("a", 3), (None, 3), ("B", 3), ("é", 5), (".NET", 1)], "name string, n bigint"
    )
    rows = [(r["rank"], r["name"], r["n"]) for r in top_k(counts, "n", "name", 4).collect()]
    assert rows == [(1, "é", 5), (2, "B", 3), (3, "a", 3), (4, "b", 3)]
    assert top_k(counts, "n", "name", 10).count() == 6
    grouped = spark.createDataFrame([("x", "a", 2), ("x", "b", 2), ("y", "c", 1)], "g string, name string, n bigint")
    got = {(r["g"], r["rank"], r["name"]) for r in top_k_per_group(grouped, ["g"], "n", "name", 1).collect()}
    assert got == {("x", 1, "a"), ("y", 1, "c")}
