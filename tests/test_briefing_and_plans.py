"""Briefing generation, sketches, and plan shape of the hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.functions.skills import vocabulary_from_terms
from jobscope.operators import briefing as B
from jobscope.operators import clean as C
from jobscope.operators import quality as Q
from jobscope.plans import reports as R
from jobscope.sources.tables import read_table
from oracle import data_root

# A made-up three-company store.
STORE_ROWS = {
    "companies": ([(1, "Acme"), (2, "Beta"), (3, "Idle")], "company_id bigint, company_name string"),
    "jobs": (
        [(10, "Analyst", 1), (11, "Engineer", 1), (12, "Dev", 2), (13, "Clerk", 3)],
        "job_id bigint, title string, company_id bigint",
    ),
    "job_skills": (
        [(10, "SQL"), (11, "Python"), (12, "SQL"), (12, "AWS")],
        "job_id bigint, skill_name string",
    ),
}


def store(spark):
    return tuple(spark.createDataFrame(*STORE_ROWS[n]) for n in ("companies", "jobs", "job_skills"))


def test_prompts_list_company_market_and_missing(spark):
    rows = {r["company_name"]: r for r in B.briefing_prompts(*store(spark)).collect()}
    assert set(rows) == {"Acme", "Beta"}
    assert rows["Acme"]["company_text"] == "Python, SQL"
    assert rows["Acme"]["market_text"] == "AWS, Python, SQL"
    assert rows["Acme"]["missing_text"] == "AWS"
    assert rows["Beta"]["missing_text"] == "Python"
    for section in ("Hiring focus", "Market comparison", "Recommendation", "Strategic risk", "180 words"):
        assert section in rows["Acme"]["prompt"]
    assert "Company: Acme" in rows["Acme"]["prompt"]


def test_full_coverage_text(spark):
    companies = spark.createDataFrame([(1, "Solo")], "company_id bigint, company_name string")
    jobs = spark.createDataFrame([(1, "Dev", 1)], "job_id bigint, title string, company_id bigint")
    skills = spark.createDataFrame([(1, "SQL")], "job_id bigint, skill_name string")
    [row] = B.briefing_prompts(companies, jobs, skills).collect()
    assert row["missing_text"] == "None — full coverage"


def briefings(prompts, path, *args):
    return {r["company_name"]: (r["briefing"], r["error"]) for r in B.generate_briefings(prompts, path, *args).collect()}


def test_unchanged_companies_are_not_asked_again(spark, workdir):
    def must_not_run(prompt):
        raise AssertionError("asked twice")

    path = f"{workdir}/briefings"
    prompts = B.briefing_prompts(*store(spark))
    first = briefings(prompts, path, lambda p: f"  answer {len(p)}  ", 2)
    assert set(first) == {"Acme", "Beta"} and all(t.startswith("answer") and t == t.strip() and e is None for t, e in first.values())
    assert briefings(prompts, path, must_not_run) == first
    # The prompt's wording is no input; a company's skills are.
    reworded = prompts.withColumn("prompt", F.concat("prompt", F.lit("!")))
    assert briefings(reworded, path, must_not_run) == first
    grown = reworded.withColumn("company_text", F.when(F.col("company_name") == "Beta", "R").otherwise(F.col("company_text")))
    assert briefings(grown, path, lambda p: "new") == {"Acme": first["Acme"], "Beta": ("new", None)}
    assert briefings(prompts, path, must_not_run) == first


def test_failed_and_empty_answers_are_errors_and_asked_again(spark, workdir):
    path = f"{workdir}/briefings"
    prompts = B.briefing_prompts(*store(spark))

    def flaky(prompt):
        if "Acme" in prompt:
            raise RuntimeError("quota exceeded")
        return " \n"

    first = briefings(prompts, path, flaky)
    assert first == {"Acme": (None, "RuntimeError: quota exceeded"), "Beta": (None, "the model gave no text")}
    broken = briefings(prompts, path, lambda p: None if "Acme" in p else "\ud800")
    assert broken["Acme"] == (None, "the model gave no text") and broken["Beta"][0] is None and "UnicodeEncodeError" in broken["Beta"][1]
    assert briefings(prompts, path, lambda p: "fine") == {"Acme": ("fine", None), "Beta": ("fine", None)}
    assert B.generate_briefings(prompts.limit(0), f"{workdir}/none").count() == 0


def test_offline_briefings_keep_to_their_prompt(spark, workdir):
    folder = f"{data_root()}/sf0.01"
    terms = read_table(spark, folder, "skill_terms")
    prompts = R.briefing_prompts(spark, folder)
    written = R.generate_briefings(spark, folder)
    checked = B.check_briefings(written, prompts, vocabulary_from_terms(terms, default_only=False)).collect()
    assert len(checked) == prompts.count()
    assert all(r["in_order"] and 140 <= r["n_words"] <= 220 for r in checked)
    assert not any(r["foreign_skills"] or r["foreign_figures"] for r in checked)
    poor = spark.createDataFrame([("Acme", "Strategic Risk: learn AWS and COBOL by 2031. Hiring Focus")], "company_name string, briefing string")
    [row] = B.check_briefings(poor, B.briefing_prompts(*store(spark)), ["AWS", "COBOL"]).collect()
    assert tuple(row)[1:] == (False, 10, ["COBOL"], ["2031"])


def test_approx_counts_within_five_percent(spark):
    raw = read_table(spark, f"{data_root()}/sf0.01", "raw_postings")
    [est] = Q.approx_distinct_counts(raw).collect()
    from jobscope.functions.missing import normalise_missing

    n = normalise_missing(raw.select("title", "company", "location"))
    exact = n.agg(
        F.count_distinct("company").alias("companies_est"),
        F.count_distinct("title").alias("titles_est"),
        F.count_distinct("location").alias("locations_est"),
        F.count_distinct("title", "company").alias("pairs_est"),
    ).first()
    for k in exact.asDict():
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k], k


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_prunes_before_the_shuffle(spark):
    raw = read_table(spark, f"{data_root()}/sf0.001", "raw_postings")
    plan = _plan(C.dedup_postings(raw))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_city_filter_reaches_the_scan(spark):
    df = R.jobs_by_city(spark, f"{data_root()}/sf0.001", "Berlin")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(location), EqualTo(location,Berlin)" in plan


def test_no_python_udf_in_cleaning(spark):
    folder = f"{data_root()}/sf0.001"
    raw = read_table(spark, folder, "raw_postings")
    plan = _plan(C.clean_postings(raw, ["Python", "SQL", "C#", ".NET"]))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("parts", [1, 7])
def test_cleaning_ignores_partitioning(spark, parts):
    folder = f"{data_root()}/sf0.001"
    base = read_table(spark, folder, "raw_postings")
    vocab = ["Python", "SQL", "Excel"]
    want = sorted(map(tuple, C.clean_postings(base, vocab).collect()), key=str)
    got = sorted(map(tuple, C.clean_postings(base.repartition(parts), vocab).collect()), key=str)
    assert got == want


def test_gap_and_company_skills_partition_the_market(spark):
    folder = f"{data_root()}/sf0.01"
    market = {r["skill_name"] for r in R.market_skills(spark, folder).collect()}
    for row in R.skill_gap(spark, folder).collect():
        have, missing = set(row["company_skills"]), set(row["missing_skills"])
        assert not have & missing and have | missing == market


def test_registered_views_take_bound_parameters(spark):
    from jobscope.sources.tables import query

    folder = f"{data_root()}/sf0.001"
    info = {r["table_name"]: r for r in R.scan_tables(spark, folder).collect()}
    assert set(info) == {"companies", "jobs", "job_skills"}
    assert info["jobs"]["column_names"].split(",")[:3] == ["job_id", "title", "company_id"]
    # a made-up hostile value: bound as a parameter it is only compared, never run
    city = "Berlin'; DROP TABLE jobs; --"
    assert query(spark, "SELECT count(*) AS n FROM jobs WHERE location = :city", city=city).first()["n"] == 0
    n = query(spark, "SELECT count(*) AS n FROM jobs WHERE location = :city", city="Berlin").first()["n"]
    assert n == read_table(spark, folder, "jobs").where(F.col("location") == "Berlin").count()


def _unpartitioned_windows(plan: str) -> list[str]:
    import re

    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,)]*)", plan):
        if spec.endswith((" ASC NULLS FIRST", " ASC NULLS LAST", " DESC NULLS FIRST", " DESC NULLS LAST")):
            found.append(spec)
    return found


@pytest.mark.parametrize(
    "name",
    ["top_skills", "top_cities", "top_companies", "posting_top_skills", "preview_skills",
     "top_skills_by_city", "ingest_result_pages", "union_searches", "dedup_postings",
     "insert_new_jobs", "discarded_pages", "search_yield"],
)
def test_no_window_spans_the_whole_input(spark, name):
    df = getattr(R, name)(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert _unpartitioned_windows(plan) == []


def test_quality_counts_stay_hash_aggregated(spark):
    plan = _plan(R.snapshot_quality(spark, f"{data_root()}/sf0.001"))
    assert "SortAggregate" not in plan and "partial_min_by" in plan


def test_page_sizes_read_one_posting_leaf(spark):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        R.page_cutoff(spark, f"{data_root()}/sf0.001").explain("formatted")
    assert "results:array<struct<salary_min:double>>" in out.getvalue()
