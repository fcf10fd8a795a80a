"""Suggested categories on stored jobs made up for the test."""

from __future__ import annotations

import random

from jobscope.operators.categories import job_traits, suggest_categories, suggestion_quality
from jobscope.session import materialise

FIELDS = {"IT": "Developer", "Care": "Nurse", "Sales": "Seller", "Law": "Lawyer"}


def suggested(spark, rows):
    jobs = spark.createDataFrame(rows, "job_id long, title string, company_id long, location string, category string")
    skills = spark.createDataFrame([(r[0], "SQL") for r in rows if "Developer" in (r[1] or "") and r[0] % 2] + [(-5, "SQL")], "job_id long, skill_name string")
    return materialise(suggest_categories(materialise(job_traits(jobs, skills))))


def drawn_jobs(n, told):
    """Jobs of which a share of ``told`` have a title that fits their category."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        category = rng.choices(list(FIELDS), [5, 3, 2, 1])[0]
        title = FIELDS[category if rng.random() < told else rng.choice(list(FIELDS))]
        rows.append((i, f"Senior {title} {rng.randrange(50)}", rng.choice([None, 1, 2, 77]), rng.choice(["Bonn", None]), category))
    return rows


def test_titles_tell_the_category(spark):
    rows = drawn_jobs(2000, told=0.9)
    hidden = [(*r[:4], (None, "Unknown", "NaN")[r[0] % 3]) if r[0] < 600 else r for r in rows]
    found = suggested(spark, hidden)
    quality = suggestion_quality(found).head()
    assert quality.jobs == 1400 and quality.right_pct > 88 and abs(quality.right_pct - quality.confidence_pct) <= 5
    by_id = {r.job_id: r for r in found.collect()}
    assert [by_id[r[0]].category for r in hidden] == [r[4] for r in hidden]
    assert sum(by_id[r[0]].suggested_category == r[4] for r in rows[:600]) > 0.88 * 600


def test_chance_gives_the_commonest(spark):
    quality = suggestion_quality(suggested(spark, drawn_jobs(2000, told=0))).head()
    assert quality.right_pct >= quality.commonest_pct - 2 and abs(quality.right_pct - quality.confidence_pct) <= 5


def test_own_category_has_no_part(spark):
    rows = drawn_jobs(300, told=0.9)
    before = {r.job_id: tuple(r)[2:] for r in suggested(spark, rows).collect()}
    for i in (3, 4):
        changed = [(*r[:4], "Law" if r[4] != "Law" else "IT") if r[0] == i else r for r in rows]
        after = {r.job_id: tuple(r)[2:] for r in suggested(spark, changed).where(f"job_id = {i}").collect()}
        assert after[i][0] == before[i][0] and abs(after[i][1] - before[i][1]) < 1e-9


def test_few_known_categories(spark):
    found = suggested(spark, [(1, "Dev", 1, None, "IT"), (2, None, None, None, None), (3, "", 1, "Bonn", "Unknown")])
    assert sorted(tuple(r) for r in found.collect()) == [(1, "IT", None, None), (2, None, "IT", 1.0), (3, "Unknown", "IT", 1.0)]
    none = suggested(spark, [(1, "Dev", 1, None, None)])
    assert [tuple(r) for r in none.collect()] == [(1, None, None, None)]


def test_tables_that_grow_are_not_broadcast(spark):
    jobs = materialise(spark.createDataFrame(drawn_jobs(300, told=0.9), "job_id long, title string, company_id long, location string, category string"))
    traits = job_traits(jobs, materialise(spark.createDataFrame([(1, "SQL")], "job_id long, skill_name string")))
    assert "Broadcast" not in traits._jdf.queryExecution().executedPlan().toString()
    plan = suggest_categories(materialise(traits))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [job_id" in plan and "BroadcastHashJoin [job_id" not in plan
