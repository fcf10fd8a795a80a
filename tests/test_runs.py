"""Collection runs, employer spellings and vocabulary terms on small made-up tables with worked-out answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from jobscope.functions.names import name_key
from jobscope.operators import employers as E
from jobscope.operators import runs as RU
from jobscope.operators import vocabulary as V
from jobscope.operators.clean import clean_postings
from jobscope.operators.paging import ingest_result_pages
from jobscope.plans.refresh import as_raw_postings
from jobscope.schemas import RAW_POSTING_SCHEMA, RESULT_PAGE_SCHEMA

T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def posting(title, company="Acme", text=None):
    return (title, (company,), ("Berlin",), None, None, "0", None, None, text)


def page(run, postings, day=None, status=200, no=1):
    when = T0 + dt.timedelta(days=run if day is None else day)
    return (run, "a", 0, no, status, when, when, postings)


def pages_of(spark, *rows):
    return spark.createDataFrame(rows, RESULT_PAGE_SCHEMA)


def test_name_keys(spark):
    names = {
        "Alt GmbH": "alt gmbh", "ALT  GmbH ": "alt gmbh", "Alt G.m.b.H.": "alt gmbh", "Alt": "alt", "Alt AG": "alt ag",
        " Neu & Co.　KG": "neu & co kg", "Dr. Alt e.K.": "dr. alt ek", "A.B.": "a.b.", " ": "", "...": "...",
    }
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r["name"]: r["key"] for r in df.select("name", name_key(df["name"]).alias("key")).collect()} == names


def test_spellings_share_their_jobs(spark):
    companies = spark.createDataFrame(
        [(1, "Alt GmbH"), (2, "ALT  GmbH "), (3, "Alt"), (4, "Unknown"), (5, "unknown")], "company_id long, company_name string"
    )
    jobs = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 3), (14, None), (15, 9)], "job_id long, company_id long")
    rows = {r["name_key"]: tuple(r)[1:] for r in E.company_name_variants(companies, jobs).collect()}
    assert rows == {"alt gmbh": (["ALT  GmbH ", "Alt GmbH"], 2, 3), "unknown": (["Unknown", "unknown"], 2, 0)}
    assert E.company_name_variants(companies.limit(0), jobs).count() == 0


def test_lifetimes_skip_failed_runs(spark):
    pages = pages_of(
        spark,
        page(1, [posting("Dev"), posting("Ops", None), posting("Ops", "NA"), posting(None)]),
        page(2, None, status=500),
        page(3, [posting("Clerk")]),
        page(4, [posting("Dev"), posting("Dev")]),
        page(5, None, status=500),
    )
    rows = {(r["company_name"], r["title"]): r for r in RU.posting_lifetimes(pages).collect()}
    assert set(rows) == {("Acme", "Dev"), ("Unknown", "Ops"), ("Acme", "Clerk")}
    dev, ops = rows["Acme", "Dev"], rows["Unknown", "Ops"]
    assert (dev["first_run"], dev["last_run"], dev["runs_seen"], dev["runs_missed"], dev["is_open"]) == (1, 4, 2, 1, True)
    assert (dev["first_seen"], dev["last_seen"]) == (T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=4))
    assert (ops["runs_seen"], ops["runs_missed"], ops["is_open"]) == (1, 0, False)


def test_changes_lead_from_run_to_run(spark, workdir):
    def job(title, city):
        return (title, ("Acme",), (city,), None, None, "0", None, None, None)

    runs = [
        page(1, [job("Dev", "Ulm"), job("Dev", "Bonn"), job("Ops", None)]),
        page(2, None, status=500),
        page(3, [job("Dev", "Bonn"), job("Ops", "NA")]),
        page(4, [job("Ops", None)]),
        page(5, [job("Dev", "Bonn"), job("Ops", None)]),
    ]
    feed = f"{workdir}/feed"
    assert RU.publish_changes(pages_of(spark, *runs[:3]), feed).count() == 3
    for _ in range(2):
        rows = {(r["snapshot_id"], r["title"], r["change"], r["location"]) for r in RU.publish_changes(pages_of(spark, *runs), feed).collect()}
        assert rows == {
            (1, "Dev", "opened", "Ulm"), (1, "Ops", "opened", None), (3, "Dev", "changed", "Bonn"),
            (4, "Dev", "closed", "Bonn"), (5, "Dev", "opened", "Bonn"),
        }


def trends(spark, *rows):
    pages = pages_of(spark, *rows)
    clean = clean_postings(as_raw_postings(ingest_result_pages(pages)), ["SQL", "AWS"])
    return {r["skill_name"]: tuple(r)[1:] for r in RU.skill_trends(clean, pages, ["SQL", "AWS"]).collect()}


def run_with(run, day, with_sql, rows=4):
    return page(run, [posting(f"J{i}", text="SQL" if i < with_sql else "") for i in range(rows)], day)


def test_trends_of_one_two_and_five_runs(spark):
    assert trends(spark, run_with(1, 0, 1)) == {"SQL": (1, 25.0, 25.0, 25.0, None, None), "AWS": (1, 0.0, 0.0, 0.0, None, None)}
    runs, first, last, mean, slope, error = trends(spark, run_with(1, 0, 1), run_with(2, 60, 3))["SQL"]
    assert (runs, first, last, mean, error) == (2, 25.0, 75.0, 50.0, None) and slope == pytest.approx(25.0)
    # Shares 0, 25, 25, 75, 50 a month apart: slope 15, squared residuals 1000.
    five = [run_with(i + 1, 30 * i, n) for i, n in enumerate([0, 1, 1, 3, 2])]
    runs, first, last, mean, slope, error = trends(spark, *five)["SQL"]
    assert (runs, first, last, mean) == (5, 0.0, 50.0, 35.0)
    assert slope == pytest.approx(15.0) and error == pytest.approx(math.sqrt(1000 / 3 / 10))
    assert trends(spark, page(1, None, status=500))["SQL"] == (0, None, None, None, None, None)


def test_demand_has_a_group_for_unknown_runs(spark):
    jobs = spark.createDataFrame([(1,), (2,), (3,), (4,)], "job_id long")
    skills = spark.createDataFrame([(1, "SQL"), (2, "SQL"), (3, "AWS"), (9, "R")], "job_id long, skill_name string")
    loads = spark.createDataFrame([(1, 7), (2, 7), (3, None), (9, 8)], "job_id long, first_snapshot long")
    rows = {tuple(r) for r in RU.skill_demand_by_run(jobs, skills, loads).collect()}
    assert rows == {(7, "SQL", 2, 2), (7, "AWS", 0, 2), (None, "SQL", 0, 2), (None, "AWS", 1, 2)}
    assert RU.skill_demand_by_run(jobs, skills.limit(0), loads).count() == 0


def test_gain_counts_jobs_without_a_known_skill(spark):
    texts = [("Dev", "A", "SQL and Go"), ("Dev", "A", "Rust"), ("Ops", "A", "Go"), ("Ops", "B", "Go, Rust"), ("Clerk", None, None), (None, "C", "Go")]
    rows = [(i, i, t, c, "x", None, None, None, None, None, d) for i, (t, c, d) in enumerate(texts)]
    mentions = V.term_mentions(spark.createDataFrame(rows, RAW_POSTING_SCHEMA), ["SQL"], ["Go", "Rust", "Ada"])
    got = {r["skill_name"]: tuple(r)[1:] for r in V.vocabulary_gain(mentions, ["Go", "Rust", "Ada"]).collect()}
    totals = (1, 4, 1, 3)
    assert got == {"Go": (3, 2, 1, *totals), "Rust": (2, 1, 1, *totals), "Ada": (0, 0, 0, *totals), None: (3, 2, 1, *totals)}
