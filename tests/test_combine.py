"""Combined sources and similar employers on small made-up tables with worked-out answers."""

from __future__ import annotations

import pytest

from jobscope.operators.peers import employer_skill_sets, upskilling_priorities
from jobscope.plans.combine import combine_sources
from jobscope.schemas import RAW_POSTING_SCHEMA
from jobscope.session import scratch_path


def raw(spark, *rows):
    """Postings of (title, company, location, low, high, created, category, text)."""
    full = [(i, 1, t, c, place, low, high, "0", made, kind, text) for i, (t, c, place, low, high, made, kind, text) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_POSTING_SCHEMA)


def test_best_value_of_any_source(spark):
    one = [
        ("Dev", "Acme", "Deutschland", 50.0, None, "2026-03-02T08:00:00Z", "Unknown", "SQL"),
        ("Dev", "Acme", "Bonn", 40.0, 60.0, "2026-03-02", None, None),
        ("Dev", "Acme", "Ulm", 30.0, 99.0, "02.03.2026", "IT", "Python, SQL"),
        ("Ops", "NA", "Deutschland", float("nan"), 70.0, None, "Unknown", ""),
        (None, "Acme", "Kiel", 1.0, 1.0, "2026-03-02", "IT", "Excel"),
    ]
    two = [
        ("Dev", "Acme", "Aachen", 40.0, None, "2026-03-02", "null", "Excel"),
        ("Ops", "Unknown", None, None, None, "2026-01-01", None, None),
    ]
    for order in (1, -1):
        sources = {"one": raw(spark, *one[::order]), "two": raw(spark, *two[::order])}
        found = combine_sources(sources, ["SQL", "Python", "Excel"], scratch_path(spark, "test"))
        assert sorted(tuple(r) for r in found.jobs.collect()) == [
            ("Acme", "Dev", "Aachen", "IT", 40.0, 60.0, ["Excel", "Python", "SQL"], 4, 2),
            ("Unknown", "Ops", "Deutschland", "Unknown", None, None, [], 2, 2),
        ]
        assert {r.source: tuple(r)[1:] for r in found.coverage.collect()} == {
            "one": (2, 50.0, 50.0, 50.0, 50.0),
            "two": (2, 50.0, 0.0, 50.0, 50.0),
            None: (2, 50.0, 50.0, 50.0, 50.0),
        }


def test_combining_nothing(spark):
    found = combine_sources({"one": raw(spark)}, ["SQL"], scratch_path(spark, "test"))
    assert found.jobs.count() == found.coverage.count() == 0


def priorities(spark, skills):
    """Figures by company name and missing skill, each company having one job with its ``skills``."""
    names = list(skills)
    companies = spark.createDataFrame(list(enumerate(names)), "company_id long, company_name string")
    jobs = spark.createDataFrame([(10 + i, i) for i in range(len(names))], "job_id long, company_id long")
    pairs = [(10 + i, s) for i, name in enumerate(names) for s in skills[name]] + [(99, "Rust")]
    job_skills = spark.createDataFrame(pairs, "job_id long, skill_name string")
    found = upskilling_priorities(employer_skill_sets(companies, jobs, job_skills), job_skills)
    return {(r.company_name, r.skill_name): (r.peer_pct, r.employers) for r in found.collect()}


def test_skills_of_similar_employers_come_first(spark):
    found = priorities(spark, {"A": ["SQL"], "B": ["SQL", "Python"], "C": ["Java"], "D": []})
    assert found == {
        ("A", "Python"): (100.0, 1), ("A", "Java"): (0.0, 1), ("A", "Rust"): (0.0, 0),
        ("B", "Java"): (0.0, 1), ("B", "Rust"): (0.0, 0),
        ("C", "SQL"): (None, 2), ("C", "Python"): (None, 1), ("C", "Rust"): (None, 0),
    }


def test_equal_employers_are_like_each_other(spark):
    found = priorities(spark, {"A": ["SQL"], "B": ["SQL"], "C": ["Go", "SQL"]})
    assert found["A", "Go"] == found["B", "Go"] == (pytest.approx(100 / 3), 1)
