"""Consolidating a small made-up store: merged spellings, leaked values, versions that switch together."""

from __future__ import annotations

import pytest

from jobscope.plans import consolidate as C
from jobscope.plans.load_store import stored_job_view
from jobscope.schemas import COMPANIES_SCHEMA, JOB_SKILLS_SCHEMA, JOBS_SCHEMA
from jobscope.sources.tables import Store

NAN = float("nan")


def job(job_id, title, company_id, location="Ulm", low=None, predicted=None, category="IT"):
    return (job_id, title, company_id, location, low, low, True, predicted, None, category)


COMPANIES = [(1, "ALT GMBH"), (2, "Alt GmbH"), (3, "Alt"), (4, "Neu"), (5, "neu")]
JOBS = [
    job(10, "Dev", 1, "Bonn"), job(11, "Dev", 2, "NaN", NAN, True), job(12, "Dev", 2, "Köln"), job(13, "Ops", 2, low=5.0, predicted=True),
    job(14, "Dev", 3, category="NaN"), job(15, "Lost", 9), job(16, "Lost", None), job(17, "Ops", 5),
]
SKILLS = [(10, "SQL"), (11, "AWS"), (12, "SQL"), (12, "R"), (15, "Go"), (17, "SQL"), (99, "SQL")]


@pytest.fixture()
def store(spark, workdir):
    made = Store(spark, f"{workdir}/store")
    frames = zip((COMPANIES, JOBS, SKILLS), (COMPANIES_SCHEMA, JOBS_SCHEMA, JOB_SKILLS_SCHEMA), strict=True)
    made.seed(*(spark.createDataFrame(rows, schema) for rows, schema in frames))
    return made


def view(store):
    return sorted(map(tuple, stored_job_view(store).collect()), key=str)


def merged(store):
    return {tuple(r) for r in store.spark.read.schema(C.MERGED_SCHEMA).parquet(store.path("merged_ids")).collect()}


def test_spellings_and_their_jobs_become_one(store):
    assert C.consolidate_store(store)
    none = (None, None, False, None, None)
    assert view(store) == sorted([
        ("Alt", "Dev", "Ulm", *none, None, []),
        ("Alt GmbH", "Dev", None, *none, "IT", ["AWS", "R", "SQL"]),
        ("Alt GmbH", "Ops", "Ulm", 5.0, 5.0, True, True, None, "IT", []),
        ("neu", "Ops", "Ulm", *none, "IT", ["SQL"]),
    ], key=str)
    assert merged(store) == {("companies", 1, 2), ("companies", 4, 5), ("jobs", 10, 11), ("jobs", 12, 11)}
    quarantined = store.spark.read.schema(C.QUARANTINE_SCHEMA).parquet(store.path("quarantined_jobs")).collect()
    assert {(r["job_id"], tuple(r["skills"] or ())) for r in quarantined} == {(15, ("Go",)), (16, ())}


def test_second_run_changes_nothing_and_later_merges_follow(spark, store):
    C.consolidate_store(store)
    path, rows = store.path("jobs"), view(store)
    assert not C.consolidate_store(store)
    assert store.path("jobs") == path and view(store) == rows
    # Two more made-up jobs under another spelling make that one the name to keep.
    store.append("companies", spark.createDataFrame([(6, "ALT gmbh")], COMPANIES_SCHEMA))
    store.append("jobs", spark.createDataFrame([job(20, "Dev", 6), job(21, "A", 6), job(22, "B", 6)], JOBS_SCHEMA))
    assert C.consolidate_store(store)
    assert {("companies", 1, 6), ("companies", 2, 6), ("jobs", 10, 20), ("jobs", 11, 20), ("jobs", 12, 20)} <= merged(store)


def test_a_stop_midway_leaves_the_old_version_in_use(store, monkeypatch):
    before = view(store)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(C, "_with_earlier", stop)
    with pytest.raises(RuntimeError):
        C.consolidate_store(store)
    assert str(view(store)) == str(before)
    monkeypatch.undo()
    assert C.consolidate_store(store) and len(view(store)) == 4
