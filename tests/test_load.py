"""Cleaning and loading a hand-worked snapshot into an empty store."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobscope.operators import gap as G
from jobscope.operators import load as L
from jobscope.operators.clean import clean_postings
from jobscope.operators.quality import duplicate_stats, missing_company_count, salary_coverage
from jobscope.plans.load_store import load_into_store, stored_job_view
from jobscope.schemas import RAW_POSTING_SCHEMA
from jobscope.sources.tables import Store

VOCAB = ["Python", "SQL", "Tableau", "AWS", "Docker", "Java"]

# Seven made-up postings of one snapshot: repeats at both key levels,
# a missing company next to a literal Unknown, and a row without text.
ROWS = [
    (1, 7, "Analyst", "Acme", "Berlin", 50000.0, None, "0", "2026-07-01T10:00:00Z", "IT", "Python"),
    (2, 7, "Analyst", "Acme", "Berlin", None, None, "0", "2026-07-01T10:00:00Z", "IT", "Tableau"),
    (3, 7, "Analyst", "Acme", "Hamburg", 60000.0, None, "1", "2026-07-02T10:00:00Z", "IT", "SQL"),
    (4, 7, "Engineer", None, "Deutschland", None, None, "0", "2026-07-03T23:30:00Z", "Unknown", "AWS"),
    (5, 7, "Engineer", "Unknown", "Deutschland", None, None, "0", "2026-07-03T10:00:00Z", None, "AWS, Docker"),
    (6, 7, "Engineer", None, "Deutschland", None, None, "0", "2026-07-03T10:00:00Z", None, "Java"),
    (7, 7, "Developer", "Beta", None, None, None, None, None, None, None),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_POSTING_SCHEMA)


def clean(spark):
    return clean_postings(raw(spark), VOCAB)


def test_cleaning_keeps_first_rows(spark):
    rows = {r["ingest_seq"]: r for r in clean(spark).collect()}
    assert sorted(rows) == [1, 3, 4, 5, 7]
    assert rows[4]["company"] == "Unknown" and rows[5]["company"] == "Unknown"
    assert rows[1]["extracted_skills"] == ["Python"]
    assert rows[7]["extracted_skills"] == []
    assert [rows[i]["has_salary_data"] for i in (1, 3, 4)] == [True, True, False]
    [stats] = duplicate_stats(raw(spark)).collect()
    assert (stats["rows_before"], stats["rows_after"], stats["removed"]) == (7, 5, 2)
    [missing] = missing_company_count(raw(spark)).collect()
    assert missing["missing_company"] == 1
    [salary] = salary_coverage(raw(spark)).collect()
    assert (salary["with_salary"], salary["clean_rows"]) == (2, 5)


def test_load_into_empty_store_and_replay(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    result = load_into_store(clean(spark), store)
    tables = {r["table_name"]: r for r in result.tables.collect()}
    assert tables["companies"]["rows_appended"] == 3
    assert tables["jobs"]["rows_appended"] == 3
    assert tables["job_skills"]["rows_appended"] == 4
    [summary] = result.summary.collect()
    assert (summary["companies"], summary["jobs"], summary["skills"]) == (3, 5, 5)
    assert (summary["companies_inserted"], summary["jobs_inserted"], summary["skills_inserted"]) == (3, 3, 4)

    jobs = {(r["company_name"], r["title"]): r for r in stored_job_view(store).collect()}
    assert jobs[("Acme", "Analyst")]["location"] == "Berlin"
    assert jobs[("Acme", "Analyst")]["skills"] == ["Python", "SQL"]
    assert jobs[("Unknown", "Engineer")]["skills"] == ["AWS", "Docker"]
    assert jobs[("Unknown", "Engineer")]["created_date"].isoformat() == "2026-07-03"
    assert jobs[("Beta", "Developer")]["skills"] == []
    assert jobs[("Beta", "Developer")]["salary_is_predicted"] is None

    again = load_into_store(clean(spark), store)
    assert [r["rows_appended"] for r in again.tables.collect()] == [0, 0, 0]
    [summary] = again.summary.collect()
    assert (summary["companies"], summary["jobs"], summary["skills"]) == (3, 5, 5)
    assert (summary["companies_inserted"], summary["jobs_inserted"], summary["skills_inserted"]) == (0, 0, 0)

    companies, jobs_df, skills = store.tables()
    assert companies.select("company_id").distinct().count() == 3
    assert jobs_df.select("job_id").distinct().count() == 3
    gaps = {r["company_name"]: r["missing_skills"] for r in G.skill_gap(companies, jobs_df, skills).collect()}
    assert gaps == {"Acme": ["AWS", "Docker"], "Unknown": ["Python", "SQL"]}


def test_only_city_is_berlin(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    load_into_store(clean(spark), store)
    from jobscope.operators.analytics import list_cities

    assert [r["location"] for r in list_cities(store.read("jobs")).collect()] == ["Berlin"]


def test_stop_between_appends_heals_on_rerun(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    store.create_if_absent()
    rows = clean(spark)
    companies, jobs, _ = store.tables()
    names = L.new_company_names(rows, companies).select(F.col("company").alias("company_name"))
    store.append("companies", names.withColumn("company_id", F.lit(100) + F.monotonically_increasing_id()))

    result = load_into_store(clean(spark), store)
    appended = {r["table_name"]: r["rows_appended"] for r in result.tables.collect()}
    assert appended == {"companies": 0, "jobs": 3, "job_skills": 4}
    view = {(r["company_name"], r["title"]): r["skills"] for r in stored_job_view(store).collect()}
    assert view[("Acme", "Analyst")] == ["Python", "SQL"]


def test_new_ids_never_reuse_stored_ones(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    store.seed(
        spark.createDataFrame([(41, "Acme")], "company_id bigint, company_name string"),
        spark.createDataFrame(
            [(900, "Analyst", 41, "Köln", None, None, False, None, None, "IT")],
            "job_id bigint, title string, company_id bigint, location string, salary_min double, "
            "salary_max double, has_salary_data boolean, salary_is_predicted boolean, "
            "created_date date, category string",
        ),
        spark.createDataFrame([(900, "Excel")], "job_id bigint, skill_name string"),
    )
    load_into_store(clean(spark), store)
    companies, jobs, skills = store.tables()
    assert companies.where("company_id <= 41 AND company_name <> 'Acme'").count() == 0
    assert jobs.where("job_id <= 900 AND job_id <> 900").count() == 0
    view = {(r["company_name"], r["title"]): r for r in stored_job_view(store).collect()}
    # the stored job keeps its attributes and gains the new skills
    assert view[("Acme", "Analyst")]["location"] == "Köln"
    assert view[("Acme", "Analyst")]["skills"] == ["Excel", "Python", "SQL"]


def test_set_wise_view_equals_written_store(spark, workdir):
    store = Store(spark, f"{workdir}/store")
    store.create_if_absent()
    before = store.tables()
    planned = L.merged_job_view(clean(spark), *before).collect()
    load_into_store(clean(spark), store)
    written = stored_job_view(store).collect()
    assert sorted(map(tuple, planned), key=str) == sorted(map(tuple, written), key=str)


def test_snapshot_by_snapshot_equals_set_wise_load(spark, workdir):
    import os

    from jobscope.functions.skills import vocabulary_from_terms
    from jobscope.sources.tables import read_table
    from oracle import normalised_rows

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    raw_all = read_table(spark, folder, "raw_postings")
    vocab = vocabulary_from_terms(read_table(spark, folder, "skill_terms"))
    given = [read_table(spark, folder, t) for t in ("companies", "jobs", "job_skills")]
    ids = sorted(r["snapshot_id"] for r in raw_all.select("snapshot_id").distinct().collect())

    one_by_one = Store(spark, f"{workdir}/seq")
    one_by_one.seed(*given)
    per_snapshot = {}
    for sid in ids:
        result = load_into_store(clean_postings(raw_all.where(F.col("snapshot_id") == sid), vocab), one_by_one)
        [row] = result.summary.collect()
        per_snapshot[sid] = row.asDict()

    at_once = Store(spark, f"{workdir}/all")
    at_once.seed(*given)
    result = load_into_store(clean_postings(raw_all, vocab), at_once)
    set_wise = {r["snapshot_id"]: r.asDict() for r in result.summary.collect()}

    assert set_wise == per_snapshot

    def view(store):
        return normalised_rows(stored_job_view(store).collect())

    assert view(one_by_one) == view(at_once)


def test_conformed_dates_and_flags(spark):
    base = ["Dev", "Acme", "Berlin", None, None]
    rows = [
        (1, 1, *base, "1", "2026-07-09T23:30:00Z", None, None),
        (2, 1, "Dev2", "Acme", "Berlin", None, None, "0", "2026-07-09T23:30:00+02:00", None, None),
        (3, 1, "Dev3", "Acme", "Berlin", None, None, "0.0", "09.07.2026", None, None),
        (4, 1, "Dev4", "Acme", "Berlin", None, None, "2", "2026-02-30", None, None),
        (5, 1, "Dev5", "Acme", "Berlin", None, None, "yes", "2026-7-9", None, None),
        (6, 1, "Dev6", "Acme", "Berlin", None, None, None, None, None, None),
        (7, 1, "Dev7", "Acme", "Berlin", None, None, "-1", "2024-02-29 08:00", None, None),
    ]
    raw = spark.createDataFrame(rows, RAW_POSTING_SCHEMA)
    got = {
        r["ingest_seq"]: (r["created_date"], r["salary_is_predicted"])
        for r in L.conform_job_columns(clean_postings(raw, VOCAB)).collect()
    }
    iso = {k: (d.isoformat() if d else None, flag) for k, (d, flag) in got.items()}
    assert iso == {
        1: ("2026-07-09", True),
        2: ("2026-07-09", False),
        3: (None, False),
        4: (None, True),
        5: (None, None),
        6: (None, None),
        7: ("2024-02-29", True),
    }


def test_company_names_match_exactly(spark):
    stored = spark.createDataFrame([(1, "Acme"), (2, "Unknown")], "company_id bigint, company_name string")
    rows = [
        (1, 1, "Dev", "Acme", "Köln", None, None, None, None, None, None),
        (2, 1, "Dev", "Acme ", "Köln", None, None, None, None, None, None),
        (3, 1, "Dev", "acme", "Köln", None, None, None, None, None, None),
        (4, 1, "Dev", None, "Köln", None, None, None, None, None, None),
    ]
    clean = clean_postings(spark.createDataFrame(rows, RAW_POSTING_SCHEMA), VOCAB)
    final = {(r["company_name"], r["is_new"]) for r in L.upsert_companies(clean, stored).collect()}
    assert final == {("Acme", False), ("Unknown", False), ("Acme ", True), ("acme", True)}
    ids = {r["ingest_seq"]: r["stored_company_id"] for r in L.resolve_company_ids(clean, stored).collect()}
    assert ids == {1: 1, 2: None, 3: None, 4: 2}
