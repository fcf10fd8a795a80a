"""Page cutoff, flattening and delivery order on hand-made result pages."""

from __future__ import annotations

import datetime as dt

from jobscope.operators.paging import (
    discarded_pages,
    flatten_postings,
    ingest_result_pages,
    page_cutoff,
    search_yield,
)
from jobscope.schemas import RESULT_PAGE_SCHEMA
from jobscope.sources.pages import read_result_pages, write_result_pages

T0 = dt.datetime(2026, 7, 9, 8, 0, 0)


def posting(title, company="Acme", location="Berlin"):
    return (
        title,
        None if company is None else (company,),
        None if location is None else (location,),
        None,
        None,
        "0",
        "2026-07-09T23:30:00Z",
        ("IT",),
        f"{title} with SQL",
    )


def page(search, index, no, status=200, results=None, landed_minutes=0, snapshot=1):
    return (
        snapshot,
        search,
        index,
        no,
        status,
        T0 + dt.timedelta(minutes=no),
        T0 + dt.timedelta(minutes=landed_minutes or no),
        results,
    )


def pages_df(spark):
    # Made-up pages of one run.  a: an error page ends the term; b: an empty
    # page ends it; c: page 2 never landed; d: three good pages, page 2 twice.
    rows = [
        page("a", 0, 1, results=[posting("a1"), posting("a2")]),
        page("a", 0, 2, status=503),
        page("a", 0, 3, results=[posting("a3"), posting("a4")]),
        page("b", 1, 1, results=[posting("b1"), posting("b2")]),
        page("b", 1, 2, results=[]),
        page("b", 1, 3, results=[posting("b3")]),
        page("c", 2, 1, results=[posting("c1")]),
        page("c", 2, 3, results=[posting("c3")]),
        page("d", 3, 1, results=[posting("d1"), posting("d2")], landed_minutes=90),
        page("d", 3, 2, results=[posting("d3"), posting("d4", None, None)]),
        page("d", 3, 2, results=[posting("d3"), posting("d4", None, None)], landed_minutes=30),
        page("d", 3, 3, results=[posting("d5")]),
    ]
    return spark.createDataFrame(rows, RESULT_PAGE_SCHEMA)


def test_postings_kept_per_term(spark):
    kept = ingest_result_pages(pages_df(spark)).orderBy("ingest_rank").collect()
    assert [r["title"] for r in kept] == ["a1", "a2", "b1", "b2", "c1", "d1", "d2", "d3", "d4", "d5"]
    assert [r["ingest_rank"] for r in kept] == list(range(1, 11))
    d4 = kept[8]
    assert d4["company"] is None and d4["location"] is None and d4["category"] == "IT"


def test_yield_and_discards(spark):
    yields = {r["search"]: r for r in search_yield(pages_df(spark)).collect()}
    assert {s: (r["pages_kept"], r["postings_kept"], r["stop_reason"]) for s, r in yields.items()} == {
        "a": (1, 2, "status"),
        "b": (1, 2, "empty"),
        "c": (1, 1, "absent"),
        "d": (3, 5, "absent"),
    }
    reasons = sorted((r["search"], r["page"], r["reason"]) for r in discarded_pages(pages_df(spark)).collect())
    assert reasons == [
        ("a", 2, "status"),
        ("a", 3, "after_stop"),
        ("b", 2, "empty"),
        ("b", 3, "after_stop"),
        ("c", 3, "after_stop"),
        ("d", 2, "duplicate"),
    ]


def test_limit_stops_a_term(spark):
    rows = [page("x", 0, p, results=[posting(f"x{p}")]) for p in range(1, 18)]
    df = spark.createDataFrame(rows, RESULT_PAGE_SCHEMA)
    assert page_cutoff(df).count() == 15
    [y] = search_yield(df).collect()
    assert (y["pages_kept"], y["stop_page"], y["stop_reason"]) == (15, 16, "limit")
    assert page_cutoff(df, max_pages=3).count() == 3


def test_flatten_has_every_landed_page_once(spark):
    flat = flatten_postings(pages_df(spark))
    assert flat.count() == 14
    assert flat.select("snapshot_id", "search_index", "page", "position").distinct().count() == 14


def test_json_pages_round_trip(spark, workdir):
    path = f"{workdir}/landing"
    write_result_pages(pages_df(spark), path, fmt="json")
    back = read_result_pages(spark, path, fmt="json")
    got = sorted(map(tuple, ingest_result_pages(back).collect()))
    want = sorted(map(tuple, ingest_result_pages(pages_df(spark)).collect()))
    assert got == want


def test_search_overlap_counts_cross_term_repeats(spark):
    from jobscope.operators.paging import search_overlap

    rows = [
        page("a", 0, 1, results=[posting("X"), posting("Y")]),
        page("b", 1, 1, results=[posting("X"), posting("Z"), posting("Z")]),
    ]
    [r] = search_overlap(spark.createDataFrame(rows, RESULT_PAGE_SCHEMA)).collect()
    assert (r["delivered"], r["distinct_postings"], r["repeated"], r["multi_term_postings"]) == (5, 3, 2, 1)
    assert abs(r["multi_term_pct"] - 100 / 3) < 1e-9
