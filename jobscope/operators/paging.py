"""From landed result pages to raw posting rows.

A collection run fetches up to ``max_pages`` pages per search term and
stops a term at its first failed, empty or missing page.  Landed page files
may arrive late, twice, or past the stop; this module re-derives the stop
from the pages themselves, so landing order never matters.

All page-level decisions run on a light projection (one small row per
page, at most ``max_pages`` per term), and the heavy ``results`` arrays
are deduplicated once and joined to the kept pages by key.  The running
offset that numbers the postings of a run is a window over that run's
kept pages only, never over its postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PAGES = 15
"""Pages fetched per search term at most."""

PAGE_KEY = ("snapshot_id", "search", "page")
"""Identity of a page file; re-delivered copies share it."""


def n_results(results: Column) -> Column:
    """Size of a results array, NULL when the array itself is NULL.

    The size is taken over one small leaf field of the postings, so the
    Parquet scan reads that leaf only instead of whole postings.
    """
    return F.when(results.isNotNull(), F.size(results.getField("salary_min")))


def page_index(pages: DataFrame) -> DataFrame:
    """One light row per distinct landed page (copies counted once)."""
    return pages.select(
        "snapshot_id",
        "search",
        "search_index",
        "page",
        "status",
        n_results(F.col("results")).alias("n_results"),
    ).distinct()


def _page_ok() -> Column:
    return (F.col("status") == 200) & F.coalesce(F.col("n_results") > 0, F.lit(False))


def page_cutoff(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages kept per run and term: 1..p all present, status 200 and non-empty.

    A page is kept when the number of good pages up to it equals its page
    number, which fails from the first absent, failed or empty page on.
    """
    light = page_index(pages).where(F.col("page").between(1, max_pages))
    w = Window.partitionBy("snapshot_id", "search").orderBy("page")
    good_so_far = F.sum(_page_ok().cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    kept = light.withColumn("__good", good_so_far).where(
        _page_ok() & (F.col("__good") == F.col("page"))
    )
    return kept.select("snapshot_id", "search", "search_index", "page", "n_results")


def kept_page_offsets(kept: DataFrame) -> DataFrame:
    """Kept pages with the number of postings before them in their run.

    Runs are ordered by term position, then page; the window spans one
    run's kept pages (terms × ``max_pages`` rows at most).
    """
    w = Window.partitionBy("snapshot_id").orderBy("search_index", "page", "search")
    before = F.sum("n_results").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return kept.withColumn("offset", F.coalesce(before, F.lit(0)).cast("bigint"))


def distinct_page_files(pages: DataFrame) -> DataFrame:
    """The landed pages with one copy of every re-delivered file."""
    return pages.dropDuplicates(list(PAGE_KEY))


def _exploded(pages: DataFrame) -> DataFrame:
    exploded = pages.select(
        "snapshot_id",
        "search",
        "search_index",
        "page",
        F.posexplode("results").alias("__pos", "p"),
    )
    return exploded.withColumn("position", (F.col("__pos") + 1).cast("int"))


def flat_posting() -> list[Column]:
    """The nine raw columns lifted out of the nested posting ``p``."""
    return [
    F.col("p.title").alias("title"),
    F.col("p.company.display_name").alias("company"),
    F.col("p.location.display_name").alias("location"),
    F.col("p.salary_min").alias("salary_min"),
    F.col("p.salary_max").alias("salary_max"),
    F.col("p.salary_is_predicted").alias("salary_is_predicted"),
    F.col("p.created").alias("created"),
    F.col("p.category.label").alias("category"),
    F.col("p.description").alias("description"),
    ]


def flatten_postings(pages: DataFrame) -> DataFrame:
    """One flat row per posting of every landed page, no cutoff applied."""
    files = distinct_page_files(pages.where(F.col("results").isNotNull()))
    return _exploded(files).select(
        "snapshot_id", "search_index", "page", "position", *flat_posting()
    )


def _kept_postings(pages: DataFrame, max_pages: int) -> DataFrame:
    kept = kept_page_offsets(page_cutoff(pages, max_pages)).select(*PAGE_KEY, "offset")
    files = distinct_page_files(
        pages.where(F.col("page").between(1, max_pages) & (F.col("status") == 200))
    )
    joined = files.join(kept, list(PAGE_KEY), "inner")
    exploded = joined.select(
        "snapshot_id",
        "search",
        "search_index",
        "page",
        "offset",
        F.posexplode("results").alias("__pos", "p"),
    )
    return exploded.select(
        "snapshot_id",
        "search",
        "search_index",
        "page",
        (F.col("__pos") + 1).cast("int").alias("position"),
        (F.col("offset") + F.col("__pos") + 1).cast("bigint").alias("ingest_rank"),
        "p",
    )


def union_searches(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The delivery sequence of each run: all terms' kept postings, numbered."""
    return _kept_postings(pages, max_pages).select(
        "snapshot_id", "ingest_rank", "search", "search_index", "page", "position"
    )


def ingest_result_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Raw posting rows of every run: kept pages, flattened, in delivery order.

    Values pass through unchanged; repeated postings are kept.
    """
    return _kept_postings(pages, max_pages).select(
        "snapshot_id", "search", "search_index", "page", "position", "ingest_rank", *flat_posting()
    )


def _stops(pages: DataFrame, max_pages: int) -> DataFrame:
    """Per run and term: pages and postings kept, and the first page not kept."""
    terms = pages.select("snapshot_id", "search").distinct()
    kept = page_cutoff(pages, max_pages).groupBy("snapshot_id", "search").agg(
        F.count(F.lit(1)).cast("int").alias("pages_kept"),
        F.sum("n_results").cast("bigint").alias("postings_kept"),
    )
    stops = terms.join(kept, ["snapshot_id", "search"], "left").select(
        "snapshot_id",
        "search",
        F.coalesce("pages_kept", F.lit(0)).cast("int").alias("pages_kept"),
        F.coalesce("postings_kept", F.lit(0)).cast("bigint").alias("postings_kept"),
    )
    return stops.withColumn("stop_page", (F.col("pages_kept") + 1).cast("int"))


def search_yield(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages and postings kept per run and term, and why the term stopped."""
    stops = _stops(pages, max_pages)
    at_stop = page_index(pages).select(
        "snapshot_id",
        "search",
        F.col("page").alias("stop_page"),
        F.col("status").alias("__status"),
    )
    joined = stops.join(at_stop, ["snapshot_id", "search", "stop_page"], "left")
    reason = (
        F.when(F.col("pages_kept") == max_pages, F.lit("limit"))
        .when(F.col("__status").isNull(), F.lit("absent"))
        .when(F.col("__status") != 200, F.lit("status"))
        .otherwise(F.lit("empty"))
    )
    return joined.select(
        "snapshot_id",
        "search",
        "pages_kept",
        "postings_kept",
        "stop_page",
        reason.alias("stop_reason"),
    )


def discarded_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed page files the cutoff does not keep, with the reason.

    Extra copies of a re-delivered file are ``duplicate``; a distinct page
    is ``status`` (not 200), ``empty`` (NULL or no results), ``after_stop``
    (beyond its term's stop page) or ``over_limit`` (beyond ``max_pages``).
    """
    files = pages.select(
        *PAGE_KEY, "status", "landed_at", n_results(F.col("results")).alias("n_results")
    )
    w = Window.partitionBy(*PAGE_KEY).orderBy("landed_at", "status", "n_results")
    numbered = files.withColumn("__copy", F.row_number().over(w))
    copies = numbered.where(F.col("__copy") > 1).select(
        *PAGE_KEY, "status", "n_results", F.lit("duplicate").alias("reason")
    )
    kept = page_cutoff(pages, max_pages).select(*PAGE_KEY)
    first = numbered.where(F.col("__copy") == 1).join(kept, list(PAGE_KEY), "left_anti")
    stops = _stops(pages, max_pages).select("snapshot_id", "search", "stop_page")
    judged = first.join(stops, ["snapshot_id", "search"], "left")
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.coalesce(F.col("n_results"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("page") > F.col("stop_page"), F.lit("after_stop"))
        .otherwise(F.lit("over_limit"))
    )
    rejected = judged.select(*PAGE_KEY, "status", "n_results", reason.alias("reason"))
    return rejected.unionByName(copies)


def search_overlap(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """How much the cross-term union of a run repeats itself.

    Per run: postings delivered by the kept pages, distinct postings (exact
    title, company and location, NULL equal to NULL), the repeats among the
    delivered rows, and how many distinct postings came back under more
    than one search term, also as a share of the distinct postings.
    """
    rows = ingest_result_pages(pages, max_pages)
    per_posting = rows.groupBy("snapshot_id", "title", "company", "location").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("search").alias("terms"),
    )
    per_run = per_posting.groupBy("snapshot_id").agg(
        F.sum("n").cast("bigint").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_postings"),
        F.count_if(F.col("terms") > 1).alias("multi_term_postings"),
    )
    return per_run.select(
        "snapshot_id",
        "delivered",
        "distinct_postings",
        (F.col("delivered") - F.col("distinct_postings")).alias("repeated"),
        "multi_term_postings",
        F.try_divide(
            F.lit(100.0) * F.col("multi_term_postings"), F.col("distinct_postings")
        ).alias("multi_term_pct"),
    )
