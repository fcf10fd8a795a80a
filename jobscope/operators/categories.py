"""Suggested categories for stored jobs that the source left without one.

Each word of the title, the company, the location and every skill of a job
votes for the categories it is more frequent in than chance (naive Bayes).
Such votes overstate what they know where traits say the same thing or are
mere chance, so they are weighted by what serves best on held-out jobs; a
weight of 0 leaves the commonest category.

Jobs are dealt into folds.  The model for a fold learns neither from that fold
nor from the next, on which its weight and its certainty are checked.  So a job's own category has
no part in its suggestion, and jobs with a known category test the method.

Tables with a row per job or trait are joined by sorting both sides (``merge``).
Spark judges a table by its packed size and would otherwise send whole ones
through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.columns import UNKNOWN_CATEGORY, pct
from jobscope.session import materialise

FOLDS = 5

CAUTION = 5.0
"""Jobs of the average mix that a trait is taken to have beside those counted."""

WEIGHTS = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
"""Weights that the votes may get."""


LEVELS = 10
"""Levels of certainty at which the share of right guesses is counted."""


def job_traits(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """``(job_id, category, known, fold, traits)`` of every job; ``known`` is NULL without a real category.

    Lacking a company, a location or any skill is a trait too.
    """
    skills = job_skills.groupBy("job_id").agg(F.collect_set(F.concat(F.lit("skill "), "skill_name")).alias("skills"))
    words = F.transform(F.regexp_extract_all(F.lower("title"), F.lit(r"([\p{L}\p{N}+#]+)")), lambda w: F.concat(F.lit("title "), w))
    company = F.concat(F.lit("company "), F.coalesce(F.col("company_id").cast("string"), F.lit("")))
    location = F.concat(F.lit("location "), F.coalesce("location", F.lit("")))
    traits = F.concat(F.coalesce(words, F.array()), F.array(company, location), F.coalesce("skills", F.array(F.lit("skill "))))
    return jobs.join(skills.hint("merge"), "job_id", "left").select(
        "job_id",
        "category",
        F.when(~F.col("category").isin(UNKNOWN_CATEGORY, "NaN"), F.col("category")).alias("known"),
        F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.array_distinct(traits).alias("traits"),
    )


def _learned_from(counts: DataFrame) -> DataFrame:
    """``counts`` by fold, once for each ``model`` that learns from the fold."""
    others = F.array(*[F.pmod(F.col("fold") + i, F.lit(FOLDS)) for i in range(1, FOLDS - 1)])
    return counts.withColumn("model", F.explode(others))


def _by_category(counts: str) -> Column:
    """The map ``counts`` as an array in the order of ``categories``, 0 where absent."""
    return F.transform("categories", lambda c: F.coalesce(F.col(counts)[c], F.lit(0)))


def _models(known: DataFrame) -> DataFrame:
    """One row per fold: the known categories, their ``totals`` over all jobs and their ``prior`` in the fold's model."""
    sizes = known.groupBy("fold", "known").agg(F.count(F.lit(1)).alias("n"))
    totals = sizes.groupBy("known").agg(F.sum("n").alias("n")).agg(F.array_sort(F.collect_list(F.struct("known", "n"))).alias("all"))
    learned = _learned_from(sizes).groupBy("model", "known").agg(F.sum("n").alias("n"))
    counts = learned.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("known", "n"))).alias("counts"))
    folds = totals.select(
        F.explode(F.array(*map(F.lit, range(FOLDS)))).alias("model"), F.col("all.known").alias("categories"), F.col("all.n").alias("totals")
    )
    smoothed = folds.join(counts, "model", "left").withColumn("raw", F.transform(_by_category("counts"), lambda n: n + 1.0))
    return smoothed.select("model", "categories", "totals", F.transform("raw", lambda n: n / _total(F.col("raw"))).alias("prior"))


def _odds(prior: Column, votes: Column, weight: Column) -> Column:
    """Unscaled probability of each category; the largest vote is taken off first, so that none overflows."""
    return F.zip_with(prior, votes, lambda p, v: p * F.exp(weight * (v - F.array_max(votes))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _guess(odds: Column) -> list[Column]:
    """The likeliest category and its probability; NULL where no category is possible."""
    best = F.array_max(odds)
    place = F.array_position(odds, best).cast("int")
    return [F.when(best > 0, F.get("categories", place - 1)).alias("guess"), F.when(best > 0, best / _total(odds)).alias("sure")]


def _votes(traits: DataFrame, models: DataFrame) -> DataFrame:
    """``(job_id, model, votes)``: summed votes for each category, from the models that judge and that test the job."""
    each = traits.select("job_id", "known", "fold", F.explode("traits").alias("trait"))
    counts = each.where(F.col("known").isNotNull()).groupBy("trait", "fold", "known").agg(F.count(F.lit(1)).alias("n"))
    learned = _learned_from(counts).groupBy("trait", "model", "known").agg(F.sum("n").alias("n"))
    table = learned.groupBy("trait", "model").agg(F.map_from_entries(F.collect_list(F.struct("known", "n"))).alias("counts"))
    lift = F.zip_with(_by_category("counts"), "prior", lambda n, p: F.log1p(n / (CAUTION * p)))
    lifts = table.join(models, "model").select("trait", "model", lift.alias("lift"))
    tested = F.when(F.col("known").isNotNull(), F.pmod(F.col("fold") - 1, F.lit(FOLDS)))
    asked = each.select("job_id", "trait", F.explode(F.array_compact(F.array("fold", tested))).alias("model"))
    found = asked.join(lifts.hint("merge"), ["trait", "model"]).groupBy("job_id", "model").agg(F.collect_list("lift").alias("lifts"))
    none = F.transform(F.element_at("lifts", 1), lambda x: F.lit(0.0))
    summed = F.aggregate("lifts", none, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    return found.select("job_id", "model", summed.alias("votes"))


def suggest_categories(traits: DataFrame) -> DataFrame:
    """The likeliest category of every job and the probability that it is right; stored categories stay as they are.

    ``traits`` comes from ``job_traits`` and is read several times, so write it out
    first.  The votes are written out here.  Both figures are NULL where no other job has a known category.
    """
    known = traits.where(F.col("known").isNotNull())
    models = F.broadcast(materialise(_models(known)))  # one row per fold
    votes = materialise(_votes(traits, models))

    tests = votes.join(known.hint("merge"), "job_id").where(F.col("model") != F.col("fold")).join(models, "model")
    weighed = tests.withColumn("weight", F.explode(F.array(*map(F.lit, WEIGHTS))))
    odds = _odds(F.col("prior"), F.col("votes"), F.col("weight"))
    own = F.array_position("categories", F.col("known")).cast("int")
    loss = weighed.select("model", "weight", (F.log(_total(odds)) - F.log(F.get(odds, own - 1))).alias("loss"))
    losses = loss.groupBy("model", "weight").agg(F.round(F.avg("loss"), 9).alias("loss"))
    weights = F.broadcast(materialise(losses.groupBy("model").agg(F.min_by("weight", F.struct("loss", "weight")).alias("weight"))))

    # How often guesses as sure as this one were right, on the same held-out jobs.
    level = F.floor(F.col("sure") * LEVELS).alias("level")
    guessed = tests.join(weights, "model").select("model", "known", *_guess(odds))
    right = F.count_if(F.col("guess") == F.col("known")) + CAUTION * F.avg("sure")
    held = guessed.groupBy("model", level).agg((right / (F.count(F.lit(1)) + CAUTION)).alias("held"))

    judged = traits.withColumnRenamed("fold", "model").join(votes.hint("merge"), ["job_id", "model"], "left").join(weights, "model", "left")
    is_own = F.transform("categories", lambda c: F.when(c == F.col("known"), 1).otherwise(0))
    others = F.zip_with("totals", is_own, lambda n, one: (n - one).cast("double"))
    silent = F.transform("totals", lambda n: F.lit(0.0))
    odds = _odds(others, F.coalesce("votes", silent), F.coalesce("weight", F.lit(0.0)))
    final = judged.join(models, "model").select("job_id", "category", "model", *_guess(odds)).withColumn("level", level)
    return final.join(F.broadcast(held), ["model", "level"], "left").select(
        "job_id", "category", F.col("guess").alias("suggested_category"), F.coalesce("held", "sure").alias("confidence")
    )


def suggestion_quality(suggestions: DataFrame) -> DataFrame:
    """One row on the jobs with a known category: share of right suggestions, share of the commonest category, mean confidence."""
    known = suggestions.where(~F.col("category").isin(UNKNOWN_CATEGORY, "NaN"))
    right = F.count_if(F.col("category") == F.col("suggested_category"))
    per_category = known.groupBy("category").agg(F.count(F.lit(1)).alias("n"), right.alias("right"), F.sum("confidence").alias("confidence"))
    jobs = F.sum("n")
    return per_category.agg(
        jobs.alias("jobs"),
        pct(F.sum("right"), jobs).alias("right_pct"),
        pct(F.max("n"), jobs).alias("commonest_pct"),
        pct(F.sum("confidence"), jobs).alias("confidence_pct"),
    )
