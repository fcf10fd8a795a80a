"""Forecasts of each skill's share of the postings in the next collection run.

Shares of a run are counts of a few hundred postings, so part of every change
is chance.  The forecast is the mean share over the latest runs; how many runs
it takes is decided before each run by what would have missed least so far,
over all skills.  The bounds are as wide as those earlier misses were, in
proportion to the chance error that a share of its size has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.columns import pct

SPANS = (1, 3, 10, None)
"""Latest runs whose mean may serve as the forecast; None takes all."""

LEAST_RUNS = 3
"""Runs needed before the first forecast."""

WIDTH = 1.645
"""Standard errors on either side that hold nine of ten normal errors."""


def _chance_error(share: Column, rows: Column) -> Column:
    """Standard error of a percentage counted over ``rows``; that of one row where nothing was counted."""
    return F.sqrt((share + 100.0 / rows) * 100.0 / rows)


def demand_forecast(shares: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Forecast, bounds and actual share of every skill and run, and of the run to come (NULL ``snapshot_id``).

    ``shares`` comes from ``skill_shares``.  Every figure is learned from earlier
    runs only, so later runs change none.  Below ``LEAST_RUNS`` earlier runs
    there is no forecast.
    """
    names = [(name,) for name in dict.fromkeys(vocabulary)]
    coming = shares.sparkSession.createDataFrame(names, "skill_name string")
    points = shares.unionByName(coming, allowMissingColumns=True)
    order = Window.partitionBy("skill_name").orderBy(F.col("snapshot_id").isNull(), "seen_at", "snapshot_id")
    means = [F.avg("share").over(order.rowsBetween(-span if span else Window.unboundedPreceding, -1)) for span in SPANS]
    known = points.select(
        "skill_name",
        "snapshot_id",
        "share",
        (F.row_number().over(order) - 1).cast("long").alias("earlier_runs"),
        F.lag("rows").over(order).alias("rows"),
        F.array(*means).alias("means"),
    )

    tried = known.select("earlier_runs", "share", "rows", F.posexplode("means").alias("span", "mean"))
    miss = F.col("share") - F.col("mean")
    misses = tried.groupBy("earlier_runs", "span").agg(
        F.count(miss).alias("n"),
        F.sum(F.abs(miss)).alias("missed"),
        F.sum(F.pow(miss / _chance_error(F.col("mean"), F.col("rows")), F.lit(2))).alias("squares"),
    )
    before = Window.partitionBy("span").orderBy("earlier_runs").rowsBetween(Window.unboundedPreceding, -1)
    so_far = misses.select("earlier_runs", "span", *[F.sum(c).over(before).alias(c) for c in ("n", "missed", "squares")])
    # Rounded, so that spans with equal misses tie whatever the order of the sums; the longest then wins.
    least = F.struct(F.round(F.col("missed") / F.col("n"), 9), -F.col("span"))
    chosen = so_far.where(F.col("earlier_runs") >= LEAST_RUNS).groupBy("earlier_runs").agg(
        F.min_by(F.struct("span", F.sqrt(F.col("squares") / F.col("n")).alias("spread")), least).alias("best")
    )

    forecast = F.col("means")[F.col("best.span")]
    margin = WIDTH * F.col("best.spread") * _chance_error(forecast, F.col("rows"))
    has = F.col("best").isNotNull()
    return known.join(chosen, "earlier_runs", "left").select(
        "snapshot_id",
        "skill_name",
        "earlier_runs",
        F.col("share").alias("actual_pct"),
        F.when(has, forecast).alias("forecast_pct"),
        F.when(has, F.greatest(forecast - margin, F.lit(0.0))).alias("low_pct"),
        F.when(has, F.least(forecast + margin, F.lit(100.0))).alias("high_pct"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row on past forecasts: their mean error, that of repeating the previous share, and the share within bounds."""
    previous = F.lag("actual_pct").over(Window.partitionBy("skill_name").orderBy("earlier_runs"))
    past = forecasts.withColumn("previous", previous).where(F.col("actual_pct").isNotNull() & F.col("forecast_pct").isNotNull())
    within = F.col("actual_pct").between(F.col("low_pct"), F.col("high_pct"))
    return past.agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(F.col("actual_pct") - F.col("forecast_pct"))).alias("mean_error"),
        F.avg(F.abs(F.col("actual_pct") - F.col("previous"))).alias("repeat_error"),
        pct(F.count_if(within), F.count(F.lit(1))).alias("within_pct"),
    )
