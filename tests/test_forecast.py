"""Forecasts of skill shares on shares made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from jobscope.operators.forecast import LEAST_RUNS, demand_forecast, forecast_errors

SKILLS = [f"skill {i}" for i in range(25)]
SCHEMA = "skill_name string, snapshot_id long, seen_at timestamp, rows long, share double"
START = dt.datetime(2026, 1, 5)


def drawn_shares(runs=30, drift=0.0):
    """Counted shares whose true values wander by ``drift`` points from run to run."""
    rng = np.random.default_rng(11)
    true = np.clip(rng.uniform(0, 30, len(SKILLS)) + np.cumsum(rng.normal(0, drift, (runs, len(SKILLS))), axis=0), 0, 100)
    rows = rng.integers(200, 2000, runs)
    return rows, 100 * rng.binomial(rows[:, None], true / 100) / rows[:, None]


def forecasts(spark, rows, shares):
    points = [
        (skill, 100 - run, START + dt.timedelta(days=run), int(rows[run]), float(shares[run, i]))
        for run in range(len(rows))
        for i, skill in enumerate(SKILLS)
    ]
    return demand_forecast(spark.createDataFrame(points, SCHEMA), SKILLS)


@pytest.mark.parametrize("drift", [0.0, 2.0])
def test_past_forecasts_hold_up(spark, drift):
    found = forecasts(spark, *drawn_shares(drift=drift))
    report = forecast_errors(found).head()
    assert report.forecasts == 27 * 25
    assert 80 <= report.within_pct <= 97
    assert report.mean_error <= 1.05 * report.repeat_error
    for r in found.collect():
        if r.earlier_runs < LEAST_RUNS:
            assert r.forecast_pct is r.low_pct is r.high_pct is None
        else:
            assert 0 <= r.low_pct <= r.forecast_pct <= r.high_pct <= 100
        assert (r.snapshot_id is None) == (r.actual_pct is None) == (r.earlier_runs == 30)


def test_later_runs_change_no_forecast(spark):
    rows, shares = drawn_shares()
    long = {(r.skill_name, r.earlier_runs): r for r in forecasts(spark, rows, shares).collect()}
    short = forecasts(spark, rows[:9], shares[:9]).collect()
    assert len(short) == 10 * 25
    for r in short:
        same = long[r.skill_name, r.earlier_runs]
        if r.earlier_runs >= LEAST_RUNS:
            assert tuple(r)[4:] == pytest.approx(tuple(same)[4:])


def test_mean_of_equal_runs(spark):
    found = forecasts(spark, [100] * 3, np.full((3, 25), 8.0)).where("snapshot_id is null").collect()
    assert {tuple(r)[2:] for r in found} == {(3, None, 8.0, 8.0, 8.0)}


def test_no_runs_yet(spark):
    found = demand_forecast(spark.createDataFrame([], SCHEMA), ["SQL", "SQL"]).collect()
    assert [tuple(r) for r in found] == [(None, "SQL", 0, None, None, None, None)]
