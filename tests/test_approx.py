"""Sketch-based summaries obey the rank rule against exact sorted values."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from stockyard.operators import approx
from stockyard.plans import incremental
from stockyard.session import work_path
from stockyard.sources.tables import read_prices, read_stocks
from tests.conftest import duck
from stockyard.operators.industry import _industry_rows_sql
from stockyard.operators.prepare import QUOTES_SQL


def accepted(values: list[float], q: float, answer) -> bool:
    values = sorted(values)
    n = len(values)
    if n == 0:
        return answer is None
    target = math.ceil(q * n)
    slack = 0.01 * n + 1
    return any(v == answer and abs(k - target) <= slack for k, v in enumerate(values, start=1))


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return read_prices(spark, sf001), read_stocks(spark, sf001)


def test_median_gain_rank_rule(frames, sf001):
    prices, stocks = frames
    got = {(r.sector, r.industry, r.year): r.median_gain
           for r in approx.median_daily_gain_per_industry_year(prices, stocks).collect()}
    groups = defaultdict(list)
    for s, i, y, g in duck(sf001).execute(f"SELECT sector, industry, year, gain FROM ({_industry_rows_sql()}) r").fetchall():
        groups[(s, i, y)].append(g)
    assert set(got) == set(groups)
    for key, gains in groups.items():
        assert accepted([g for g in gains if g is not None], 0.5, got[key]), key


def test_volume_quartiles_rank_rule(frames, sf001):
    prices, stocks = frames
    got = {(r.ticker, r.year): r for r in approx.volume_quartiles_per_ticker_year(prices, stocks).collect()}
    groups = defaultdict(list)
    for t, y, v in duck(sf001).execute(
        f"SELECT ticker, CAST(year(date) AS INTEGER), volume FROM ({QUOTES_SQL}) q"
    ).fetchall():
        groups[(t, y)].append(v)
    assert set(got) == set(groups)
    for key, vols in groups.items():
        vals = [v for v in vols if v is not None]
        r = got[key]
        for q, answer in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert accepted(vals, q, answer), (key, q)
        if vals:
            assert r.q1 <= r.q2 <= r.q3


def test_trailing_gains_from_stored_summaries_obey_the_rank_rule(spark, frames, sf001):
    prices, stocks = frames
    root = work_path(spark, "gain-sketches")
    low, high = prices.agg({"seq": "min"}).first()[0], prices.agg({"seq": "max"}).first()[0]
    for k in (1, 2, 3):
        incremental.incremental_gain_sketches(spark, prices, stocks, root, upto_seq=low + (high - low) * k // 3)
        if k == 2:
            incremental.compact_gain_sketches(spark, root)
    assert incremental.incremental_gain_sketches(spark, prices, stocks, root) is None
    got = {(r.sector, r.industry, r.month): r for r in incremental.read_trailing_gain_quantiles(spark, root).collect()}
    months = defaultdict(list)
    for s, i, d, g in duck(sf001).execute(f"SELECT sector, industry, CAST(date_trunc('month', date) AS DATE), gain FROM ({_industry_rows_sql()}) r").fetchall():
        months[(s, i, d)].append(g)
    assert set(got) == set(months)
    for (s, i, day), row in got.items():
        trailing = [day.replace(year=day.year + (day.month - 1 - back) // 12, month=(day.month - 1 - back) % 12 + 1) for back in range(12)]
        gains = sorted(g for month in trailing for g in months.get((s, i, month), []) if g is not None)
        assert row.gain_count == len(gains)
        for share, answer in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert accepted(gains, share, answer), (s, i, day, share)
