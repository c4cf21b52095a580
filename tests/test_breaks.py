"""The cheapest split of a series, against trying every split."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import statistics

import numpy as np
import pytest

from window_uniques.operators.breaks import best_split, level_stretches


def _cheapest(values):
    n = len(values)
    steps = [abs(a - b) for a, b in zip(values, values[1:])]
    penalty = 2 * statistics.median(steps or [0]) ** 2 * math.log(n)
    best = None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, edges[:-1])
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_equals_trying_every_split(seed):
    rnd = np.random.default_rng(seed)
    values = np.round(rnd.normal(0, 1, 11) + 6 * (np.arange(11) > seed % 9), 3)
    assert best_split(values) == _cheapest(values.tolist())


def test_flat_and_short_series():
    assert best_split(np.full(9, 0.1)) == [0]
    assert best_split(np.array([5.0])) == [0]
    assert best_split(np.array([1.0] * 5 + [2.0] * 5)) == [0, 5]


def test_many_series_side_by_side(spark):
    day = lambda i: dt.date(2024, 10, 1) + dt.timedelta(days=2 * i)
    rows = [(site, day(i), float(i % 2 + 50 * (i >= site))) for site in (10, 20) for i in range(30)]
    got = level_stretches(spark.createDataFrame(rows, "site int, day date, drift double"), ("site",)).collect()
    assert sorted((r.site, r.first_day, r.last_day, r.days) for r in got) == [
        (10, day(0), day(9), 10), (10, day(10), day(29), 20), (20, day(0), day(19), 20), (20, day(20), day(29), 10)
    ]
    assert level_stretches(spark.createDataFrame([], "day date, drift double")).isEmpty()
