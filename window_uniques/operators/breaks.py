"""Where the level of a daily series changes: the best split into stretches of one mean.

Of all ways to cut a series into stretches, the one of least cost is found by dynamic
programming.  A stretch costs the squared distances from its mean plus a penalty that
grows with the noise of the series, so that noise alone makes no break.  The work grows with
the square of a series' days, that is with the calendar and not with the data; many series
are split side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

_OUT = "first_day date, last_day date, days long, drift double"


def best_split(values: np.ndarray) -> list[int]:
    """First positions of the stretches of the cheapest split; of equal costs, the fewest stretches."""
    n = len(values)
    steps = np.abs(np.diff(values))
    penalty = 2 * np.median(steps) ** 2 * np.log(n) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    slack = 1e-12 * (squares[-1] + n * penalty)
    cost, parts, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        at = np.arange(end)
        apart = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - at)
        total = cost[:end] + np.maximum(apart, 0) + penalty
        close = np.flatnonzero(total <= total.min() + slack)
        begin[end] = close[np.argmin(parts[close])]
        cost[end], parts[end] = total[begin[end]], parts[begin[end]] + 1
    firsts, at = [], n
    while at:
        at = int(begin[at])
        firsts.append(at)
    return firsts[::-1]


def level_stretches(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Stretches of successive days between which the mean of ``drift`` changed.

    ``series`` has one row for each ``day`` (and value of ``keys``) with ``drift``; days without a
    row are skipped.  Returns ``keys``, ``first_day``, ``last_day``, ``days`` and the mean ``drift``.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day", ignore_index=True)
        first = best_split(rows["drift"].to_numpy())
        stretch = np.searchsorted(first, np.arange(len(rows)), "right")
        out = rows.groupby(stretch).agg(first_day=("day", "first"), last_day=("day", "last"), days=("day", "size"), drift=("drift", "mean"))
        return out.assign(**{k: rows[k].iloc[0] for k in keys})[[*keys, "first_day", "last_day", "days", "drift"]]

    key_types = "".join(f"{k} {series.schema[k].dataType.simpleString()}, " for k in keys)
    return series.select(*keys, "day", "drift").groupBy(*keys).applyInPandas(split, key_types + _OUT)
