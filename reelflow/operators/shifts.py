"""When the share of failures in a series changed for good.

A series of windows, each with its rows and failures, is divided into periods so that the
cost of all periods together is least: each period costs a penalty and what its own share
of failures leaves unexplained (the negative log-likelihood).  The best division up to
each window follows from the best ones before it.  Starts of a period that can never
become best again are dropped on the way, which changes no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

_ROUNDING = 1e-9


def _unexplained(rows: np.ndarray, failed: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for part in (failed, rows - failed):
        some = part > 0
        total[some] -= part[some] * np.log(part[some] / rows[some])
    return total


def best_periods(rows: np.ndarray, failed: np.ndarray, penalty: float | None = None) -> list[tuple[int, int]]:
    """The cheapest division of windows 0 to n - 1 into periods, as (first, last) windows."""
    n = len(rows)
    penalty = 2 * np.log(n) if penalty is None and n else penalty or 0.0
    all_rows, all_failed = (np.concatenate([[0], np.cumsum(v, dtype=float)]) for v in (rows, failed))
    cost, came_from, starts = np.zeros(n + 1), np.zeros(n + 1, int), np.array([0])
    for end in range(1, n + 1):
        own = cost[starts] + _unexplained(all_rows[end] - all_rows[starts], all_failed[end] - all_failed[starts])
        best = int(own.argmin())
        cost[end], came_from[end] = own[best] + penalty, starts[best]
        starts = np.append(starts[own <= cost[end] + _ROUNDING], end)
    periods = []
    while n:
        periods.append((int(came_from[n]), n - 1))
        n = came_from[n]
    return periods[::-1]


def share_shifts(series: DataFrame, group: str, window: str, penalty: float | None = None) -> DataFrame:
    """Periods of each ``group`` between lasting changes of its share of failures.

    ``series`` has one row per group and ``window`` (a timestamp) with the counts
    ``messages`` and ``failed``.  Returns group, first and last (windows), messages,
    failed and failure_share.  A group's windows are as few as the time they cover has
    hours or days, whatever the number of messages, so one task takes them together.
    The penalty of a period defaults to twice the logarithm of the number of windows.
    """

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        messages, failed = rows["messages"].to_numpy(), rows["failed"].to_numpy()
        periods = best_periods(messages, failed, penalty)
        n, f = ([int(v[a : b + 1].sum()) for a, b in periods] for v in (messages, failed))
        at = rows["at"].to_numpy()
        return pd.DataFrame({
            group: rows[group].iloc[0], "first": [at[a] for a, _ in periods], "last": [at[b] for _, b in periods],
            "messages": n, "failed": f, "failure_share": [y / x for x, y in zip(n, f)],
        })

    schema = f"{group} string, first long, last long, messages long, failed long, failure_share double"
    timed = series.select(group, F.unix_micros(window).alias("at"), "messages", "failed")
    found = timed.groupBy(group).applyInPandas(divide, schema)
    return found.withColumns({"first": F.timestamp_micros("first"), "last": F.timestamp_micros("last")})
