"""Days on which a daily series moved to a new level."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this part count as equal.
ROUNDING = 1e-9


def level_cuts(values: np.ndarray) -> list[int]:
    """Where to cut a series into runs of one level each: the first position of every run but the first.

    The cost is each value's squared distance from its run's mean, added up, plus a penalty per cut that grows with the
    usual change between neighbours. Of all ways to cut the cheapest is taken; of equally cheap ones the one with
    fewest cuts, then the one that cuts earliest. Dynamic programming goes from the end to the start, as
    the best way to cut the rest doesn't depend on what comes before.
    """
    n = len(values)
    if n < 2:
        return []
    penalty = 2 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    slack = ROUNDING * (1 + squares[-1])
    cost, cuts, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n], cuts[n] = -penalty, -1
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(spread, 0) + penalty + cost[ends]
        cheapest = ends[total <= total.min() + slack]
        best = cheapest[np.argmin(cuts[cheapest])]
        cost[start], cuts[start], following[start] = total[best - start - 1], cuts[best] + 1, best
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def engagement_shifts(daily: DataFrame) -> DataFrame:
    """(campaign_id, keyword, shift_day, level_before, level_after) for each shift of a keyword's daily engagement.

    ``daily`` has ``campaign_id``, ``keyword``, ``created_day`` and ``engagement_sum``. Days without either of the last two are
    skipped. Cuts are sought on logarithms, levels are mean sums. Each series, one row a day, is one task's work.
    """

    def shifts(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("created_day")
        sums = series["engagement_sum"].to_numpy(dtype=float)
        cuts = level_cuts(np.log1p(np.maximum(sums, 0)))
        levels = [part.mean() for part in np.split(sums, cuts)]
        return pd.DataFrame(
            {
                "campaign_id": key[0], "keyword": key[1], "shift_day": series["created_day"].to_numpy()[cuts],
                "level_before": levels[:-1], "level_after": levels[1:],
            }
        )

    known = daily.where(F.col("created_day").isNotNull() & F.col("engagement_sum").isNotNull())
    schema = "campaign_id long, keyword string, shift_day date, level_before double, level_after double"
    return known.select("campaign_id", "keyword", "created_day", "engagement_sum").groupBy("campaign_id", "keyword").applyInPandas(shifts, schema)
