"""When an offense's yards per run changed for good: change points over its game days.

Plays are reduced to one row per offense and day first. Of all ways to cut an
offense's days into stretches with one average each, the best is then found
with prefix sums. Every cut has a price, set so that an offense that never
changed is seldom cut.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.metrics import flag_set

MIN_STRETCH = 3
MIN_DAYS = 20
FALSE_ALARMS = 0.001
STRETCH_TYPE = "offense_team string, first_date date, last_date date, days int, runs long, ypr double, change double"


def stretches(runs: np.ndarray, yards: np.ndarray, false_alarms: float = FALSE_ALARMS, min_stretch: int = MIN_STRETCH) -> list[int]:
    """Where the stretches of equal yards per run begin, the first at 0, from each day's runs and yards.

    Days differ by chance, the more so the fewer runs they have. How much is
    learned from neighbouring days, which a lasting change hardly affects.
    """
    n = len(runs)
    daily = yards / runs
    noise = float(np.mean(np.diff(daily) ** 2 / (1 / runs[1:] + 1 / runs[:-1]))) if n > 1 else 0.0
    price = noise * NormalDist().inv_cdf(1 - false_alarms / (2 * n)) ** 2
    all_runs, all_yards = (np.concatenate([[0.0], np.cumsum(x)]) for x in (runs, yards - runs * (yards.sum() / runs.sum())))
    # best[j]: the least cost of the first j days, less the sum of squares that every division shares.
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    for j in range(min_stretch, n + 1):
        i = np.arange(j - min_stretch + 1)
        costs = best[i] - (all_yards[j] - all_yards[i]) ** 2 / (all_runs[j] - all_runs[i]) + np.where(i > 0, price, 0.0)
        last[j] = np.argmin(costs)
        best[j] = costs[last[j]]
    starts, at = [], n
    while at > 0:
        at = int(last[at])
        starts.append(at)
    return starts[::-1]


def ypr_change_points(
    plays: DataFrame, min_days: int = MIN_DAYS, false_alarms: float = FALSE_ALARMS, min_stretch: int = MIN_STRETCH
) -> DataFrame:
    """The stretches of game days over which each offense's yards per run held steady.

    ``change`` is the difference to the stretch before, NULL in an offense's
    first. An offense that never changed has one row, and so has one with fewer
    than ``min_days`` game days, too few to tell. ``false_alarms`` is about the
    chance that an offense without any change is divided. Changes that last
    fewer than ``min_stretch`` days are not looked for. Runs without yards count
    as 0 yards; runs without an offense or a date are left out.
    """

    def divided(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("game_date", ignore_index=True)
        runs, yards, dates = (days[c].to_numpy() for c in ("runs", "yards", "game_date"))
        starts = stretches(runs, yards, false_alarms, min_stretch) if len(days) >= max(min_days, min_stretch) else [0]
        rows, before = [], None
        for start, end in zip(starts, [*starts[1:], len(days)]):
            ypr = yards[start:end].sum() / runs[start:end].sum()
            change = None if before is None else ypr - before
            rows.append((key[0], dates[start], dates[end - 1], end - start, runs[start:end].sum(), ypr, change))
            before = ypr
        return pd.DataFrame(rows, columns=[part.split()[0] for part in STRETCH_TYPE.split(", ")])

    runs = plays.where(flag_set("is_rush") & F.col("offense_team").isNotNull() & F.col("game_date").isNotNull())
    days = runs.groupBy("offense_team", "game_date").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.coalesce("yards", F.lit(0))).alias("yards")
    )
    return days.groupBy("offense_team").applyInPandas(divided, STRETCH_TYPE)
