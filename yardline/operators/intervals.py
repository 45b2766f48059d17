"""How sure an offense's yards per run is: bootstrap intervals over its games.

Runs of one game resemble each other, so whole games are drawn again, not runs.
Instead of drawing, every game gets a Poisson weight in each resample, taken
from a hash of the game and the resample. So games need not be in one place,
the weighted totals are whole numbers that add up the same in any order, and
the same rows give the same interval on every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.metrics import flag_set

RESAMPLES = 2000
MIN_GAMES = 15
_GAMES_AT_ONCE = 256


def _poisson_steps() -> np.ndarray:
    """Where a uniform 64-bit number turns into the next greater Poisson weight of mean 1."""
    chances = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return (np.minimum(chances, 1 - 2**-53) * 2.0**64).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The final mixing of SplitMix64, which spreads neighbouring numbers evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _resampled_totals(resamples: int):
    """Weighted games, runs and yards of each offense in each resample, as far as one task sees them."""
    steps = _poisson_steps()
    streams = _mixed(np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for offense, games in batch.groupby("offense_team"):
                total = np.zeros((3, resamples), np.int64)
                for start in range(0, len(games), _GAMES_AT_ONCE):
                    part = games.iloc[start : start + _GAMES_AT_ONCE]
                    seeds = part["seed"].to_numpy().view(np.uint64)
                    weights = np.searchsorted(steps, _mixed(seeds[:, None] ^ streams), side="right")
                    total += np.stack([np.ones(len(part), np.int64), part["runs"], part["yards"]]) @ weights
                yield pd.DataFrame(
                    {"offense_team": offense, "resample": np.arange(resamples), "drawn": total[0], "runs": total[1], "yards": total[2]}
                )

    return totals


def ypr_intervals(plays: DataFrame, min_games: int = MIN_GAMES, resamples: int = RESAMPLES) -> DataFrame:
    """Yards per run of each offense with a 95 % interval; NULL bounds with fewer than ``min_games`` games.

    Runs without yards count as 0 yards. Resamples differ in their number of
    games, so each one's distance from the offense's figure is scaled to the
    number that the offense has. With 2,000 resamples, a bound is within some
    2 % of the interval's width of where endless resamples would put it.
    """
    runs = plays.where(flag_set("is_rush") & F.col("offense_team").isNotNull() & F.col("game_id").isNotNull())
    games = runs.groupBy("offense_team", "game_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(F.coalesce("yards", F.lit(0))).alias("yards")
    )
    seeded = games.select("offense_team", F.xxhash64("game_id").alias("seed"), "runs", "yards")
    drawn = seeded.mapInPandas(
        _resampled_totals(resamples), "offense_team string, resample int, drawn long, runs long, yards long"
    )
    totals = drawn.groupBy("offense_team", "resample").agg(*[F.sum(c).alias(f"{c}_drawn") for c in ("drawn", "runs", "yards")])
    found = games.groupBy("offense_team").agg(
        F.count(F.lit(1)).alias("games"), F.sum("runs").alias("runs"), (F.sum("yards") / F.sum("runs")).alias("ypr")
    )
    distance = F.col("yards_drawn") / F.nullif("runs_drawn", F.lit(0)) - F.col("ypr")
    resampled = F.col("ypr") + distance * F.sqrt(F.col("drawn_drawn") / F.col("games"))
    return (
        totals.join(found, "offense_team")
        .groupBy("offense_team", "games", "runs", "ypr")
        .agg(F.percentile(resampled, [0.025, 0.975]).alias("bounds"))
        .select(
            "offense_team", "games", "runs", "ypr",
            *[F.when(F.col("games") >= min_games, F.col("bounds")[i]).alias(name) for i, name in enumerate(("lower", "upper"))],
        )
    )
