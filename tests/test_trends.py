"""Change points of yards per run: planted ones are found, and series without any give none."""

from __future__ import annotations

import datetime as dt

import numpy as np

from yardline.operators.trends import stretches, ypr_change_points

PLAY = "offense_team string, game_date date, is_rush int, yards int"


def series(seed: int, means: list[float]):
    """Made-up runs and yards of days with these average yards per run."""
    pick = np.random.default_rng(seed)
    runs = pick.integers(10, 40, len(means)).astype(float)
    return runs, np.round(runs * means + pick.normal(0, 5, len(means)) * np.sqrt(runs))


def best_by_trying_all(runs, yards, price):
    """The least cost of any division of a short series into stretches of at least two days."""
    n = len(runs)
    mean = yards / runs

    def cost(a, b):
        level = yards[a:b].sum() / runs[a:b].sum()
        return (runs[a:b] * (mean[a:b] - level) ** 2).sum()

    divisions = ([0, *(k for k in range(1, n) if cuts >> k & 1), n] for cuts in range(0, 1 << n, 2))
    allowed = (d for d in divisions if min(np.diff(d)) >= 2)
    return min(allowed, key=lambda d: sum(map(cost, d, d[1:])) + price * (len(d) - 2))[:-1]


def test_the_division_found_is_the_best_of_all():
    from statistics import NormalDist

    found = 0
    for seed in range(40):
        runs, yards = series(seed, [4.0] * 4 + [7.0] * 3 + [3.0] * 4)
        noise = np.mean(np.diff(yards / runs) ** 2 / (1 / runs[1:] + 1 / runs[:-1]))
        price = noise * NormalDist().inv_cdf(1 - 0.2 / 22) ** 2
        starts = stretches(runs, yards, false_alarms=0.2, min_stretch=2)
        assert starts == best_by_trying_all(runs, yards, price)
        found += len(starts) > 1
    assert found > 5


def test_flat_series_are_seldom_divided():
    assert sum(len(stretches(*series(seed, [4.3] * 85), false_alarms=0.01)) > 1 for seed in range(1000)) <= 20


def test_planted_changes_are_found():
    close = 0
    for seed in range(200):
        starts = stretches(*series(seed, [4.0] * 40 + [6.5] * 20 + [4.0] * 40))
        assert len(starts) == 3
        close += abs(starts[1] - 40) + abs(starts[2] - 60) <= 4
    assert close >= 190


def test_changes_by_offense(spark):
    day = lambda k: dt.date(2020, 9, 1) + dt.timedelta(days=7 * k)
    # Yards alternate from run to run and day to day, so averages are exact and days still differ.
    rows = [("UP", day(k), 1, (3 if k < 15 else 8) + (k + r) % 2) for k in range(30) for r in range(9)]
    rows += [("FLAT", day(k), 1, 4 + (k + r) % 2) for k in range(30) for r in range(9)]
    rows += [("FEW", day(k), 1, 1 if k < 9 else 90) for k in range(19)]
    odd = [(None, day(1), 1, 99), ("UP", None, 1, 99), ("UP", day(1), 0, 99), ("UP", day(1), None, 99), ("NONE", day(1), 1, None)]
    found = ypr_change_points(spark.createDataFrame(rows + odd, PLAY).repartition(5)).orderBy("offense_team", "first_date").collect()
    assert [(r.offense_team, r.first_date, r.last_date, r.days, r.runs) for r in found] == [
        ("FEW", day(0), day(18), 19, 19), ("FLAT", day(0), day(29), 30, 270), ("NONE", day(1), day(1), 1, 1),
        ("UP", day(0), day(14), 15, 135), ("UP", day(15), day(29), 15, 135),
    ]
    assert [r.change is None for r in found] == [True, True, True, True, False]
    assert abs(found[3].ypr - 3.5) < 0.1 and abs(found[4].ypr - 8.5) < 0.1 and found[4].change == found[4].ypr - found[3].ypr
    assert ypr_change_points(spark.createDataFrame([], PLAY)).count() == 0
    missing = spark.createDataFrame([("X", day(k), 1, None) for k in range(25)], PLAY)
    assert [tuple(r) for r in ypr_change_points(missing).collect()] == [("X", day(0), day(24), 25, 25, 0.0, None)]
