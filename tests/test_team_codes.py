"""The nearest team codes equal those of comparing every code with every team."""

from __future__ import annotations

import random

from yardline.operators.team_codes import team_code_repair


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    letters = "ABC"
    cut = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    edited = {x + y[1:] for x, y in cut} | {x + c + y[k:] for x, y in cut for c in letters for k in (0, 1)}
    return b in edited


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(5)
    code = lambda: "".join(pick.choice("ABC") for _ in range(pick.randint(1, 5)))
    known = sorted({code() for _ in range(25)})
    used = [code() for _ in range(300)] + ["a b", " ab ", "", "  ", None, "X" * 100_000]
    plays = spark.createDataFrame([(c, known[0]) for c in used], "offense_team string, defense_team string")
    got = {r.code: r for r in team_code_repair(plays, spark.createDataFrame([(t,) for t in known], "team_code string")).collect()}
    assert set(got) == {c for c in used if c is not None} - set(known)
    for c, row in got.items():
        spelling = " ".join(c.split()).upper()
        near = [t for t in known if t == spelling] or [t for t in known if spelling and within_one_edit(spelling, t)]
        assert (row.nearest or []) == near and row.plays == used.count(c)
        assert row.team_code == (near[0] if len(near) == 1 else None)
        assert row.edits == (None if not near else int(near != [spelling]))


def test_without_teams_nothing_is_near(spark):
    plays = spark.createDataFrame([("SF", None)], "offense_team string, defense_team string")
    teams = spark.createDataFrame([], "team_code string")
    assert [tuple(r) for r in team_code_repair(plays, teams).collect()] == [("SF", 1, None, None, None)]
    assert team_code_repair(plays.limit(0), teams).count() == 0
