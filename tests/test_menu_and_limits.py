"""Picking reports from the menu, and the cheap unordered look at the table."""

from __future__ import annotations

from collections import Counter

import pytest

from yardline.operators import reports
from yardline.plans.menu import MENU, report_by_choice
from yardline.sources.tables import read_plays


@pytest.mark.parametrize("choice", sorted(MENU))
def test_menu_numbers_and_names_agree(spark, small, choice):
    plays = read_plays(spark, small)
    by_number = report_by_choice(plays, choice).collect()
    by_name = report_by_choice(plays, MENU[choice]).collect()
    assert by_number == by_name


def test_default_choice_is_total_sacks(spark, small):
    plays = read_plays(spark, small)
    assert report_by_choice(plays).collect() == reports.total_sacks(plays).collect()


@pytest.mark.parametrize("choice", ["0", "9", "logout", "", "touchdowns"])
def test_unknown_choice_raises(spark, small, choice):
    with pytest.raises(ValueError):
        report_by_choice(read_plays(spark, small), choice)


@pytest.mark.parametrize("n", [0, 1, 50, 10_000_000])
def test_limit_rows_is_a_sub_bag(spark, small, n):
    plays = read_plays(spark, small)
    rows = reports.limit_rows(plays, n).collect()
    everything = Counter(map(tuple, plays.collect()))
    assert len(rows) == min(n, sum(everything.values()))
    assert not Counter(map(tuple, rows)) - everything
