"""Pick a season report by its menu number or by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from yardline.operators import reports

# Menu numbers of the season reports, in menu order.
MENU: dict[str, str] = {
    "1": "total_sacks",
    "2": "total_rushing_yards",
    "3": "total_penalty_yards",
    "4": "run_plays_right_guard",
    "5": "total_shotgun_plays",
    "6": "yards_per_rush",
    "7": "preview_plays",
}

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_sacks": reports.total_sacks,
    "total_rushing_yards": reports.total_rushing_yards,
    "total_penalty_yards": reports.total_penalty_yards,
    "run_plays_right_guard": reports.run_plays_right_guard,
    "total_shotgun_plays": reports.total_shotgun_plays,
    "yards_per_rush": reports.yards_per_rush,
    "preview_plays": reports.preview_plays,
    "season_summary": reports.season_summary,
}


def report_by_choice(plays: DataFrame, choice: str | int = "1") -> DataFrame:
    """The report chosen by menu number ('1' to '7') or by name; anything else raises ValueError."""
    key = str(choice).strip()
    name = MENU.get(key, key.lower())
    if name not in REPORTS:
        options = ", ".join([*MENU, *REPORTS])
        raise ValueError(f"unknown report choice {choice!r}; choose one of: {options}")
    return REPORTS[name](plays)
