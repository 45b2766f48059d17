"""Every report with expected-result SQL returns the same bag of rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import table_folders
from tests.helpers import bag, sql_rows
from yardline.operators import  repair
from yardline.sources.tables import read_plays, read_teams


@pytest.mark.parametrize("folder", table_folders())
def test_repairs_match_expected_sql(spark, folder):
    got = repair.repair_plays(read_plays(spark, folder), read_teams(spark, folder))
    assert bag(got.collect()) == sql_rows(folder, repair.REPAIRED_PLAYS_SQL)
