"""Every query with a reference statement matches it on the landed tables."""

import os

import pytest
from oracle import diff, duck

from lanestat.plans import  raw_zone
from lanestat.plans.reference_sql import UNIQUE_COUNTS_OVER_RUNS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_counts_are_within_two_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = {row[:3]: row[3:] for row in duck(tables).execute(UNIQUE_COUNTS_OVER_RUNS_SQL).fetchall()}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in raw_zone.unique_counts_over_runs(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(f - e) <= 0.02 * e for key in exact for f, e in zip(found[key], exact[key]))
