"""Published target lists read by Spark against the same reading in DuckDB's JSON functions."""

import os

import pytest

from molforge.plans import reference_sql as R
from molforge.plans import release_jobs as rj

from compare import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_target_lists_match_sql(spark, data_dir, scale):
    loc = os.path.join(data_dir, scale)
    assert_same_rows(rj.release_target_lists(spark, loc), duck(loc, R.RELEASE_SQL["release_target_lists"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_target_changes_match_sql(spark, data_dir, scale):
    loc = os.path.join(data_dir, scale)
    assert_same_rows(rj.release_target_changes(spark, loc), duck(loc, R.RELEASE_SQL["release_target_changes"]))
