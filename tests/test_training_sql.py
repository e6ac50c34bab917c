"""Training-set queries that plain SQL can state, compared with DuckDB on sf0.01 and the odd tables."""

import os

import pytest

from molforge.plans import reference_sql as R
from molforge.plans import training_jobs as tj

from compare import assert_same_rows, duck

CASES = {
    "eligible_labelled_pairs": tj.eligible_labelled_pairs,
    "task_index": tj.task_index,
    "distinct_structures": tj.distinct_structures,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name, scale):
    loc = os.path.join(data_dir, scale)
    assert_same_rows(CASES[name](spark, loc), duck(loc, R.TRAINING_SQL[name]))
