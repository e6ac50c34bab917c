"""Metric operators against direct computations on small built rows."""

import math
import random

import pytest
from molforge.operators import releases as R


def brute_auc(cells):
    pos = [p for y, p in cells if y == 1]
    neg = [p for y, p in cells if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def cells(spark):
    rnd = random.Random(7)
    rows = []
    # One hot target holding most cells, with many tied scores; one target with one class.
    for i in range(3000):
        rows.append(("hot", i, rnd.randint(0, 1), rnd.randint(0, 20) / 20))
    for i in range(200):
        rows.append(("t2", i, rnd.randint(0, 1), rnd.random()))
    for i in range(5):
        rows.append(("one_class", i, 1, rnd.random()))
    rows.append(("t2", 999, 1, 0.5))
    return spark.createDataFrame(rows, "target_public_id string, molregno long, label int, proba double"), rows


def test_release_parsing(spark):
    # Made-up release files in both shapes, with odd spacing and trailing newlines.
    files = spark.createDataFrame([
        (1, 35, "targets", "t.json", '["B2", "A1",\n "Z9"]\n'),
        (2, 36, "targets", "t.json", '["A1","B2","C3"]'),
        (3, 35, "metrics", "m.json", '{"test_auc": [0.5, 0.7], "test_acc":0.8}\n'),
    ], "file_id long, release int, kind string, file_name string, body string")
    targets = spark.createDataFrame([(1, "A1"), (2, "B2")], "tid long, public_id string")
    lists = R.release_target_lists(files, targets)
    assert sorted((r["release"], r["task_idx"], r["target_public_id"], r["known"]) for r in lists.collect()) == [
        (35, 0, "B2", True), (35, 1, "A1", True), (35, 2, "Z9", False),
        (36, 0, "A1", True), (36, 1, "B2", True), (36, 2, "C3", False)]
    hist = sorted((r["metric"], r["fold"] if r["fold"] is not None else -1, r["value"])
                  for r in R.release_metrics_history(files).collect())
    assert hist == [("test_acc", -1, 0.8), ("test_auc", 0, 0.5), ("test_auc", 1, 0.7)]
    changes = sorted(tuple(r) for r in R.release_target_changes(lists).collect())
    assert changes == [(36, "C3", "added"), (36, "Z9", "removed")]
