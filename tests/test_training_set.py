"""Laws of the training-set layouts on sf0.01, and fingerprint string parsing."""

import os

import pytest
from pyspark.sql import functions as F
from molforge.operators.labels import observed_labels
from molforge.plans.build import TrainingSet
from molforge.sources.tables import Tables


@pytest.fixture(scope="module")
def ts(spark, data_dir):
    return TrainingSet(Tables(spark, os.path.join(data_dir, "sf0.01")))


def test_task_index_order(ts):
    tasks = sorted((r["task_idx"], r["target_public_id"]) for r in ts.tasks.collect())
    ids = sorted(r["target_public_id"] for r in ts.evidence.collect())
    assert [t for _, t in tasks] == ids and [i for i, _ in tasks] == list(range(len(ids)))


def test_pivot_then_unpivot_loses_nothing(ts):
    obs = {(r["molregno"], r["target_public_id"], r["label"]) for r in observed_labels(ts.label_vectors, ts.tasks).collect()}
    training = {r["molregno"] for r in ts.training.collect()}
    want = {(r["molregno"], r["target_public_id"], r["active"]) for r in ts.eligible_pairs.collect()
            if r["molregno"] in training}
    assert obs == want
    lengths = {r["n"] for r in ts.label_vectors.select(F.size("labels").alias("n")).collect()}
    assert lengths == {ts.n_tasks}


def test_task_weights(ts):
    cells = {}
    for r in ts.cells.collect():
        cells[r["task_idx"]] = cells.get(r["task_idx"], 0) + 1
    for r in ts.weights.collect():
        n = cells.get(r["task_idx"], 0)
        assert r["n_labelled"] == n
        assert r["weight"] == (1.0 / n if n else 0.0)


def test_measured_labels_become_dense_ones(spark):
    from molforge.operators import labels as L

    cells = spark.createDataFrame([(1, 2, 1), (1, 0, 0), (3, 1, 1)], "molregno long, task_idx int, active int")
    molecules = spark.createDataFrame([(1,), (2,), (3,)], "molregno long")
    measured = L.measured_labels(cells, molecules)
    assert sorted(map(tuple, measured.collect())) == [(1, [0, 2], [0.0, 1.0]), (2, [], []), (3, [1], [1.0])]
    assert sorted(map(tuple, L.dense_labels(measured, 3).collect())) == [(1, [0.0, -1.0, 1.0]), (2, [-1.0] * 3), (3, [-1.0, 1.0, -1.0])]


def test_wide_labels_are_made_without_a_pivot(spark):
    from molforge.operators import labels as L

    cells = spark.createDataFrame([(1, "T.a", 0, 1), (1, "T c", 2, 0), (3, "T,b", 1, 1)], "molregno long, target_public_id string, task_idx int, active int")
    training = spark.createDataFrame([(1, "C"), (2, "N"), (3, "O")], "molregno long, canonical_smiles string")
    wide = L.wide_label_table(training, cells, ["T.a", "T,b", "T c"])
    assert wide.columns == ["molregno", "canonical_smiles", "T.a", "T,b", "T c"]
    assert sorted(map(tuple, wide.collect())) == [(1, "C", 1, -1, 0), (2, "N", -1, -1, -1), (3, "O", -1, 1, -1)]
    assert "pivotfirst" not in wide._jdf.queryExecution().executedPlan().toString().lower()  # its memory grows with the targets
