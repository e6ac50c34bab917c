"""Model jobs: cross-validation, final fit, loss history, scoring and the 8-bit copy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.operators import evaluation as E
from molforge.operators import network as N
from molforge.operators import screening as S
from molforge.operators.estimator import MultiTaskNetworkModel
from molforge.operators.labels import observed_labels
from molforge.operators.splits import assign_folds
from molforge.plans.build import TrainingSet
from molforge.plans.curation_jobs import output_dir
from molforge.plans.training_jobs import training_set
from molforge.sources import io


def task_weight_vector(ts: TrainingSet) -> np.ndarray:
    w = {r["task_idx"]: r["weight"] for r in ts.weights.select("task_idx", "weight").collect()}
    return np.array([w.get(i, 0.0) for i in range(ts.n_tasks)], dtype=np.float64)


def trainer(ts: TrainingSet, **settings) -> N.MultiTaskTrainer:
    return N.MultiTaskTrainer(ts.pairs.sparkSession, ts.n_tasks, task_weight_vector(ts), ts.fp_size, **settings)


def fit_all(ts: TrainingSet, **settings):
    """Fit one network on every training molecule: (params, trainer)."""
    tr = trainer(ts, **settings)
    params = tr.fit(ts.molecules.select(F.lit(0).alias("model_id"), "*"))
    return params[0] if params else N.init_params(ts.fp_size, ts.n_tasks, 0), tr


def fit_final_model(spark: SparkSession, location: str, **settings) -> DataFrame:
    """Fit on all molecules; write params, tasks, meta, the 8-bit copy and the loss history."""
    ts = training_set(spark, location)
    params, tr = fit_all(ts, **settings)
    out = output_dir(spark, io.output_name(ts.release, ts.family, "model"))
    stored = write_model(ts, params, out)
    write_small_copy(stored, out)
    tr.loss_history().drop("model_id").write.mode("overwrite").parquet(os.path.join(out, "loss_history"))
    return stored


def write_model(ts: TrainingSet, params: dict, out: str) -> DataFrame:
    """Write parameters, target names and fingerprint settings to ``out``; returns the stored parameters."""
    spark = ts.pairs.sparkSession
    N.params_frame(spark, params).write.mode("overwrite").parquet(os.path.join(out, "params"))
    ts.tasks.select("task_idx", "target_public_id").write.mode("overwrite").parquet(os.path.join(out, "tasks"))
    spark.createDataFrame([tuple(ts.meta().values())],
                          "featurizer string, radius int, fp_size int, family string, release int") \
        .write.mode("overwrite").parquet(os.path.join(out, "meta"))
    return spark.read.parquet(os.path.join(out, "params"))


def write_small_copy(stored: DataFrame, out: str) -> DataFrame:
    """Write an 8-bit copy of stored parameters to ``out``; returns it as stored."""
    N.quantize(stored).write.mode("overwrite").parquet(os.path.join(out, "params_int8"))
    return stored.sparkSession.read.parquet(os.path.join(out, "params_int8"))


def predict_off_targets(spark: SparkSession, location: str, **settings) -> DataFrame:
    """Targets a molecule was never measured on, but for which the model gives it a high probability.

    Measured targets and low scores are dropped inside each molecule's arrays, so only the pairs found become rows.
    """
    ts = training_set(spark, location)
    params, _ = fit_all(ts, **settings)
    scored = MultiTaskNetworkModel(params).setParams(fpSize=ts.fp_size).transform(ts.examples)
    return S.unmeasured_hits(scored, ts.tasks)


def training_loss_history(spark: SparkSession, location: str, **settings) -> DataFrame:
    ts = training_set(spark, location)
    _, tr = fit_all(ts, **settings)
    return tr.loss_history().select("epoch", "loss", "n_molecules")


def quantize_params(spark: SparkSession, location: str) -> DataFrame:
    return N.quantize(fit_final_model(spark, location))


def _explode_scores(scored: DataFrame, tasks: DataFrame) -> DataFrame:
    cells = scored.select("model_id", "molregno", F.posexplode("probas").alias("task_idx", "proba"))
    return (cells.join(F.broadcast(tasks.select("task_idx", "target_public_id")), "task_idx")
            .select("model_id", "molregno", F.col("task_idx").cast("int"), "target_public_id",
                    F.col("proba").cast("double")))


def score_training_examples(spark: SparkSession, location: str, **settings) -> DataFrame:
    ts = training_set(spark, location)
    params, _ = fit_all(ts, **settings)
    rows = ts.molecules.select(F.lit(0).alias("model_id"), "molregno", "fingerprint")
    scored = N.score(spark, {0: params}, rows, ts.fp_size)
    return _explode_scores(scored, ts.tasks).select("molregno", "task_idx", "target_public_id", "proba")


def cv_predictions(ts: TrainingSet, k: int = 5, seed: int = 0, **settings) -> DataFrame:
    """Held-out proba of every measured cell from the fold model that never saw its molecule."""
    spark = ts.pairs.sparkSession
    folds = assign_folds(ts.training, k, seed)
    ex = ts.molecules.join(folds, "molregno")
    # Each molecule trains the k - 1 models of the folds it is not in.
    train_rows = (ex.withColumn("model_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
                  .filter(F.col("model_id") != F.col("fold"))
                  .select(F.col("model_id").cast("int"), "molregno", "fingerprint", "tasks", "measured"))
    params = trainer(ts, seed=seed, **settings).fit(train_rows)
    test_rows = ex.select(F.col("fold").cast("int").alias("model_id"), "molregno", "fingerprint", "tasks")
    # Only measured cells leave the scoring tasks, so no row is made for each molecule and task.
    scored = N.score(spark, params, test_rows, ts.fp_size, tasks_col="tasks").join(ex.select("molregno", "tasks"), "molregno")
    probs = scored.select("model_id", "molregno", F.inline(F.arrays_zip(F.col("tasks").alias("task_idx"), F.col("probas").cast("array<double>").alias("proba"))))
    observed = observed_labels(ts.label_vectors, ts.tasks)
    out = (observed.join(probs, ["molregno", "task_idx"])
           .select("molregno", "target_public_id", F.col("model_id").alias("fold"), "label", "proba"))
    return out.checkpoint(eager=True)


def cross_validated_predictions(spark: SparkSession, location: str, k: int = 5, seed: int = 0) -> DataFrame:
    return cv_predictions(training_set(spark, location), k, seed)


def fold_batches(folds: DataFrame, seed: int = 0, batch_size: int = 1000) -> DataFrame:
    """Seeded test batches of ``batch_size`` molecules numbered within each fold."""
    from molforge.operators.splits import seeded_rank

    r = seeded_rank(folds.select("molregno", "fold"), "molregno", F.lit(seed), F.lit("test"),
                    partition_by=["fold"])
    return r.select("molregno", "fold", F.floor(F.col("rank") / batch_size).cast("long").alias("batch"))


def cross_validate_multitask(spark: SparkSession, location: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Per fold and metric, batch-averaged test metrics; written as JSON {metric: [per fold]}."""
    ts = training_set(spark, location)
    if k <= 0:
        return spark.createDataFrame([], "fold int, metric string, value double")
    preds = cv_predictions(ts, k, seed)
    batches = fold_batches(assign_folds(ts.training, k, seed), seed)
    cells = preds.join(batches.select("molregno", "batch"), "molregno")
    metrics = E.batch_averaged(cells, ["fold"], "batch").select(F.col("fold").cast("int"), "metric", "value")
    path = output_dir(spark, io.output_name(ts.release, ts.family, "metrics.json"))
    io.write_text_value(io.metrics_json(metrics), "metrics_json", path)
    return metrics


def cv_metrics_by_target(spark: SparkSession, location: str, k: int = 5, seed: int = 0) -> DataFrame:
    preds = cross_validated_predictions(spark, location, k, seed)
    by = ["target_public_id"]
    counts = E.confusion_counts(E.binarize(preds), by)
    m = E.metric_columns()
    wide = counts.select(*by, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("long").alias("n_cells"),
                         *[m[c].alias(c) for c in ("accuracy", "sensitivity", "specificity", "precision", "f1", "mcc")])
    return wide.join(E.exact_auc(preds, by).select(*by, "auc"), by, "left")


def batch_averaged_metrics(spark: SparkSession, location: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Stand-in scores of every measured cell, metrics per test batch of 1000 molecules of
    each fold, averaged per fold: weighted by batch molecules, and plain."""
    from molforge.plans.evaluation_jobs import standin_proba

    ts = training_set(spark, location)
    cells = (ts.rows().join(ts.tasks.select("task_idx", "tid"), "task_idx")
             .select("molregno", "target_public_id", F.col("active").alias("label"),
                     standin_proba(F.col("active")).alias("proba")))
    batches = fold_batches(assign_folds(ts.training, k, seed), seed)
    j = cells.join(batches, "molregno")
    n_batches = batches.groupBy("fold").agg(F.count_distinct("batch").alias("n_batches"))
    return (E.batch_averaged(j, ["fold"], "batch").join(n_batches, "fold")
            .select(F.col("fold").cast("int"), "metric", "value", F.col("n_batches").cast("long"), "plain_mean"))
