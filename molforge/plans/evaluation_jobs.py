"""Metric jobs over measured cells with deterministic stand-in scores.

The stand-in score of a cell depends only on its molecule, target and label, so every
metric can be checked by hand while the same operators serve the model's real scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.operators import evaluation as E
from molforge.plans.training_jobs import training_set


def standin_proba(label: Column | None) -> Column:
    """((molregno * 37 + tid * 11) mod 48 + 16 * label) / 64, or mod 64 without a label."""
    base = F.col("molregno") * 37 + F.col("tid") * 11
    if label is None:
        return (F.pmod(base, F.lit(64)) / 64.0).cast("double")
    return ((F.pmod(base, F.lit(48)) + 16 * label) / 64.0).cast("double")


def scored_cells(spark: SparkSession, location: str) -> DataFrame:
    """Training-set cells with tid, weight, label and stand-in proba."""
    ts = training_set(spark, location)
    rows = ts.rows().join(ts.tasks.select("task_idx", "tid"), "task_idx")
    return rows.select("molregno", "target_public_id", "tid", "task_idx", "weight",
                       F.col("active").alias("label"), standin_proba(F.col("active")).alias("proba"))


def binarized_predictions(spark: SparkSession, location: str) -> DataFrame:
    return E.binarize(scored_cells(spark, location)).select("molregno", "target_public_id", "label", "proba",
                                                            "predicted")


def confusion_counts_by_target(spark: SparkSession, location: str) -> DataFrame:
    return E.confusion_counts(binarize_cells(spark, location), ["target_public_id"])


def binarize_cells(spark: SparkSession, location: str) -> DataFrame:
    return E.binarize(scored_cells(spark, location))


def classification_metrics_by_target(spark: SparkSession, location: str) -> DataFrame:
    return E.classification_metrics(confusion_counts_by_target(spark, location), ["target_public_id"])


def roc_auc_by_target(spark: SparkSession, location: str) -> DataFrame:
    return E.exact_auc(scored_cells(spark, location), ["target_public_id"])


def roc_auc_binned(spark: SparkSession, location: str) -> DataFrame:
    return E.binned_auc(scored_cells(spark, location), ["target_public_id"])


def pooled_metrics(spark: SparkSession, location: str) -> DataFrame:
    return E.metric_table(scored_cells(spark, location), [])


def masked_loss(spark: SparkSession, location: str) -> DataFrame:
    return E.masked_loss(scored_cells(spark, location))


def align_predictions(spark: SparkSession, location: str) -> DataFrame:
    """A full stand-in score vector per training molecule (one proba per task, as a model
    emits it), reduced to the measured cells by looking up each cell's task position.

    Labels and scores stand in one row, so only measured cells leave it."""
    ts = training_set(spark, location)
    tids = F.array_sort(F.collect_list(F.struct("task_idx", "tid")))
    scores = F.transform("tids", lambda t: (F.pmod(F.col("molregno") * 37 + t["tid"] * 11, F.lit(64)) / 64.0).cast("double"))
    vectors = ts.label_vectors.select("molregno", "labels", ts.tasks.agg(tids).scalar().alias("tids"))
    cells = F.transform(F.arrays_zip(F.col("labels").alias("label"), scores.alias("proba")), lambda c, i: F.struct(
        i.alias("task_idx"), c["label"].cast("int").alias("label"), c["proba"].alias("proba")))
    measured = vectors.select("molregno", F.inline(F.filter(cells, lambda c: c["label"] >= 0)))
    return (measured.join(ts.tasks.select("task_idx", "target_public_id"), "task_idx")
            .select("molregno", "target_public_id", "label", "proba"))
