"""Training-set jobs: eligible pairs, task index, label layouts, weights and written sets."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.operators import curation as C
from molforge.operators import labels as L
from molforge.plans.build import TrainingSet, read_training_set
from molforge.plans.curation_jobs import output_dir
from molforge.sources import io
from molforge.sources.tables import Tables, ingest_tables, table_health


def training_set(spark: SparkSession, location: str, family: str | None = None, **params) -> TrainingSet:
    return TrainingSet(Tables(spark, location), family=family, **params)


def eligible_labelled_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Labelled pairs of eligible targets, written as the filtered labelled CSV and read back."""
    ts = training_set(spark, location)
    rows = ts.eligible_pairs.select(*C.MEASUREMENT_COLUMNS, "active")
    path = output_dir(spark, io.output_name(None, None, "activity_data_filtered"))
    io.write_csv(rows, path)
    return io.read_csv(spark, path, rows.schema)


def task_index(spark: SparkSession, location: str) -> DataFrame:
    return training_set(spark, location).tasks.select("task_idx", "target_public_id")


def distinct_structures(spark: SparkSession, location: str) -> DataFrame:
    return training_set(spark, location).structures


def label_matrix(spark: SparkSession, location: str) -> DataFrame:
    return training_set(spark, location).label_matrix


def training_labels(spark: SparkSession, location: str) -> DataFrame:
    """Training molecules; the multi-task CSV (one column per task) is written alongside."""
    ts = training_set(spark, location)
    path = output_dir(spark, io.output_name(None, None, "multi_task_data"))
    io.write_csv(L.wide_label_table(ts.training, ts.cells, ts.task_ids), path)
    return ts.training


def label_vectors(spark: SparkSession, location: str) -> DataFrame:
    return training_set(spark, location).label_vectors


def task_weights(spark: SparkSession, location: str) -> DataFrame:
    return training_set(spark, location).weights


def observed_labels(spark: SparkSession, location: str) -> DataFrame:
    ts = training_set(spark, location)
    return L.observed_labels(ts.label_vectors, ts.tasks)


def _write_set(ts: TrainingSet, out: str) -> None:
    ts.write_stage_csvs(out)
    paths = ts.write(out)
    check_written_set(ts.pairs.sparkSession, paths, ts)
    ts.write_targets(out)


def check_written_set(spark: SparkSession, paths: dict, ts: TrainingSet) -> dict:
    """Reopen a written set and check examples, tasks and fingerprint width."""
    examples, tasks, meta = read_training_set(spark, paths)
    stats = examples.agg(F.count(F.lit(1)).alias("n"),
                         F.max(F.array_max("fingerprint")).alias("max_bit"),
                         F.min(F.size("labels")).alias("min_len"), F.max(F.size("labels")).alias("max_len")).first()
    n_tasks = tasks.count()
    if n_tasks != ts.n_tasks or meta["fp_size"] != ts.fp_size:
        raise ValueError(f"written set differs: {n_tasks} tasks, width {meta['fp_size']}")
    if stats["n"] and (stats["max_bit"] is not None and stats["max_bit"] >= ts.fp_size
                       or stats["min_len"] != n_tasks or stats["max_len"] != n_tasks):
        raise ValueError("written examples do not match the task list or fingerprint width")
    return {"n_examples": stats["n"], "n_tasks": n_tasks, "fp_width": meta["fp_size"]}


def build_training_set(spark: SparkSession, location: str, family: str | None = None,
                       release: int | None = None) -> DataFrame:
    """Curate, label, select, weight and fingerprint; write every output; return the cells."""
    ts = training_set(spark, location, family, release=release)
    _write_set(ts, output_dir(spark, "training_set"))
    return ts.rows()


def build_family_training_sets(spark: SparkSession, location: str, release: int | None = None) -> DataFrame:
    out = output_dir(spark, "family_training_sets")
    parts = []
    for family in ("kinase", "gpcr"):
        ts = training_set(spark, location, family, release=release)
        _write_set(ts, out)
        parts.append(ts.rows().select(F.lit(family).alias("family"), "*"))
    return reduce(DataFrame.unionByName, parts)


def stage_csv_exports(spark: SparkSession, location: str) -> DataFrame:
    """Write the three stage CSV files, read each back, compare with its source, report."""
    ts = training_set(spark, location)
    paths = ts.write_stage_csvs(output_dir(spark, "stage_csv"))
    sources = {
        "activity_data": ts.best.select(*C.MEASUREMENT_COLUMNS),
        "activity_data_filtered": ts.eligible_pairs.select(*C.MEASUREMENT_COLUMNS, "active"),
        "multi_task_data": L.wide_label_table(ts.training, ts.cells, ts.task_ids),
    }
    rows = []
    for name, src in sources.items():
        back = io.read_csv(spark, paths[name], src.schema)
        if back.exceptAll(src).limit(1).count() or src.exceptAll(back).limit(1).count():
            raise ValueError(f"{name} read back differs from what was written")
        rows.append(back.agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(name).alias("file"), "rows", F.lit(len(src.columns)).alias("n_columns")))
    return reduce(DataFrame.unionByName, rows)


def training_set_summary(spark: SparkSession, location: str) -> DataFrame:
    ts = training_set(spark, location)
    paths = ts.write(output_dir(spark, "training_set"))
    check = check_written_set(spark, paths, ts)
    examples, _, _ = read_training_set(spark, paths)
    measured = examples.select(F.explode("labels").alias("v")).filter(F.col("v") >= 0)
    return (measured.agg(F.count(F.lit(1)).alias("n_measured"))
            .select(F.lit(check["n_examples"]).cast("long").alias("n_examples"),
                    F.lit(check["n_tasks"]).cast("int").alias("n_tasks"),
                    F.lit(check["fp_width"]).cast("int").alias("fp_width"), "n_measured"))


def targets_json_export(spark: SparkSession, location: str) -> DataFrame:
    ts = training_set(spark, location)
    path = ts.write_targets(output_dir(spark, "targets_json"))
    return io.read_targets_json(spark, path).transform(io.targets_json)


def ingest_source_tables(spark: SparkSession, location: str) -> DataFrame:
    """Copy the nine curation tables to parquet and report row, key and link health."""
    ingest_tables(spark, location, output_dir(spark, "ingested"))
    return table_health(Tables(spark, location))


def fold_assignment(spark: SparkSession, location: str, k: int = 5, seed: int = 0) -> DataFrame:
    from molforge.operators.splits import assign_folds

    return assign_folds(training_set(spark, location).training, k, seed)


def fold_split(spark: SparkSession, location: str, f: int = 0, k: int = 5, seed: int = 0) -> DataFrame:
    from molforge.operators.splits import fold_split as split

    return split(fold_assignment(spark, location, k, seed), f)


def batch_assignment(spark: SparkSession, location: str, f: int = 0, split: str = "train",
                     k: int = 5, seed: int = 0) -> DataFrame:
    """Mini-batches of one split: 32 molecules over 3 epochs for train, 1000 over 1 for test."""
    from molforge.operators.splits import assign_batches

    part = fold_split(spark, location, f, k, seed).filter(F.col("split") == split)
    size, epochs = (32, 3) if split == "train" else (1000, 1)
    return assign_batches(part, size, epochs, seed).select("molregno", F.col("epoch").cast("int"), "batch")
