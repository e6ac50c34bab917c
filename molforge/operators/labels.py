"""Label layout: task index, sparse label rows, dense label vectors, task weights.

Labels stay long (one row per measured cell) or sparse (a map per molecule) until a
dense form is asked for; a molecule's labels are bounded by the number of tasks, so the
per-molecule grouping never builds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molforge.session import ship_package


def task_index(eligible: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Number eligible targets from 0 in binary (code-point) order of their public id.

    The window runs over the eligible target table only, whose size is the number of
    targets, never the number of measurements. ``tid`` is attached when ``pairs`` is given.
    """
    t = eligible.select("target_public_id").distinct()
    idx = (F.row_number().over(Window.orderBy("target_public_id")) - 1).cast("int")
    out = t.select(idx.alias("task_idx"), "target_public_id")
    if pairs is not None:
        out = out.join(pairs.select("target_public_id", "tid").distinct(), "target_public_id")
        out = out.select("task_idx", "target_public_id", "tid")
    return out


def distinct_structures(pairs: DataFrame) -> DataFrame:
    """One (molregno, SMILES) row per molecule; the id determines the parent SMILES."""
    return pairs.select("molregno", "canonical_smiles").dropDuplicates(["molregno"])


def label_matrix(pairs: DataFrame) -> DataFrame:
    """One sparse label row per molecule: target id -> active (0 or 1)."""
    return (pairs.groupBy("molregno")
            .agg(F.map_from_entries(F.collect_list(F.struct("target_public_id", "active"))).alias("labels"))
            .select("molregno", "labels", F.size("labels").cast("int").alias("n_labels")))


def training_labels(structures: DataFrame, validation: DataFrame, pairs: DataFrame) -> DataFrame:
    """Molecules with a valid structure, with their counts of active and inactive labels."""
    valid = validation.filter("valid").select("molregno")
    counts = pairs.groupBy("molregno").agg(
        F.count_if(F.col("active") == 1).cast("int").alias("n_active"),
        F.count_if(F.col("active") == 0).cast("int").alias("n_inactive"))
    return (structures.join(valid, "molregno", "left_semi").join(counts, "molregno")
            .select("molregno", "canonical_smiles", "n_active", "n_inactive"))


def training_cells(pairs: DataFrame, training: DataFrame, tasks: DataFrame) -> DataFrame:
    """Measured cells of training molecules: (molregno, target, task_idx, active)."""
    return (pairs.join(training.select("molregno"), "molregno", "left_semi")
            .join(tasks.select("task_idx", "target_public_id"), "target_public_id")
            .select("molregno", "target_public_id", "task_idx", "active"))


def task_weights(tasks: DataFrame, cells: DataFrame) -> DataFrame:
    """Loss weight per task: 1 / labelled training molecules, 0 for an empty task."""
    counts = cells.groupBy("task_idx").agg(F.count(F.lit(1)).alias("n_labelled"),
                                          F.count_if(F.col("active") == 1).alias("n_active"))
    n = F.coalesce("n_labelled", F.lit(0)).cast("long")
    return (tasks.join(counts, "task_idx", "left")
            .select("task_idx", "target_public_id", n.alias("n_labelled"),
                    F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
                    F.when(n > 0, F.lit(1.0) / n).otherwise(F.lit(0.0)).alias("weight")))


def measured_labels(cells: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """Per molecule, the ``tasks`` it was measured on and their labels (``measured``). Both stay short however many tasks there are.

    ``training`` adds molecules with no measured cell.
    """
    sparse = cells.groupBy("molregno").agg(F.sort_array(F.collect_list(F.struct("task_idx", F.col("active").cast("float").alias("label")))).alias("c"))
    if training is not None:
        sparse = training.select("molregno").join(sparse, "molregno", "left")
    return sparse.select("molregno", F.coalesce("c.task_idx", F.array().cast("array<int>")).alias("tasks"),
                         F.coalesce("c.label", F.array().cast("array<float>")).alias("measured"))


def dense_labels(rows: DataFrame, n_tasks: int) -> DataFrame:
    """The rows with dense ``labels`` in task order instead of ``tasks`` and ``measured``; -1 marks an unmeasured task."""
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("tasks", "measured")]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 1_000_000 // max(1, n_tasks))  # so that memory doesn't grow with the tasks
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                labels = np.full((part.num_rows, n_tasks), -1, np.float32)
                molecule = np.repeat(np.arange(part.num_rows), part["tasks"].value_lengths().to_numpy())
                labels[molecule, part["tasks"].flatten().to_numpy()] = part["measured"].flatten().to_numpy()
                ends = pa.array(np.arange(len(labels) + 1, dtype=np.int32) * n_tasks, pa.int32())
                yield pa.record_batch([*(part[c] for c in kept), pa.ListArray.from_arrays(ends, pa.array(labels.ravel()))], [*kept, "labels"])

    return rows.mapInArrow(fill, T.StructType([*rows.select(*kept).schema, *T.StructType.fromDDL("labels array<float>")]))


def label_vectors(cells: DataFrame, n_tasks: int, training: DataFrame | None = None) -> DataFrame:
    """Dense float labels per molecule in task order; -1 marks an unmeasured task.

    ``training`` adds molecules with no measured cell (all -1); cells already cover
    every training molecule when they come from :func:`training_cells`.
    """
    return dense_labels(measured_labels(cells, training), n_tasks)


def observed_labels(vectors: DataFrame, tasks: DataFrame) -> DataFrame:
    """Unpivot dense label vectors back to measured cells (label >= 0)."""
    cells = (vectors.select("molregno", F.posexplode("labels").alias("task_idx", "label"))
             .filter(F.col("label") >= 0))
    return (cells.join(tasks.select("task_idx", "target_public_id"), "task_idx")
            .select("molregno", F.col("task_idx").cast("int").alias("task_idx"), "target_public_id",
                    F.col("label").cast("int").alias("label")))


def wide_label_table(training: DataFrame, cells: DataFrame, task_ids: list[str]) -> DataFrame:
    """molregno, SMILES, then one column per task in task order: 1, 0 or -1.

    The columns are filled a bounded number of cells at a time, so memory grows neither with molecules nor with tasks.
    """
    ship_package(training.sparkSession)
    rows = training.select("molregno", "canonical_smiles").join(measured_labels(cells), "molregno", "left")
    columns = ["molregno", "canonical_smiles", *task_ids]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 1_000_000 // max(1, len(task_ids)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                labels = np.full((len(task_ids), part.num_rows), -1, np.int32)
                molecule = np.repeat(np.arange(part.num_rows), part["tasks"].value_lengths().fill_null(0).to_numpy())
                labels[part["tasks"].flatten().to_numpy(), molecule] = part["measured"].flatten().to_numpy()
                yield pa.record_batch([part["molregno"], part["canonical_smiles"], *map(pa.array, labels)], columns)

    return rows.mapInArrow(fill, T.StructType([*rows.schema[:2], *[T.StructField(t, T.IntegerType()) for t in task_ids]]))
