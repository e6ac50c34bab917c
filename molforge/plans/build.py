"""Source tables to a multi-task training set.

Order matters and is kept: targets are chosen from the labelled pairs before invalid
structures are dropped, and task weights are counted after, so a target can end with no
training molecule and weight 0.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molforge.operators import curation as C
from molforge.operators import labels as L
from molforge.operators.chemistry import MoleculeGraphs
from molforge.session import checkpoint_dir, limit_plan_strings
from molforge.sources import io

FEATURIZER = "molforge-circular-v1"


@dataclass
class TrainingSet:
    """All tables of one curated dataset; everything is lazy until first used."""

    tables: object
    family: str | None = None
    min_active: int = 100
    min_inactive: int = 100
    min_docs: int = 2
    radius: int = 2
    fp_size: int = 1024
    release: int | None = None
    persist: bool = True

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a reused table to the shared checkpoint folder and read it back: later
        plans start from the files (short lineage, small plans, no executor memory held),
        and a lost executor recomputes nothing before this point."""
        if not self.persist:
            return df
        checkpoint_dir(df.sparkSession)
        limit_plan_strings(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def best(self) -> DataFrame:
        return C.best_measurement(C.measurements_from_tables(self.tables, self.family))

    @cached_property
    def pairs(self) -> DataFrame:
        """Labelled pairs; reused by target selection, the semi join and the exports."""
        return self._keep(C.label_activity(self.best))

    @cached_property
    def evidence(self) -> DataFrame:
        return C.eligible_targets(self.pairs, self.min_active, self.min_inactive, self.min_docs)

    @cached_property
    def eligible_pairs(self) -> DataFrame:
        return C.keep_targets(self.pairs, self.evidence)

    @cached_property
    def tasks(self) -> DataFrame:
        return self._keep(L.task_index(self.evidence, self.eligible_pairs))

    @cached_property
    def task_ids(self) -> list[str]:
        """Target ids in task order; one string per modelled target."""
        return [r[0] for r in self.tasks.orderBy("task_idx").select("target_public_id").collect()]

    @property
    def n_tasks(self) -> int:
        return len(self.task_ids)

    @cached_property
    def structures(self) -> DataFrame:
        return L.distinct_structures(self.eligible_pairs)

    @cached_property
    def graphs(self) -> MoleculeGraphs:
        return MoleculeGraphs(self.structures, "molregno", "canonical_smiles")

    @cached_property
    def training(self) -> DataFrame:
        return self._keep(L.training_labels(self.structures, self.graphs.validation, self.eligible_pairs))

    @cached_property
    def cells(self) -> DataFrame:
        return L.training_cells(self.eligible_pairs, self.training, self.tasks)

    @cached_property
    def weights(self) -> DataFrame:
        return L.task_weights(self.tasks, self.cells)

    @cached_property
    def label_matrix(self) -> DataFrame:
        return L.label_matrix(self.eligible_pairs)

    @cached_property
    def label_vectors(self) -> DataFrame:
        return L.label_vectors(self.cells, self.n_tasks, self.training)

    @cached_property
    def fingerprints(self) -> DataFrame:
        fps = self.graphs.fingerprints(self.radius, self.fp_size)
        return fps.join(self.training.select("molregno"), "molregno", "left_semi")

    @cached_property
    def molecules(self) -> DataFrame:
        """Training molecules: molregno, on-bit positions, the tasks measured and their labels."""
        return self._keep(self.fingerprints.join(L.measured_labels(self.cells, self.training), "molregno")
                          .select("molregno", F.col("on_bits").alias("fingerprint"), "tasks", "measured"))

    @cached_property
    def examples(self) -> DataFrame:
        """Training examples: molregno, on-bit positions and dense labels. These grow with molecules times tasks, so
        they are made when used, not kept."""
        return L.dense_labels(self.molecules, self.n_tasks)

    def meta(self) -> dict:
        return {"featurizer": FEATURIZER, "radius": self.radius, "fp_size": self.fp_size,
                "family": self.family or "all", "release": self.release}

    def rows(self) -> DataFrame:
        """One row per measured cell with its task index and task weight."""
        return (self.cells.join(self.weights.select("task_idx", "weight"), "task_idx")
                .select("molregno", "target_public_id", F.col("task_idx").cast("int"), "active", "weight"))

    # -- sinks -----------------------------------------------------------------

    def write_stage_csvs(self, out_dir: str) -> dict[str, str]:
        """Write the measurement, filtered-label and multi-task CSV files."""
        paths = {
            "activity_data": os.path.join(out_dir, io.output_name(self.release, self.family, "activity_data")),
            "activity_data_filtered": os.path.join(out_dir, io.output_name(self.release, self.family, "activity_data_filtered")),
            "multi_task_data": os.path.join(out_dir, io.output_name(self.release, self.family, "multi_task_data")),
        }
        io.write_csv(self.best.select(*C.MEASUREMENT_COLUMNS), paths["activity_data"])
        io.write_csv(self.eligible_pairs.select(*C.MEASUREMENT_COLUMNS, "active"), paths["activity_data_filtered"])
        io.write_csv(L.wide_label_table(self.training, self.cells, self.task_ids), paths["multi_task_data"])
        return paths

    def write(self, out_dir: str) -> dict[str, str]:
        """Write examples, tasks and meta as parquet, replacing earlier output."""
        paths = io.dataset_paths(out_dir, self.release, self.family)
        spark = self.pairs.sparkSession
        self.examples.write.mode("overwrite").parquet(paths["examples"])
        (self.weights.join(self.tasks.select("task_idx", "tid"), "task_idx")
         .select("task_idx", "target_public_id", "tid", "n_labelled", "weight")
         .write.mode("overwrite").parquet(paths["tasks"]))
        m = self.meta()
        spark.createDataFrame([(m["featurizer"], m["radius"], m["fp_size"], m["family"], m["release"])],
                              "featurizer string, radius int, fp_size int, family string, release int") \
            .coalesce(1).write.mode("overwrite").parquet(paths["meta"])
        return paths

    def write_targets(self, out_dir: str) -> str:
        path = os.path.join(out_dir, io.output_name(self.release, self.family, "targets.json"))
        io.write_text_value(io.targets_json(self.tasks), "targets_json", path)
        return path


def read_training_set(spark, paths: dict[str, str]):
    """Reopen a written set: (examples, tasks, meta row as a dict)."""
    examples = spark.read.parquet(paths["examples"])
    tasks = spark.read.parquet(paths["tasks"])
    meta = spark.read.parquet(paths["meta"]).first().asDict()
    return examples, tasks, meta
