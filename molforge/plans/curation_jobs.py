"""Curation jobs over a folder of source tables.

Every job takes ``(spark, location)``, reads the source tables it needs with their declared
schemas and returns a lazy DataFrame. Jobs that also write files put them under
:func:`output_dir`, a subfolder of the shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.operators import curation as C
from molforge.operators import evidence as V
from molforge.session import checkpoint_dir
from molforge.sources import io
from molforge.sources.tables import Tables


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's files: ``molforge.output.dir`` if set, else under the
    shared checkpoint folder, so every executor can reach it."""
    root = spark.conf.get("molforge.output.dir", None) or os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def activity_targets(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return C.activity_targets(t["activities"], t["assays"], t["target_dictionary"])


def target_classes(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return C.target_classes(t["target_dictionary"], t["target_components"], t["component_class"],
                            t["protein_classification"])


def parent_structures(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return C.parent_structures(t["molecule_dictionary"], t["molecule_hierarchy"], t["compound_structures"])


def quality_filtered_activities(spark: SparkSession, location: str) -> DataFrame:
    return C.quality_filter(activity_targets(spark, location))


def joined_measurements(spark: SparkSession, location: str) -> DataFrame:
    return C.measurements_from_tables(Tables(spark, location))


def family_measurements(spark: SparkSession, location: str) -> DataFrame:
    return C.family_measurements(joined_measurements(spark, location))


def best_measurements(spark: SparkSession, location: str, family: str | None = None) -> DataFrame:
    """Best measurement per parent molecule and target, written as the measurement CSV and
    read back, so the returned rows are exactly what the file holds."""
    best = C.best_measurement(C.measurements_from_tables(Tables(spark, location), family))
    path = output_dir(spark, io.output_name(None, family, "activity_data"))
    io.write_csv(best.select(*C.MEASUREMENT_COLUMNS), path)
    return io.read_csv(spark, path, best.select(*C.MEASUREMENT_COLUMNS).schema)


def labelled_pairs(spark: SparkSession, location: str) -> DataFrame:
    return C.labelled_pairs(Tables(spark, location))


def target_activity_thresholds(spark: SparkSession, location: str) -> DataFrame:
    return C.target_activity_thresholds(target_classes(spark, location))


def targets_with_actives(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    return C.targets_with_actives(labelled_pairs(spark, location), n)


def targets_with_inactives(spark: SparkSession, location: str, n: int = 100) -> DataFrame:
    return C.targets_with_inactives(labelled_pairs(spark, location), n)


def targets_with_documents(spark: SparkSession, location: str, n: int = 2) -> DataFrame:
    return C.targets_with_documents(labelled_pairs(spark, location), n)


def target_evidence_summary(spark: SparkSession, location: str, min_active: int = 100,
                            min_inactive: int = 100, min_docs: int = 2) -> DataFrame:
    return C.eligible_targets(labelled_pairs(spark, location), min_active, min_inactive, min_docs) \
        .select("target_public_id", F.col("actives").cast("long"), F.col("inactives").cast("long"),
                F.col("documents").cast("long"))


def target_label_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """How often repeated measurements disagree about activity, per target."""
    return V.label_conflicts(labelled_pairs(spark, location), quality_filtered_activities(spark, location), parent_structures(spark, location))


def explain_missing_targets(spark: SparkSession, location: str) -> DataFrame:
    """Whether each target of the source is modelled and, if not, where its data run out."""
    return V.explain_targets(Tables(spark, location)["target_dictionary"], target_classes(spark, location),
                             activity_targets(spark, location), labelled_pairs(spark, location))
