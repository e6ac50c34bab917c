"""Jobs over published release files: target lists, metric history and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molforge.operators import releases as R
from molforge.plans.curation_jobs import target_evidence_summary
from molforge.sources.tables import Tables


def release_target_lists(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return R.release_target_lists(t["release_files"], t["target_dictionary"])


def release_metrics_history(spark: SparkSession, location: str) -> DataFrame:
    return R.release_metrics_history(Tables(spark, location)["release_files"])


def release_metric_means(spark: SparkSession, location: str) -> DataFrame:
    return R.release_metric_means(release_metrics_history(spark, location))


def release_target_changes(spark: SparkSession, location: str) -> DataFrame:
    return R.release_target_changes(release_target_lists(spark, location))


def published_vs_current_targets(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return R.published_vs_current(release_target_lists(spark, location), target_evidence_summary(spark, location),
                                  t["target_dictionary"])
