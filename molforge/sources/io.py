"""Sinks and readers for stage CSV files, training sets, JSON lists and metrics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space is kept, null (``\\N``) and empty text are told apart, and fields may hold line ends.
CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false", "nullValue": "\\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Most fields of a CSV file, some 100 MB.
CSV_CELLS = 10_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with one header and no index column; fields holding commas, quotes or
    backslashes are quoted with doubled quotes, so reading back gives the same values. A file whose fields may hold
    line ends is read by one task, so files are kept small."""
    records = max(1, CSV_CELLS // max(1, len(df.columns)))
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=records).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def output_name(release: int | str | None, family: str | None, stem: str) -> str:
    """File stem qualified by release and family, e.g. ``r37_kinase_activity_data``."""
    return f"r{release if release is not None else 'current'}_{family or 'all'}_{stem}"


def write_text_value(df: DataFrame, column: str, path: str) -> None:
    """Write a one-row text column as a single file in folder ``path``."""
    df.select(F.col(column).alias("value")).coalesce(1).write.mode("overwrite").text(path)


def targets_json(tasks: DataFrame) -> DataFrame:
    """One row: the JSON array of target ids in task order, and its length.

    The task table holds one row per modelled target, so gathering it into one array is
    bounded by the number of targets.
    """
    ordered = F.array_sort(F.collect_list(F.struct("task_idx", "target_public_id")))
    return (tasks.agg(ordered.alias("t"))
            .select(F.to_json(F.transform("t", lambda s: s["target_public_id"])).alias("targets_json"),
                    F.size("t").cast("int").alias("n_targets")))


def read_targets_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a target list back into (task_idx, target_public_id) in its own order."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.posexplode(F.from_json(F.trim("value"), "array<string>")).alias("task_idx", "target_public_id")) \
              .select(F.col("task_idx").cast("int"), "target_public_id")


def metrics_json(metrics: DataFrame) -> DataFrame:
    """One row: JSON object {metric: [value per fold]} from (fold, metric, value) rows."""
    per_metric = metrics.groupBy("metric").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "value"))), lambda s: s["value"]).alias("values"))
    return per_metric.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("metric", "values")))).alias("metrics_json"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write parquet, replacing earlier output, and return a reader over what was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def dataset_paths(out_dir: str, release, family) -> dict[str, str]:
    base = os.path.join(out_dir, output_name(release, family, "training_set"))
    return {name: os.path.join(base, name) for name in ("examples", "tasks", "meta")}
