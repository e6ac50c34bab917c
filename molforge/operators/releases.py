"""Published release files: target lists and metrics, read into rows and compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def release_target_lists(files: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per element of each 'targets' JSON array, position kept as task_idx."""
    lists = files.filter(F.col("kind") == "targets").select(
        "release", F.posexplode(F.from_json(F.trim(F.col("body")), "array<string>")).alias("task_idx", "target_public_id"))
    known = targets.select(F.col("public_id").alias("target_public_id")).distinct().withColumn("known", F.lit(True))
    return (lists.join(known, "target_public_id", "left")
            .select(F.col("release").cast("int"), F.col("task_idx").cast("int"), "target_public_id",
                    F.coalesce("known", F.lit(False)).alias("known")))


def release_metrics_history(files: DataFrame) -> DataFrame:
    """(release, metric, fold, value): a number gives fold null, a list one row per fold."""
    entries = files.filter(F.col("kind") == "metrics").select(
        "release", F.explode(F.from_json(F.col("body"), "map<string,string>")).alias("metric", "raw"))
    raw = F.trim(F.col("raw"))
    listed = F.from_json(raw, "array<double>")
    folds = F.when(raw.startswith("["), F.transform(listed, lambda v, i: F.struct(i.alias("fold"), v.alias("value")))) \
        .otherwise(F.array(F.struct(F.lit(None).cast("int").alias("fold"), raw.cast("double").alias("value"))))
    return (entries.select("release", "metric", F.explode(folds).alias("f"))
            .select(F.col("release").cast("int"), "metric", F.col("f.fold").cast("int").alias("fold"),
                    F.col("f.value").cast("double").alias("value")))


def release_metric_means(history: DataFrame) -> DataFrame:
    return history.groupBy("release", "metric").agg(F.avg("value").alias("mean_value"),
                                                    F.count("value").cast("int").alias("n_values"))


def release_target_changes(lists: DataFrame) -> DataFrame:
    """Ids added or removed against the nearest lower release that has a list."""
    ids = lists.select("release", "target_public_id").distinct()
    releases = ids.select("release").distinct()
    prev = releases.select("release", F.lag("release").over(Window.orderBy("release")).alias("prev")) \
        .filter(F.col("prev").isNotNull())
    cur = ids.join(F.broadcast(prev), "release")
    before = ids.select(F.col("release").alias("prev"), "target_public_id").join(F.broadcast(prev), "prev")
    added = cur.join(before, ["release", "prev", "target_public_id"], "left_anti") \
        .select("release", "target_public_id", F.lit("added").alias("change"))
    removed = before.join(cur, ["release", "prev", "target_public_id"], "left_anti") \
        .select("release", "target_public_id", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def published_vs_current(lists: DataFrame, current: DataFrame, targets: DataFrame) -> DataFrame:
    newest = lists.agg(F.max("release").alias("release"))
    published = lists.join(newest, "release", "left_semi").select("target_public_id").distinct() \
        .withColumn("in_release", F.lit(True))
    cur = current.select("target_public_id").distinct().withColumn("in_current", F.lit(True))
    known = targets.select(F.col("public_id").alias("target_public_id")).distinct().withColumn("known", F.lit(True))
    both = published.join(cur, "target_public_id", "full")
    return (both.join(known, "target_public_id", "left")
            .select("target_public_id", F.coalesce("in_release", F.lit(False)).alias("in_release"),
                    F.coalesce("in_current", F.lit(False)).alias("in_current"),
                    F.coalesce("known", F.lit(False)).alias("known")))
