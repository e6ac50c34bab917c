"""Join helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.session import checkpoint_dir


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m", name: str = "spark.sql.execution.arrow.maxBytesPerBatch") -> Iterator[None]:
    """What runs within it gets rows into Python in batches of about ``size``, as long texts would otherwise come
    ten thousand at a time, and stand in memory several times in each task."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back. In loops this is better
    than ``checkpoint()``, after which Spark still carries along what it knew of all earlier steps."""
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark a table of a few numbers per row for broadcast if it has ``most_rows`` rows at most
    (some 100 MB); a longer one is joined as Spark sees fit. Counts the rows, so pass a stored table."""
    return F.broadcast(df) if df.count() <= most_rows else df


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node in ``links`` (columns ``a`` and ``b``, whole numbers).

    In each step every node merges with the smallest of its neighbours and itself, and links
    move to what their ends merged into. Node numbers should be hashes: links then shrink by a
    constant share per step, however long the chains. The component's number is that of one of its
    nodes. A node with very many links is no problem, as only minima are gathered.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")))
    edges = stored(both.where("a != b").distinct())
    while not edges.isEmpty():
        merged = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("into")))
        labels = stored(labels.join(merged, labels["component"] == merged["a"], "left")
                        .select("node", F.coalesce("into", "component").alias("component")))
        ends = merged.select(F.col("a").alias("b"), F.col("into").alias("other"))
        edges = stored(edges.join(merged, "a").join(ends, "b").select(F.col("into").alias("a"), F.col("other").alias("b"))
                       .where("a != b").distinct())
    return labels
