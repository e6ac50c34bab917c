"""Deal rows into shards that all hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interleave(df: DataFrame, n_shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    The rows of each stratum are shuffled by a seeded hash and ranked. A row's fractional
    rank is its place within its stratum as a share of the stratum's size, so sorting all
    rows by it interleaves the strata in proportion. Equal cuts of that order give shards
    whose row counts differ by one at most, and so do their counts of each stratum (by two
    where a cut falls unluckily). Each stratum starts at a seeded offset; otherwise all strata
    of one row would meet in the middle.

    Rows without a stratum form a stratum of their own. Equal rows are dealt like different
    ones. Columns of ``df`` named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    hashable = [F.col(c) for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    named = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    rows = df.select(F.struct(*kept).alias("row"), named.alias("stratum"), F.lit(0).alias("all"),
                     _unit(F.xxhash64(F.lit(seed), F.col(key))).alias("shuffled"),
                     F.xxhash64(F.lit(seed), *hashable).alias("tie"))
    side = math.isqrt(df.count()) + 1
    within = _ranked(rows, "stratum", "shuffled", side)
    start = _unit(F.xxhash64(F.lit(seed), F.lit("start"), F.col("stratum")))
    placed = within.select("row", "all", "tie", ((F.col("rank") + start) / F.col("size")).alias("fraction"))
    ordered = _ranked(placed, "all", "fraction", side).withColumn("shard", F.expr(f"int(rank * {n_shards} div size)"))
    first = F.expr(f"(shard * size + {n_shards - 1}) div {n_shards}")
    return ordered.select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def _unit(h: Column) -> Column:
    """A 64-bit hash as a number from 0 up to 1."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, group: str, by: str, side: int) -> DataFrame:
    """Add ``rank``, the row's place from 0 in its group by ``by`` (0 up to 1), and the group's ``size``.

    Even one group with all rows is ranked by many tasks: ``by`` is cut into ``side`` cells,
    whose sizes give the rank of each cell's first row. With ``side`` near the root of the
    row count, a cell has about as many rows as there are cells.
    """
    cells = rows.withColumn("cell", F.floor(F.col(by) * side))
    counts = cells.groupBy(group, "cell").agg(F.count(F.lit(1)).alias("n"))
    upto, whole = Window.partitionBy(group).orderBy("cell"), Window.partitionBy(group)
    firsts = counts.select(group, "cell", (F.sum("n").over(upto) - F.col("n")).alias("first"),
                           F.sum("n").over(whole).alias("size"))
    inside = Window.partitionBy(group, "cell").orderBy(by, "tie")
    return (cells.join(firsts, [group, "cell"])
            .withColumn("rank", F.col("first") + F.row_number().over(inside) - 1).drop("cell", "first"))
