"""Scan source tables with declared schemas, and ingest them into columnar storage."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molforge.schemas import CURATION_TABLES, SOURCE_SCHEMAS
from molforge.sources.database import read_sqlite


def read_source(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one source table at ``location/table.<fmt>`` with its declared schema.

    Parquet keeps filter pushdown and column pruning; only the columns a query uses are
    read. Formats other than parquet (csv, json, orc) go through the same declared schema.
    With ``sqlite``, ``location`` is the database file.
    """
    schema = SOURCE_SCHEMAS[table]
    if fmt == "sqlite":
        return read_sqlite(spark, location, table, schema)
    path = os.path.join(location, f"{table}.{fmt}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to the source tables of one location: ``tables['assays']``."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark, self.location, self.fmt = spark, location, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.location, name, self.fmt)
        return self._cache[name]


# (table, key column, link column, linked table, linked key) for the health report.
_HEALTH_RULES = [
    ("activities", "activity_id", "assay_id", "assays", "assay_id"),
    ("assays", "assay_id", "tid", "target_dictionary", "tid"),
    ("target_dictionary", "tid", None, None, None),
    ("target_components", "tid", "component_id", "component_class", "component_id"),
    ("component_class", "component_id", "protein_class_id", "protein_classification", "protein_class_id"),
    ("protein_classification", "protein_class_id", None, None, None),
    ("molecule_dictionary", "molregno", None, None, None),
    ("molecule_hierarchy", "molregno", "parent_molregno", "compound_structures", "molregno"),
    ("compound_structures", "molregno", None, None, None),
]


def _unmatched(df: DataFrame, col: str, other: DataFrame, other_key: str) -> DataFrame:
    keys = other.select(F.col(other_key).alias("__k")).distinct()
    return (df.filter(F.col(col).isNotNull())
              .join(keys, F.col(col) == F.col("__k"), "left_anti"))


def table_health(tables: Tables) -> DataFrame:
    """One row per curation table: rows, null keys, repeated keys and dangling links.

    Each count is an aggregate or an anti join; nothing is collected. ``activities``
    has two links (assay and molecule) and counts rows with either one dangling.
    """
    parts = []
    for table, key, link, other, other_key in _HEALTH_RULES:
        df = tables[table]
        stats = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
        )
        stats = stats.select("*", F.lit(0).cast("long").alias("orphans"))
        if link is not None:
            if table == "activities":
                # A row counts once even when both of its links dangle.
                bad = _unmatched_either(df, tables)
            else:
                bad = _unmatched(df, link, tables[other], other_key)
            zero = F.lit(0).cast("long")
            orphans = bad.agg(zero.alias("rows"), zero.alias("null_keys"), zero.alias("repeated_keys"),
                              F.count(F.lit(1)).alias("orphans"))
            stats = stats.unionByName(orphans)
        parts.append(stats.select(F.lit(table).alias("table_name"), "rows", "null_keys",
                                  "repeated_keys", "orphans"))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("rows", "null_keys", "repeated_keys", "orphans")]))


def _unmatched_either(activities_df: DataFrame, tables: Tables) -> DataFrame:
    assays = tables["assays"].select(F.col("assay_id").alias("__a")).distinct()
    mols = tables["molecule_dictionary"].select(F.col("molregno").alias("__m")).distinct()
    a = activities_df.select("assay_id", "molregno")
    joined = (a.join(assays, F.col("assay_id") == F.col("__a"), "left")
               .join(mols, F.col("molregno") == F.col("__m"), "left"))
    return joined.filter((F.col("assay_id").isNotNull() & F.col("__a").isNull())
                         | (F.col("molregno").isNotNull() & F.col("__m").isNull()))


def ingest_tables(spark: SparkSession, location: str, out_dir: str, fmt: str = "parquet",
                  tables: list[str] | None = None) -> Tables:
    """Copy source tables into parquet under ``out_dir``, replacing earlier output.

    Returns readers over the written copies, so later stages scan columnar files that
    every executor can reach.
    """
    src = Tables(spark, location, fmt)
    for name in tables or CURATION_TABLES:
        src[name].write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    return Tables(spark, out_dir, "parquet")


def profile_columns(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """What every column of some tables holds: ``table_name``, ``column_name``, ``rows``, ``nulls``, ``distinct_values`` and,
    for text, ``longest`` in characters. NaN counts as null, and 0 and -0 are one value.

    Each value becomes a row with its column's name. These are counted per value first, so a value
    that fills a column costs one row per task in the shuffle.
    """
    parts = []
    for name in names or CURATION_TABLES:
        table = tables[name]
        kinds = {f.name: f.dataType.typeName() for f in table.schema}
        clean = {c: F.nanvl(F.col(c) + F.lit(0.0), F.lit(None)) if kind in ("double", "float") else F.col(c) for c, kind in kinds.items()}
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind == "string").alias("is_text"), clean[c].cast("string").alias("value"))
                          for c, kind in kinds.items()])
        values = table.select(F.inline(cells)).groupBy("column_name", "is_text", "value").agg(F.count("*").alias("n"))
        parts.append(values.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"), F.count("value").alias("distinct_values"),
            F.max(F.when(F.col("is_text"), F.length("value"))).alias("longest"))
            .select(F.lit(name).alias("table_name"), "*"))
    found = reduce(DataFrame.unionByName, parts)
    columns = [(name, c) for name in names or CURATION_TABLES for c in tables[name].columns]
    every = tables.spark.createDataFrame(columns, "table_name string, column_name string")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)  # columns of empty tables
    return every.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", *map(zero, ["rows", "nulls", "distinct_values"]), "longest")
