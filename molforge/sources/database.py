"""Read tables of an SQLite file in parallel, as published databases often come in one.

The file is opened read-only, and every executor must see it under the same path. Each task reads one
range of row ids. Copy the tables into columnar files once (``ingest_tables``) and work from there.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molforge.session import ship_package

_BATCH = 10_000


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass
class _RowIds(InputPartition):
    """Row ids from ``first`` to before ``end``; both are None for a table without row ids."""

    first: int | None
    end: int | None


class SqliteSource(DataSource):
    """Options: ``database`` (path of the file), ``table`` and ``partitions``. Columns are those of the given schema."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SqliteReader(schema, self.options["database"], self.options["table"], int(self.options.get("partitions", 8)))


class _SqliteReader(DataSourceReader):
    def __init__(self, schema: StructType, database: str, table: str, partitions: int):
        self._schema, self._database, self._table, self._partitions = to_arrow_schema(schema), database, table, max(1, partitions)

    def _query(self, columns: str, condition: str = "", values: tuple = ()) -> Iterator[list[tuple]]:
        connection = sqlite3.connect(Path(self._database).absolute().as_uri() + "?mode=ro", uri=True)
        try:
            cursor = connection.execute(f"SELECT {columns} FROM {_quoted(self._table)} {condition}", values)
            while rows := cursor.fetchmany(_BATCH):
                yield rows
        finally:
            connection.close()

    def partitions(self) -> list[_RowIds]:
        try:
            (first, last), = next(self._query("min(rowid), max(rowid)"))
        except sqlite3.OperationalError as error:
            if "rowid" not in str(error):
                raise
            return [_RowIds(None, None)]
        if first is None:  # Spark wants one partition at least
            return [_RowIds(0, 0)]
        step = -(-(last - first + 1) // self._partitions)
        return [_RowIds(a, min(a + step, last + 1)) for a in range(first, last + 1, step)]

    def read(self, partition: _RowIds) -> Iterator[pa.RecordBatch]:
        columns = ", ".join(_quoted(name) for name in self._schema.names)
        chosen = ("", ()) if partition.first is None else ("WHERE rowid >= ? AND rowid < ?", (partition.first, partition.end))
        for rows in self._query(columns, *chosen):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), self._schema)], schema=self._schema)


def read_sqlite(spark: SparkSession, database: str, table: str, schema: StructType, partitions: int | None = None) -> DataFrame:
    """One table of an SQLite file, in as many tasks as the session has cores unless told otherwise."""
    ship_package(spark)
    spark.dataSource.register(SqliteSource)
    partitions = partitions or spark.sparkContext.defaultParallelism
    return spark.read.format("sqlite").schema(schema).options(database=database, table=table, partitions=partitions).load()
