"""Reading an SQLite file: same rows as written, several tasks, an untouched file; and column profiles."""

import hashlib
import sqlite3

import duckdb
import pytest

from molforge.schemas import SOURCE_SCHEMAS
from molforge.sources.database import read_sqlite
from molforge.sources.tables import Tables, profile_columns, read_source

ASSAYS = [(i * 3, 1, None if i % 5 == 0 else i, 9, "B", 2, ["", "it's \"µM\"\n", None][i % 3]) for i in range(1, 500)]


@pytest.fixture
def database(tmp_path):
    path = tmp_path / "it's a release?.db"
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE assays (assay_id INTEGER, doc_id INTEGER, tid INTEGER, confidence_score INTEGER, assay_type TEXT, src_id INTEGER, description TEXT)")
        db.executemany("INSERT INTO assays VALUES (?, ?, ?, ?, ?, ?, ?)", ASSAYS)
        db.execute("CREATE TABLE component_class (component_id INTEGER PRIMARY KEY, protein_class_id INTEGER) WITHOUT ROWID")
        db.execute("INSERT INTO component_class VALUES (7, 8)")
        db.execute("CREATE TABLE molecule_hierarchy (molregno INTEGER, parent_molregno INTEGER, active_molregno INTEGER)")
    db.close()
    return path


def test_rows_come_back_in_several_tasks(spark, database):
    before = hashlib.sha256(database.read_bytes()).hexdigest()
    assays = read_sqlite(spark, str(database), "assays", SOURCE_SCHEMAS["assays"], partitions=4)
    assert assays.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, assays.collect())) == sorted(ASSAYS)
    assert assays.schema == SOURCE_SCHEMAS["assays"]
    assert [tuple(r) for r in read_source(spark, str(database), "component_class", "sqlite").collect()] == [(7, 8)]
    assert read_source(spark, str(database), "molecule_hierarchy", "sqlite").count() == 0
    assert hashlib.sha256(database.read_bytes()).hexdigest() == before


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, data_dir, size):
    names = ["activities", "target_dictionary", "compound_structures"]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_columns(Tables(spark, f"{data_dir}/{size}"), names).collect()}
    for name in names:
        for field in SOURCE_SCHEMAS[name]:
            c = field.name if field.dataType.typeName() != "double" else f"nullif({field.name}, 'nan'::double)"
            longest = f"max(length({c}))" if field.dataType.typeName() == "string" else "null"
            want = duckdb.sql(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), {longest} FROM '{data_dir}/{size}/{name}.parquet'").fetchall()[0]
            assert found[name, field.name] == want, (name, c)


def test_profile_of_an_empty_table(spark, database):
    found = profile_columns(Tables(spark, str(database), "sqlite"), ["molecule_hierarchy"]).collect()
    assert sorted(map(tuple, found)) == [("molecule_hierarchy", c, 0, 0, 0, None) for c in ("active_molregno", "molregno", "parent_molregno")]
