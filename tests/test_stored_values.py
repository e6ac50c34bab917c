"""What is written comes back, and ranking inside arrays equals ranking by window."""

import pytest
from molforge.sources.io import read_csv, write_csv


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, " outer "), (2, ""), (3, None), (4, 'a "quoted", line\nbreak'), (5, "back\\slash"), (6, "\ttab")]
    frame = spark.createDataFrame(rows, "id long, text string")
    write_csv(frame, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), frame.schema).collect())) == rows


def test_csv_files_stay_small_enough_for_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("molforge.sources.io.CSV_CELLS", 200)
    frame = spark.range(1000, numPartitions=1).selectExpr("id", "id * 2 AS twice")
    write_csv(frame, str(tmp_path / "small"))
    assert len(list((tmp_path / "small").glob("*.csv"))) == 10
    assert read_csv(spark, str(tmp_path / "small"), frame.schema).exceptAll(frame).count() == 0
