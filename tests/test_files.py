"""Text files written by the jobs read back unchanged."""

import pytest
from pyspark.errors import AnalysisException

from staylens.sources.store import read_csv, read_tsv, write_csv, write_tsv


def test_tsv_keeps_quotes_and_outer_spaces(spark, tmp_path):
    rows = [(1, ' "quoted" ', 0.1 + 0.2), (2, '"unclosed', 1e-7), (3, "tab\there", 2.5), (4, "", None), (5, None, -0.0),
            (6, "\\N", 1.0), (7, "line\nbreak\r\\t \\\\t\t", 1.0)]
    df = spark.createDataFrame(rows, "listing_id long, name string, score double")
    path = str(tmp_path / "out")
    write_tsv(df, path)
    back = read_tsv(spark, path, "listing_id long, name string, score double").collect()
    assert [tuple(r) for r in back] == rows
    assert spark.read.text(path).count() == len(rows)
    with pytest.raises(AnalysisException):
        write_tsv(df, path)


def test_csv_round_trip_is_exact(spark, tmp_path):
    rows = [(1, -121.904500123456789, 47.4827), (2, 1 / 3, -0.0000123)]
    df = spark.createDataFrame(rows, "listing_id long, longitude double, latitude double")
    path = str(tmp_path / "coords")
    write_csv(df, path)
    back = read_csv(spark, path, "listing_id long, longitude double, latitude double")
    assert sorted(tuple(r) for r in back.collect()) == rows
