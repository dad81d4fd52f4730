"""Jobs that go through CSV and text folders. All rows here are made up for the tests."""

import os

import pytest

from churnkit.plans import series_jobs, series_sql
from churnkit.sources.csv import read_export_csv, write_export_csv
from tests.helpers import assert_same_rows


def test_csv_keeps_awkward_text(spark, scratch):
    rows = [(str(k), text) for k, text in enumerate(
        [" 1 ", 'say "no"', "a,b", "back\\slash\\", "two\nlines", "cr\rhere", "both\r\nends", '"', '\\"', "", "#x"]
    )]
    path = os.path.join(scratch, "csv")
    write_export_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = read_export_csv(spark, path, ["k", "v"], line_breaks=True)
    assert sorted((r["k"], r["v"] or "") for r in back.collect()) == sorted(rows)


def test_series_files_match_reference_sql(spark, sf001):
    df = series_jobs.series_files_correlation_job(spark, sf001)
    assert assert_same_rows(df, sf001, series_sql.SERIES_FILES_CORRELATION_SQL) == 1


@pytest.mark.parametrize("y", ["1 2", "1 2 x"])
def test_series_files_that_do_not_match_fail(spark, scratch, y):
    for name, line in (("x", "1 2 3"), ("y", y)):
        spark.createDataFrame([(line,)], "line string").write.text(os.path.join(scratch, name))
    with pytest.raises(ValueError, match="series of 3"):
        series_jobs.correlate_series_files(spark, os.path.join(scratch, "x"), os.path.join(scratch, "y"))


def test_series_with_odd_lines_are_aligned(spark, scratch):
    """All rows are made up for the test."""
    rows = [
        (1, "a", "x", 0, " 1  2 "), (2, "a", "x", 1, "3"), (3, "a", "y", 5, "6"), (4, "a", "y", 0, "4\t5"),
        (5, "a", "y", 2, None), (6, "a", "y", 3, " "), (7, "a", None, 0, "no side"), (8, None, "x", 0, "7"), (9, None, "y", 0, "8"),
        (10, "bad", "x", 0, "1 2"), (11, "bad", "y", 0, "1 z"), (12, "short", "x", 0, "1 2"), (13, "short", "y", 0, "1"),
        (14, "twice", "x", 0, "1 2"), (14, "twice", "x", 0, "1 2"), (15, "twice", "y", None, "3 4 5"), (16, "twice", "y", 7, "6"),
    ]
    table = spark.createDataFrame(rows, "line_id long, pair_name string, side string, line_no int, line string")
    table.write.parquet(os.path.join(scratch, "series_lines.parquet"))
    aligned = series_jobs.align_series(spark, scratch)
    assert sorted(map(tuple, aligned.collect())) == [
        ("a", 0, 1.0, 4.0), ("a", 1, 2.0, 5.0), ("a", 2, 3.0, 6.0),
        ("twice", 0, 1.0, 3.0), ("twice", 1, 2.0, 4.0), ("twice", 2, 1.0, 5.0), ("twice", 3, 2.0, 6.0),
    ]


def test_unusable_pairs_are_left_out_before_their_lines_are_split(spark, sf001):
    plan = series_jobs.align_series(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate posexplode") < plan.index("LeftSemi")
