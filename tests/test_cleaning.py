"""Only repeated rows move when a table is de-duplicated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankscope.operators import cleaning


def placed(df, *columns):
    """Rows with the partition they are in."""
    return {tuple(r) for r in df.select(*columns, F.spark_partition_id()).collect()}


def test_many_repeated_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a"), (None, "a"), (2, "b")], "x int, y string")
    for limit in (0, 1, 2):
        assert sorted(map(tuple, cleaning.chart_rows(rows, limit).collect()), key=str) == [(1, None), (2, "b"), (None, "a")]


def test_surplus_copies_are_of_whole_rows(spark):
    # x and y are shown; z tells rows apart that look the same there
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "a"), (1, None, None), (1, None, ""), (None, None, None),
                                  (None, None, None), (2, "b", "c"), (2, "b", "d"), (2, "b", "d"), (2, "b", "c"), (3, "b", "c")],
                                 "x int, y string, z string")
    for limit in (0, 2, 3):
        got = cleaning.surplus_duplicates(rows, ["x", "y"], limit).collect()
        assert sorted(map(tuple, got), key=str) == [(1, None, 2), (2, "b", 1), (2, "b", 1), (None, None, 1)]
    assert cleaning.surplus_duplicates(rows.limit(0), ["x", "y"]).collect() == []
