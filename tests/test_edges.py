"""Small and odd inputs: empty tables, equal values, quoted line breaks, text keys, repeated runs."""

from __future__ import annotations

import pytest

from rankscope.operators import profiling
from rankscope.sources import tables


@pytest.mark.parametrize("values", [[], [3.0], [3.0, 3.0, 3.0]])
def test_density_of_values_without_spread_is_empty(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert profiling.density(df, "v").collect() == []


def test_density_has_all_points(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "v double")
    rows = profiling.density(df, "v", points=20).collect()
    assert len(rows) == 20 and all(r.density > 0 for r in rows)


def test_categorical_profile_of_an_empty_table_names_its_columns(spark):
    rows = profiling.categorical_profile(spark.createDataFrame([], "a string, b string, n int")).collect()
    assert sorted((r.column_name, r.distinct_with_null, r.non_null_count) for r in rows) == [("a", 0, 0), ("b", 0, 0)]


def test_compacted_text_keys_stay_text(spark, tmp_path):
    df = spark.createDataFrame([("01", 1), ("02", 2)], "market string, n int")
    tables.write_partitioned(df, str(tmp_path / "parts"), "market")
    out = tables.compact(spark, str(tmp_path / "parts"), str(tmp_path / "one"), "n int, market string")
    assert sorted((r.market, r.n) for r in out.collect()) == [("01", 1), ("02", 2)]
