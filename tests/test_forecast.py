"""Forecasts of climbs: features that look back only, a split by time and a stored model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankscope.operators import forecast, metrics
from rankscope.plans import forecast_reports as fr
from rankscope.sources import models
from rankscope.sources.tables import read_table


def looks_ahead(chart, columns, make) -> bool:
    """Whether cutting off the later half of a table changes what its earlier items have."""
    days = sorted(r["date"] for r in chart.select("date").distinct().collect())
    middle = days[len(days) // 2]
    kept = lambda df: make(df).where(F.col("date") <= F.lit(middle)).select("date", "region", "showUri", *columns)
    whole, cut = kept(chart), kept(chart.where(F.col("date") <= F.lit(middle)))
    assert whole.count()
    return bool(whole.exceptAll(cut).count() or cut.exceptAll(whole).count())


def test_no_feature_sees_a_later_row(spark, sf0001):
    chart = read_table(spark, sf0001, "chart_entries")
    assert not looks_ahead(chart, forecast.FEATURES, forecast.items)
    total = lambda df: forecast.items(df).join(df.groupBy("showUri").agg(F.count("*").alias("all_rows")), "showUri")
    assert looks_ahead(chart, ["all_rows"], total)


def test_outcomes_of_a_small_chart(spark):
    day = lambda k: dt.date(2024, 9, k)
    rows = [(day(1), "us", "a", 2), (day(1), "us", "b", 1), (day(3), "us", "a", 1), (day(3), "us", "a", 4), (day(3), "us", "c", 2),
            (day(2), "de", "a", 5)]
    chart = spark.createDataFrame(rows, "date date, region string, showUri string, rank int")\
        .withColumns({"episodeUri": F.lit("e"), "chartRankMove": F.when(F.col("showUri") != "b", "NEW")})
    got = {(r["date"].day, r["region"], r["showUri"]): (r["rank"], r["prev_rank"], r["next_date"], r["next_rank"], r["climbed"])
           for r in forecast.items(chart.union(chart)).collect()}
    assert got == {(1, "us", "a"): (2, 201, day(3), 1, 1), (1, "us", "b"): (1, 201, day(3), None, 0), (3, "us", "a"): (1, 2, None, None, None),
                   (3, "us", "c"): (2, 201, None, None, None), (2, "de", "a"): (5, 201, None, None, None)}
    assert {(r["showUri"], r["is_new"]) for r in forecast.items(chart).collect()} == {("a", 1), ("b", 0), ("c", 1)}
    assert spark.range(1).select(forecast.learning_end(chart).alias("d")).first()["d"] == day(2)


def test_forecasts_beat_chance_and_reuse_their_model(spark, sf001, tmp_path, monkeypatch):
    run = fr.run_climb_forecast(spark, sf001, f"{tmp_path}/a")
    rows = run.forecasts
    assert rows.count() == rows.select("date", "region", "showUri").distinct().count()
    known = rows.where("climbed IS NOT NULL")
    auc = metrics.roc_auc(known, "climbed", "probability").first()
    assert auc["positives"] >= 100 and auc["auc"] > 0.55
    report = run.report.first()
    assert report["n"] == known.count() and report["accuracy"] == known.where("climbed = predicted").count() / report["n"]
    monkeypatch.setattr(forecast, "fit_climbs", lambda known: pytest.fail("fitted again"))
    again = fr.run_climb_forecast(spark, sf001, f"{tmp_path}/b").forecasts
    assert not rows.exceptAll(again).count()


def test_nothing_to_learn_from(spark, tmp_path):
    one = spark.createDataFrame([(dt.date(2024, 9, 1), "us", "a", "e", "NEW", 1)],
                                "date date, region string, showUri string, episodeUri string, chartRankMove string, rank int")
    one.write.parquet(f"{tmp_path}/chart_entries.parquet")
    row = fr.run_climb_forecast(spark, str(tmp_path), f"{tmp_path}/out").forecasts.first()
    assert row["probability"] is None and row["predicted"] is None and row["climbed"] is None


def test_a_changed_table_has_another_state(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.range(3).write.parquet(path)
    first = models.state_of(spark.read.parquet(path))
    assert models.state_of(spark.read.parquet(path)) == first
    spark.range(3).write.mode("append").parquet(path)
    assert models.state_of(spark.read.parquet(path)) != first
