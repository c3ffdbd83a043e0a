"""Forecasts of the charts to come, from past charts only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import forecast, metrics
from rankscope.session import checkpoint_dir, work_dir
from rankscope.sources.models import stored_model
from rankscope.sources.tables import CHART_ENTRIES, read_table


@dataclass
class ClimbForecast:
    """Forecasts for the later charts, and how well they met the known outcomes."""
    forecasts: DataFrame
    report: DataFrame


def run_climb_forecast(spark: SparkSession, tables_dir: str, out_dir: str) -> ClimbForecast:
    """Learn from the first 80 % of chart days and forecast each later one.

    Only items whose next chart lies within the learning days are learned
    from. The fitted model is stored and loaded again while the chart table
    stays the same; accuracy, precision, recall and F1 are written beside the
    forecasts.
    """
    from pyspark.ml import PipelineModel

    chart = read_table(spark, tables_dir, CHART_ENTRIES)
    checkpoint_dir(spark)
    items = forecast.items(chart).withColumn("_end", forecast.learning_end(chart)).checkpoint()
    known = items.where(F.col("next_date") <= F.col("_end"))
    classes = known.agg(F.count_distinct("climbed")).first()[0]
    model = None
    if classes == 2:
        model, _ = stored_model(chart, "show-climbs", PipelineModel.load, lambda: (forecast.fit_climbs(known), list(forecast.FEATURES)))
    later = items.where(F.col("_end").isNull() | (F.col("date") > F.col("_end"))).drop("_end")
    scored = forecast.with_chances(model, later)
    if classes == 1:
        only = known.agg(F.max("climbed")).first()[0]
        scored = scored.withColumns({"probability": F.lit(float(only)), "predicted": F.lit(only)})
    columns = ["date", "region", "showUri", "rank", "next_date", "next_rank", "climbed", "probability", "predicted"]
    scored.select(columns).write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    judged = forecasts.where(F.col("climbed").isNotNull() & F.col("predicted").isNotNull())
    metrics.classification_metrics(judged, "climbed", "predicted").write.mode("errorifexists").parquet(f"{out_dir}/report")
    return ClimbForecast(forecasts, spark.read.parquet(f"{out_dir}/report"))


def forecast_show_climbs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each show in the later charts, whether it climbs in its market's next one."""
    return run_climb_forecast(spark, tables_dir, work_dir(spark, "forecast_show_climbs")).forecasts
