"""Forecasting climbs from what is known on a chart day.

An item is a show in one market's chart of one day. Its features look back
only: each is computed over rows dated on or before the item's day, so a
forecast made on that day would have had them. Windows run over one market
and show, or over one show's days, and see one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import positive_probability
from rankscope.operators.charts import OUTSIDE_RANK
from rankscope.operators.cleaning import indicators

FEATURES = ("rank", "depth", "prev_rank", "change", "days_in_chart", "best_rank", "mean_rank", "markets", "market_days",
            "best_elsewhere", "episodes",
            "is_new")
SEED = 42


def items(chart: DataFrame) -> DataFrame:
    """One row per (date, region, showUri): smallest rank, features, and the outcome in the market's next chart.

    ``next_date`` is NULL on a market's last date and ``next_rank`` where the
    show is absent then; ``climbed`` is NULL while the next chart is unknown.
    """
    per_day = indicators(chart, {"chartRankMove": "NEW"}).groupBy("date", "region", "showUri").agg(
        F.min("rank").alias("rank"), F.count_distinct("episodeUri").alias("episodes"), F.max("chartRankMove_is").alias("is_new"))
    days = per_day.groupBy("region", "date").agg(F.max("rank").alias("depth"))
    in_market = Window.partitionBy("region").orderBy("date")
    days = days.select("region", "date", "depth", F.lag("date").over(in_market).alias("_before"), F.lead("date").over(in_market).alias("next_date"))
    shows = per_day.groupBy("showUri", "date").agg(F.count(F.lit(1)).alias("markets"), F.min("rank").alias("best_elsewhere"))
    so_far = Window.partitionBy("showUri").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shows = shows.withColumn("market_days", F.sum("markets").over(so_far))
    series = Window.partitionBy("region", "showUri").orderBy("date")
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.when(F.lag("date").over(series) == F.col("_before"), F.lag("rank").over(series))
    following = F.when(F.lead("date").over(series) == F.col("next_date"), F.lead("rank").over(series))
    rows = (per_day.join(days, ["region", "date"]).join(shows, ["showUri", "date"])
            .withColumn("prev_rank", F.coalesce(prev, F.lit(OUTSIDE_RANK))).withColumn("next_rank", following)
            .withColumn("change", F.col("prev_rank") - F.col("rank"))
            .withColumn("days_in_chart", F.row_number().over(series))
            .withColumn("best_rank", F.min("rank").over(upto)).withColumn("mean_rank", F.avg("rank").over(upto)))
    climbed = F.when(F.col("next_date").isNotNull(), F.coalesce(F.col("next_rank") < F.col("rank"), F.lit(False)).cast("int"))
    keys = ("date", "region", "showUri")
    return rows.select(*keys, *FEATURES, "next_date", "next_rank", climbed.alias("climbed"))


def learning_end(chart: DataFrame, share: float = 0.8) -> Column:
    """The last of the first ``share`` of the table's dates, NULL if that is none."""
    dates = F.array_sort(F.collect_set("date"))
    count = F.floor(F.lit(share) * F.size(dates)).cast("int")
    return chart.agg(F.when(count > 0, F.try_element_at(dates, F.greatest(count, F.lit(1)))).alias("d")).scalar()


def fit_climbs(known: DataFrame):
    """A forest that gives an item's chance of a climb, learned from items with a known outcome."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    forest = RandomForestClassifier(featuresCol="features", labelCol="climbed", numTrees=30, maxDepth=6, maxBins=64,
                                    minInstancesPerNode=10, subsamplingRate=0.7, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def with_chances(model, rows: DataFrame) -> DataFrame:
    """``probability`` of a climb and ``predicted``, 1 when it exceeds one half; both NULL without a model."""
    if model is None:
        chance = rows.withColumn("probability", F.lit(None).cast("double"))
    else:
        chance = model.transform(rows).withColumn("probability", positive_probability("probability"))
    predicted = F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("int"))
    return chance.select(*rows.columns, "probability", predicted.alias("predicted"))
