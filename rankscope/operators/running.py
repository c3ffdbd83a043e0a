"""Running totals and row numbers over ordered values without a single-task window.

An ordered cumulative sum over every distinct value of a column (exact
quantiles, ROC points) would need one window partition holding all those
values. Instead the values are cut into ranges at approximate quantiles, a
window runs inside each range, and the totals of earlier ranges are added
as an offset. Every window partition then holds about ``1 / buckets`` of
the values of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension
from rankscope.session import checkpoint_dir


def running_totals(df: DataFrame, part: Sequence[str], order: str, weights: Sequence[str],
                   descending: bool = False, buckets: int = 64, prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + w``: the sum of ``w`` over rows of the same ``part`` group
    whose ``order`` value comes before or equals the row's own.

    ``order`` must be numeric and should be distinct within a group (as after
    a ``groupBy(part + [order])``); equal values fall into the same range, so
    the result is still a running sum in a consistent order.
    """
    part = list(part)
    key = F.col(order).cast("double")
    key = -key if descending else key
    probs = [i / buckets for i in range(1, buckets)]
    staged = df.withColumn("_ord", key)
    cuts = staged.groupBy(*part).agg(F.percentile_approx("_ord", probs, 1000).alias("_cuts"))
    if part:
        with_cuts = staged.join(small_dimension(cuts), part, "left")
    else:
        with_cuts = staged.withColumn("_cuts", cuts.select("_cuts").scalar())
    bucketed = with_cuts.withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col("_ord")))).drop("_cuts")
    totals = bucketed.groupBy(*part, "_bucket").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_bucket", *[
        F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights])
    within = Window.partitionBy(*part, "_bucket").orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.select("*", *[F.sum(w).over(within).alias(f"_in_{w}") for w in weights])
    out = summed.join(offsets, part + ["_bucket"], "inner")
    return out.select(*df.columns, *[(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{prefix}{w}")
                                     for w in weights])


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "idx") -> DataFrame:
    """Add ``name``: the row's place in a total order, from 0.

    One distributed sort orders the rows and numbers them within each task;
    the rows of earlier tasks, one count each, are then added. So any number of
    rows, and any number of ties in the first keys, spread over all tasks. The
    sorted rows are checkpointed, since another sort could cut them elsewhere.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn("_task", F.shiftright("_at", 33))
    counts = rows.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(small_dimension(starts), "_task").select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
