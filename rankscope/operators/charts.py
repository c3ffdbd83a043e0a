"""Chart features: age, rank movement, title popularity, language mix.

Window work is kept to bounded groups. The previous row of a series in a
market is found in two levels: a ``lag`` within one market-day (at most a
chart's depth of rows) and a ``lag`` over one summary row per day. A series
that holds a third of all rows therefore never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import base_language, days_between, ratio_half_up
from rankscope.operators.relational import join_null_safe
from rankscope.session import checkpoint_dir

# Rank given to a row with no previous row: one below a full 200-deep chart.
OUTSIDE_RANK = 201


def with_age(df: DataFrame, date: str = "date", released: str = "release_date",
             name: str = "released_since_days") -> DataFrame:
    """Days since release on each row; negative values kept, NULL if unknown."""
    return df.withColumn(name, days_between(date, released))


def with_movement(df: DataFrame, by: Sequence[str] = ("region", "show_name"),
                  date: str = "date", rank: str = "rank", tie: str = "episodeUri",
                  chart_size: int = 200, entry_is_up: bool = False) -> DataFrame:
    """Previous rank of each row's series and a climb label.

    Rows of a ``by`` group are ordered by (date, rank, tie). ``prev_rank`` is
    the rank of the preceding row, or ``chart_size + 1`` for the first row.
    ``rank_movement`` is 1 when a preceding row exists and the rank is
    smaller (better) than it; with ``entry_is_up`` a first row counts as a
    climb too.
    """
    by = list(by)
    outside = chart_size + 1
    day_key = by + [date]
    in_day = Window.partitionBy(*day_key).orderBy(rank, tie)
    rows = df.withColumn("_prev_in_day", F.lag(rank).over(in_day))
    # Last row of each (group, day) and, over days, the previous day's last row.
    days = (rows.groupBy(*day_key)
            .agg(F.max(F.struct(F.col(rank), F.col(tie)))[rank].alias("_day_last")))
    by_day = Window.partitionBy(*by).orderBy(date)
    days = days.select(*day_key, F.lag("_day_last").over(by_day).alias("_prev_day_last"))
    joined = join_null_safe(rows, days, day_key)
    prev = F.coalesce("_prev_in_day", "_prev_day_last")
    label = F.when(prev.isNull(), F.lit(1 if entry_is_up else 0)) \
             .when(F.col(rank) < prev, 1).otherwise(0)
    return (joined.withColumn("prev_rank", F.coalesce(prev, F.lit(outside)).cast("int"))
            .withColumn("rank_movement", label.cast("int"))
            .drop("_prev_in_day", "_prev_day_last"))


def title_appearances(df: DataFrame, series: str = "show_name", title: str = "episodeName",
                      name: str = "appearances") -> DataFrame:
    """Rows per (series, title) pair over all markets and days; NULL is a value."""
    return df.groupBy(series, title).agg(F.count(F.lit(1)).alias(name))


def series_popularity(df: DataFrame, series: str = "show_name", title: str = "episodeName",
                      squared: bool = True) -> DataFrame:
    """Per series: distinct titles, summed title appearances and their ratio.

    Each row counts the rows sharing its (series, title), so a title with n
    rows adds n squared to ``total_appearances`` (``squared=False`` adds n).
    ``avg_appearances`` is the ratio to ``n_titles`` rounded half-up to 2
    decimals; ``plain_total`` is the series' row count.
    """
    pairs = title_appearances(df, series, title, "_a")
    total = F.sum(F.col("_a") * F.col("_a")) if squared else F.sum("_a")
    out = pairs.groupBy(series).agg(
        F.count(title).alias("n_titles"),
        total.cast("bigint").alias("total_appearances"),
        F.sum("_a").cast("bigint").alias("plain_total"))
    return out.withColumn("avg_appearances", ratio_half_up("total_appearances", "n_titles", 2))


def language_mix(df: DataFrame, locale: str = "language") -> DataFrame:
    """Rows per base language (the locale before its first hyphen)."""
    return (df.groupBy(base_language(locale).alias("base_language"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


# Columns carried from a pair's first chart row into its training row.
FIRST_ROW_COLUMNS = ["date", "rank", "region", "episodeUri", "duration_ms", "show_total_episodes",
                     "release_date", "explicit", "show_explicit", "show_media_type", "language"]


def labelled_titles(rows: DataFrame, series: str = "show_name", title: str = "episodeName",
                    also: Sequence[Column] = ()) -> DataFrame:
    """The earliest chart row of each (series, title) with its climb label.

    The earliest row by (date, rank, region, episodeUri) is found with one
    aggregate instead of a window, so a popular pair is combined map-side.
    ``also`` adds named aggregates over all rows of the pair.
    """
    labels = with_movement(rows.select("date", "region", "rank", "episodeUri", series).distinct(),
                           by=("region", series))
    order_key = F.struct(*[F.col(c) for c in FIRST_ROW_COLUMNS])
    first = (rows.groupBy(series, title)
             .agg(F.min(order_key).alias("_first"), F.count(F.lit(1)).alias("times_in_top_200_episode"), *also))
    first = first.select(series, title, "_first.*", *first.columns[3:])
    return join_null_safe(first, labels.select("date", "region", "rank", "episodeUri", series,
                                               "prev_rank", "rank_movement"),
                          ["date", "region", "rank", "episodeUri", series])


def at_earliest(col: str) -> Column:
    """The smallest non-NULL ``col`` among a group's earliest rows by (date, rank, region, episodeUri)."""
    return F.min(F.struct("date", "rank", "region", "episodeUri", F.col(col).isNull(), F.col(col).alias("value")))["value"].alias(col)


def movement_dataset(rows: DataFrame, series: str = "show_name", title: str = "episodeName") -> DataFrame:
    """One training row per (series, title): climb label plus features.

    ``rows`` are distinct chart rows; features come from the pair's earliest
    one. Popularity counts cover the whole period.
    """
    with_label = labelled_titles(rows, series, title)
    pop = series_popularity(rows, series, title).select(
        series, F.col("n_titles").alias("total_episodes_per_show"),
        F.col("total_appearances").alias("total_times_in_top_200"),
        F.col("avg_appearances").alias("avg_times_in_top_200_per_show"))
    out = join_null_safe(with_label, pop, [series])
    return out.select(
        F.col(series).alias("show_name"), F.col(title).alias("episode_name"),
        "rank_movement", "prev_rank", "duration_ms", "show_total_episodes",
        days_between("date", "release_date").alias("released_since_days"),
        "explicit", "show_explicit", "region", "show_media_type",
        base_language("language").alias("base_language"),
        "times_in_top_200_episode", "total_episodes_per_show", "total_times_in_top_200",
        "avg_times_in_top_200_per_show")


def missing_days(df: DataFrame, by: str = "region", date: str = "date") -> DataFrame:
    """Runs of days without any row of a ``by`` value, between the first and last
    day of the whole table: first and last missing day, length, and whether the
    run reaches the table's last day. The window sees one row per value and day."""
    start, end = df.agg(F.min(date)).scalar(), df.agg(F.max(date)).scalar()
    days = df.select(by, F.col(date).alias("day")).distinct()
    outside = F.explode(F.array(F.date_sub(start, 1), F.date_add(end, 1))).alias("day")
    bounded = days.unionAll(days.select(by).distinct().select(by, outside))
    gaps = bounded.select(by, F.date_add(F.lag("day").over(Window.partitionBy(by).orderBy("day")), 1).alias("gap_start"),
                          F.date_sub("day", 1).alias("gap_end"))
    return gaps.where(F.col("gap_start") <= F.col("gap_end")).select(
        by, "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"),
        (F.col("gap_end") == end).alias("at_end"))


def versions(df: DataFrame, key: str, attributes: Sequence[str], date: str = "date") -> DataFrame:
    """Every version of a key's attributes with the days it held.

    On each date with rows of the key an attribute has one value, the smallest
    non-NULL one. A version is a run of the key's dates on which all values
    stay the same (NULL equals NULL); days without rows don't end it.
    ``valid_to`` is the day before the next version begins, NULL for the last.
    Long texts are compared by digest, so the window holds a few bytes a day,
    and joined back from one day of each version.
    """
    days = df.where(F.col(key).isNotNull()).groupBy(key, date).agg(*[F.min(a).alias(a) for a in attributes])
    digest = F.sha2(F.to_json(F.struct(*attributes), {"ignoreNullFields": "false"}), 256)
    checkpoint_dir(df.sparkSession)
    days = days.withColumn("_digest", digest).checkpoint()
    order = Window.partitionBy(key).orderBy(date)
    starts = F.coalesce(F.lag("_digest").over(order) != F.col("_digest"), F.lit(True)).cast("int")
    runs = days.select(key, date, starts.alias("_start"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("version", F.sum("_start").over(upto).cast("int")).groupBy(key, "version").agg(
        F.min(date).alias("valid_from"), F.count(F.lit(1)).cast("int").alias("days_charted"))
    ends = F.date_sub(F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")), 1)
    runs = runs.withColumn("valid_to", ends)
    first = days.drop("_digest").withColumnRenamed(date, "valid_from")
    return runs.join(first, [key, "valid_from"]).select(key, "version", "valid_from", "valid_to", "days_charted", *attributes)
