"""Chart reports over a folder of tables.

Each function takes the session and the folder holding ``chart_entries``
(and its dimension tables) and returns a lazy DataFrame. The SQL constants
state the same results in plain SQL over tables of the same names; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import charts, cleaning, relational
from rankscope.session import work_dir
from rankscope.sources.tables import CHART_ENTRIES, MARKETS, read_table

# The 29 columns of a chart table, in stored order.
CHART_COLUMNS = (
    "date", "rank", "region", "chartRankMove", "episodeUri", "showUri", "episodeName",
    "description", "show_name", "show_description", "show_publisher", "duration_ms",
    "explicit", "is_externally_hosted", "is_playable", "language", "languages",
    "release_date", "release_date_precision", "show_copyrights", "show_explicit",
    "show_href", "show_html_description", "show_is_externally_hosted", "show_languages",
    "show_media_type", "show_total_episodes", "show_type", "show_uri",
)

# Chart moves as the publisher states them.
MOVES = ("NEW", "UP", "DOWN", "UNCHANGED")


def chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the chart table (repeated scrapes count once)."""
    return cleaning.chart_rows(read_table(spark, tables_dir, CHART_ENTRIES))


MARKET_FREQUENCIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, region ASC NULLS LAST) AS INT) AS position,
       region, COUNT(*) AS n_rows
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY region
"""


def market_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows per market, largest first."""
    return relational.frequencies(chart_rows(spark, tables_dir), "region")


TOP_SHOWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, show_name ASC NULLS LAST) AS INT) AS position,
       show_name, n_rows
FROM (SELECT show_name, COUNT(*) AS n_rows FROM (SELECT DISTINCT * FROM chart_entries)
      GROUP BY show_name ORDER BY n_rows DESC, show_name ASC NULLS LAST LIMIT 10)
"""


def top_shows(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The shows with the most chart rows; a NULL name is a group of its own."""
    return relational.frequencies(chart_rows(spark, tables_dir), "show_name", top=top)


OBSERVATION_END_SQL = """
SELECT MAX(date) AS end_date,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM chart_entries
                              WHERE date = (SELECT MAX(date) FROM chart_entries))) AS n_rows_on_end
FROM chart_entries
"""


def observation_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last chart date (where spells are censored) and its distinct rows.

    The end date is a scalar subquery over one column; only the rows of that
    day are de-duplicated.
    """
    df = read_table(spark, tables_dir, CHART_ENTRIES)
    end = df.agg(F.max("date")).scalar()
    on_end = df.where(F.col("date") == end).distinct().agg(F.count(F.lit(1)).alias("n_rows_on_end"))
    return on_end.select(end.alias("end_date"), "n_rows_on_end")


EPISODE_AGE_SQL = """
SELECT DISTINCT date, region, rank, episodeUri, release_date,
       CAST(date - release_date AS INT) AS released_since_days
FROM chart_entries
"""


def episode_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between release and each chart day an episode appears on."""
    df = read_table(spark, tables_dir, CHART_ENTRIES)
    keys = df.select("date", "region", "rank", "episodeUri", "release_date").distinct()
    return charts.with_age(keys)


RANK_MOVEMENT_LABELS_SQL = """
WITH r AS (SELECT DISTINCT date, region, rank, episodeUri, show_name FROM chart_entries),
l AS (SELECT *, LAG(rank) OVER (PARTITION BY region, show_name ORDER BY date, rank, episodeUri) AS p
      FROM r)
SELECT date, region, rank, episodeUri, show_name, CAST(COALESCE(p, 201) AS INT) AS prev_rank,
       CAST(CASE WHEN p IS NOT NULL AND rank < p THEN 1 ELSE 0 END AS INT) AS rank_movement
FROM l
"""


def rank_movement_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a show's row ranks better than the show's previous row in that market."""
    df = read_table(spark, tables_dir, CHART_ENTRIES)
    keys = df.select("date", "region", "rank", "episodeUri", "show_name").distinct()
    return charts.with_movement(keys, by=("region", "show_name")).select(
        "date", "region", "rank", "episodeUri", "show_name", "prev_rank", "rank_movement")


TITLE_APPEARANCES_SQL = """
SELECT show_name, episodeName AS episode_name, COUNT(*) AS appearances
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY show_name, episodeName
"""


def title_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows of each (show, episode title) over all markets and days."""
    return (charts.title_appearances(chart_rows(spark, tables_dir))
            .withColumnRenamed("episodeName", "episode_name"))


SHOW_POPULARITY_SQL = """
WITH p AS (SELECT show_name, episodeName, COUNT(*) AS a
           FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY show_name, episodeName)
SELECT show_name, COUNT(episodeName) AS n_titles, CAST(SUM(a * a) AS BIGINT) AS total_appearances,
       CASE WHEN COUNT(episodeName) > 0 THEN
         FLOOR((200.0 * SUM(a * a) + COUNT(episodeName)) / (2.0 * COUNT(episodeName))) / 100 END
         AS avg_appearances,
       CAST(SUM(a) AS BIGINT) AS plain_total
FROM p GROUP BY show_name
"""


def show_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per show: distinct titles, summed title appearances and their ratio."""
    return charts.series_popularity(chart_rows(spark, tables_dir)).select(
        "show_name", "n_titles", "total_appearances", "avg_appearances", "plain_total")


LANGUAGE_MIX_SQL = """
SELECT split_part(language, '-', 1) AS base_language, COUNT(*) AS n_rows
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY 1
"""


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows per base language."""
    return charts.language_mix(chart_rows(spark, tables_dir))


MOVE_BY_MARKET_CROSSTAB_SQL = """
SELECT region,
       COUNT(*) FILTER (WHERE chartRankMove = 'NEW') AS new,
       COUNT(*) FILTER (WHERE chartRankMove = 'UP') AS up,
       COUNT(*) FILTER (WHERE chartRankMove = 'DOWN') AS down,
       COUNT(*) FILTER (WHERE chartRankMove = 'UNCHANGED') AS unchanged,
       COUNT(*) FILTER (WHERE chartRankMove IS NULL
                        OR chartRankMove NOT IN ('NEW', 'UP', 'DOWN', 'UNCHANGED')) AS other_moves
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY region
"""


def move_by_market_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart moves by market, zero in empty cells."""
    return relational.crosstab_counts(chart_rows(spark, tables_dir), "region", "chartRankMove",
                                      MOVES, ("new", "up", "down", "unchanged"), "other_moves")


MARKET_DISPLAY_NAMES_SQL = """
SELECT r.region, COALESCE(m.display_name, r.region) AS display_name, m.iso_a2
FROM (SELECT DISTINCT region FROM chart_entries WHERE region IS NOT NULL) r
LEFT JOIN markets m ON m.market = r.region
"""


def market_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charted market code with its display name, or the code when unknown."""
    regions = (read_table(spark, tables_dir, CHART_ENTRIES).select("region")
               .where(F.col("region").isNotNull()).distinct())
    markets = read_table(spark, tables_dir, MARKETS)
    return relational.label_codes(regions, markets, "region", "market", "display_name",
                                  extra=("iso_a2",))


SURPLUS_DUPLICATE_ROWS_SQL = f"""
SELECT date, region, rank, episodeUri, COUNT(*) - 1 AS surplus
FROM chart_entries GROUP BY {", ".join(CHART_COLUMNS)} HAVING COUNT(*) >= 2
"""


def surplus_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows stored more than once, with their surplus copies."""
    df = read_table(spark, tables_dir, CHART_ENTRIES)
    return cleaning.surplus_duplicates(df, ["date", "region", "rank", "episodeUri"])


MISSING_CHART_DAYS_SQL = """
WITH span AS (SELECT MIN(date) AS first_day, MAX(date) AS last_day FROM chart_entries),
calendar AS (SELECT CAST(UNNEST(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
missing AS (SELECT r.region, c.day FROM (SELECT DISTINCT region FROM chart_entries) r, calendar c
            WHERE NOT EXISTS (SELECT 1 FROM chart_entries e WHERE e.region = r.region AND e.date = c.day)),
runs AS (SELECT region, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY day) AS INT) AS run FROM missing)
SELECT region, MIN(day) AS gap_start, MAX(day) AS gap_end, CAST(COUNT(*) AS INT) AS days,
       MAX(day) = (SELECT last_day FROM span) AS at_end
FROM runs GROUP BY region, run
"""


def missing_chart_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which a market has no chart; one at the end makes its episodes look dropped out."""
    return charts.missing_days(read_table(spark, tables_dir, CHART_ENTRIES))


SHOW_ATTRIBUTES = ("show_name", "show_publisher", "show_description", "show_media_type", "show_explicit")

SHOW_HISTORY_SQL = f"""
WITH days AS (SELECT showUri, date, {", ".join(f"MIN({a}) AS {a}" for a in SHOW_ATTRIBUTES)}
              FROM chart_entries GROUP BY showUri, date),
marked AS (SELECT *, CASE WHEN ROW_NUMBER() OVER w > 1
                           {" ".join(f"AND {a} IS NOT DISTINCT FROM LAG({a}) OVER w" for a in SHOW_ATTRIBUTES)}
                          THEN 0 ELSE 1 END AS starts
           FROM days WINDOW w AS (PARTITION BY showUri ORDER BY date)),
numbered AS (SELECT *, CAST(SUM(starts) OVER (PARTITION BY showUri ORDER BY date) AS INT) AS version FROM marked),
runs AS (SELECT showUri, version, MIN(date) AS valid_from, CAST(COUNT(*) AS INT) AS days_charted,
                {", ".join(f"MIN({a}) AS {a}" for a in SHOW_ATTRIBUTES)} FROM numbered GROUP BY showUri, version)
SELECT showUri, version, valid_from,
       CAST(LEAD(valid_from) OVER (PARTITION BY showUri ORDER BY version) - 1 AS DATE) AS valid_to, days_charted,
       {", ".join(SHOW_ATTRIBUTES)}
FROM runs
"""


def show_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each show's attributes, written as a table of its own,
    so chart rows need not repeat them."""
    path = f"{out_dir or work_dir(spark, 'show_history')}/show_history"
    chart = read_table(spark, tables_dir, CHART_ENTRIES)
    charts.versions(chart, "showUri", SHOW_ATTRIBUTES).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
