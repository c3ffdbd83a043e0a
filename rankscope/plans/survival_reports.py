"""Survival reports: time to first entry, spells, life tables, product-limit
curves and the Weibull AFT model of time in chart.

Each function takes the session and the folder of tables. The observation
end is always found from the data. The SQL constants state the same results
for the tests; they share the spell definition in ``SPELLS_CTE``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import base_language, ratio_to_step
from rankscope.operators import aft, survival
from rankscope.operators.profiling import histogram
from rankscope.operators.relational import small_dimension
from rankscope.session import work_dir
from rankscope.sources.models import stored_model
from rankscope.sources.tables import CHART_ENTRIES, COUNTRIES, MARKETS, read_table

# First chart day of the charts: the entry cohort starts here.
COHORT_START = "2024-09-02"
WEEK = 7
Z95 = 1.96


def _chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHART_ENTRIES)


def chart_spells_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.spells(_chart(spark, tables_dir), fields=())


def cohort_of(spark: SparkSession, tables_dir: str, start: str = COHORT_START) -> DataFrame:
    return survival.entry_cohort(chart_spells_of(spark, tables_dir), start)


SPELLS_CTE = """
ends AS (SELECT MAX(date) AS end_date FROM chart_entries),
keyed AS (SELECT * FROM chart_entries WHERE episodeUri IS NOT NULL AND region IS NOT NULL),
spans AS (SELECT episodeUri, region, MIN(date) AS first_date, MAX(date) AS last_date,
                 COUNT(DISTINCT date) AS days FROM keyed GROUP BY episodeUri, region),
firsts AS (SELECT k.episodeUri, k.region, MIN(k.rank) AS first_rank FROM keyed k
           JOIN spans s ON s.episodeUri = k.episodeUri AND s.region = k.region AND k.date = s.first_date
           GROUP BY k.episodeUri, k.region),
news AS (SELECT k.episodeUri, k.region, BOOL_OR(k.chartRankMove = 'NEW') AS is_new FROM keyed k
         JOIN spans s ON s.episodeUri = k.episodeUri AND s.region = k.region AND k.date = s.first_date
         JOIN firsts f ON f.episodeUri = k.episodeUri AND f.region = k.region AND k.rank = f.first_rank
         GROUP BY k.episodeUri, k.region),
spells AS (SELECT s.episodeUri, s.region, s.first_date, s.last_date,
                  CAST(s.last_date - s.first_date + 1 AS INT) AS duration, CAST(s.days AS INT) AS days_on_chart,
                  CASE WHEN s.last_date < (SELECT end_date FROM ends) THEN 1 ELSE 0 END AS event,
                  f.first_rank, COALESCE(n.is_new, FALSE) AS first_is_new
           FROM spans s JOIN firsts f USING (episodeUri, region) JOIN news n USING (episodeUri, region)),
cohort AS (SELECT * FROM spells WHERE first_date = DATE '2024-09-02' AND first_is_new)
"""

CHART_SPELLS_SQL = f"""
WITH {SPELLS_CTE}
SELECT episodeUri, region, first_date, last_date, duration, days_on_chart, event, first_rank, first_is_new
FROM spells
"""


def chart_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's stay in each market's chart."""
    return chart_spells_of(spark, tables_dir).select(
        "episodeUri", "region", "first_date", "last_date", "duration", "days_on_chart", "event",
        "first_rank", "first_is_new")


SHOW_SPELLS_SQL = """
WITH s AS (SELECT showUri, region, MIN(date) AS first_date, MAX(date) AS last_date,
                  COUNT(DISTINCT date) AS days, COUNT(DISTINCT episodeUri) AS n_episodes
           FROM chart_entries WHERE showUri IS NOT NULL AND region IS NOT NULL GROUP BY showUri, region)
SELECT showUri, region, first_date, last_date, CAST(last_date - first_date + 1 AS INT) AS duration,
       CAST(days AS INT) AS days_on_chart, n_episodes,
       CASE WHEN last_date < (SELECT MAX(date) FROM chart_entries) THEN 1 ELSE 0 END AS event,
       (SELECT MIN(c.rank) FROM chart_entries c
        WHERE c.showUri = s.showUri AND c.region = s.region AND c.date = s.first_date) AS first_rank
FROM s
"""


def show_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each show's stay in each market's chart, through any of its episodes: a
    daily show enters with a new episode each day, so its episodes' spells are short."""
    episodes = F.count_distinct("episodeUri").alias("n_episodes")
    return survival.spells(_chart(spark, tables_dir), ("showUri", "region"), fields=(), also=[episodes]).select(
        "showUri", "region", "first_date", "last_date", "duration", "days_on_chart", "n_episodes", "event",
        "first_rank")


CONSECUTIVE_RUNS_SQL = """
WITH ends AS (SELECT MAX(date) AS end_date FROM chart_entries),
d AS (SELECT DISTINCT episodeUri, region, date FROM chart_entries
      WHERE episodeUri IS NOT NULL AND region IS NOT NULL),
g AS (SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY episodeUri, region ORDER BY date) AS INT) AS grp
      FROM d),
runs AS (SELECT episodeUri, region, MIN(date) AS start_date, MAX(date) AS end_date FROM g
         GROUP BY episodeUri, region, grp)
SELECT episodeUri, region,
       CAST(ROW_NUMBER() OVER (PARTITION BY episodeUri, region ORDER BY start_date) AS INT) AS run_no,
       start_date, end_date, CAST(end_date - start_date + 1 AS INT) AS length,
       CASE WHEN end_date < (SELECT end_date FROM ends) THEN 1 ELSE 0 END AS event
FROM runs
"""


def consecutive_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive chart days per episode and market."""
    return survival.consecutive_runs(_chart(spark, tables_dir))


MEAN_DURATION_BY_MARKET_SQL = f"""
WITH {SPELLS_CTE}
SELECT region, COUNT(*) AS n_spells, AVG(duration) AS mean_duration,
       CAST(FLOOR((200.0 * SUM(duration) + COUNT(*)) / (2.0 * COUNT(*))) AS DOUBLE) / 100 AS mean_duration_2dp
FROM spells GROUP BY ROLLUP (region)
"""


def mean_duration_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean spell length per market and over all spells (NULL region)."""
    out = survival.mean_by_group_and_overall(chart_spells_of(spark, tables_dir), F.col("region"),
                                             "duration", "n_spells", "mean_duration",
                                             "mean_duration_2dp", decimals=2)
    return out.withColumnRenamed("_g", "region")


ENTRY_COHORT_SQL = f"""
WITH {SPELLS_CTE}
SELECT episodeUri, region, first_date, last_date, duration, event FROM cohort
"""


def entry_cohort(spark: SparkSession, tables_dir: str, start: str = COHORT_START) -> DataFrame:
    """Spells entering a chart as new on the first chart day."""
    return cohort_of(spark, tables_dir, start).select(
        "episodeUri", "region", "first_date", "last_date", "duration", "event")


RISK_CTE = f"""{SPELLS_CTE},
weeks AS (SELECT CAST(CEIL(CAST(duration AS DOUBLE) / 7) AS INT) AS week, event FROM cohort),
counted AS (SELECT week, COUNT(*) FILTER (WHERE event = 1) AS deaths,
                   COUNT(*) FILTER (WHERE event = 0) AS censored, COUNT(*) AS n FROM weeks GROUP BY week),
grid AS (SELECT generate_series AS week
         FROM generate_series(1, COALESCE((SELECT MAX(week) FROM weeks), 0))),
risk AS (SELECT CAST(g.week AS INT) AS week,
                CAST(SUM(COALESCE(c.n, 0)) OVER (ORDER BY g.week DESC) AS BIGINT) AS at_risk,
                COALESCE(c.deaths, 0) AS deaths, COALESCE(c.censored, 0) AS censored
         FROM grid g LEFT JOIN counted c ON c.week = g.week)
"""

WEEKLY_RISK_TABLE_SQL = f"""
WITH {RISK_CTE}
SELECT week, at_risk, deaths, censored FROM risk
"""


def weekly_risk_table(spark: SparkSession, tables_dir: str, start: str = COHORT_START) -> DataFrame:
    """Per week of chart stay: cohort spells at risk, dropping out and censored."""
    return survival.risk_table(cohort_of(spark, tables_dir, start), WEEK)


LIFE_TABLE_SQL = f"""
WITH {RISK_CTE},
lt AS (SELECT *, CAST(deaths AS DOUBLE) / at_risk AS q FROM risk)
SELECT week, at_risk, deaths, censored, q, 1.0 - q AS p,
       PRODUCT(1.0 - q) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM lt
"""


def life_table(spark: SparkSession, tables_dir: str, start: str = COHORT_START) -> DataFrame:
    """Weekly life table of the entry cohort."""
    risk = survival.risk_table(cohort_of(spark, tables_dir, start), WEEK)
    return survival.life_table(risk).select("week", "at_risk", "deaths", "censored", "q", "p", "survival")


LIFE_TABLE_BY_MARKET_SQL = f"""
WITH {SPELLS_CTE},
spans_of AS (SELECT region, CAST(CEIL(MAX(duration) / 7.0) AS INT) AS last_week FROM cohort GROUP BY region),
weeks AS (SELECT region, CAST(UNNEST(generate_series(1, last_week)) AS INT) AS week FROM spans_of),
risk AS (SELECT w.region, w.week, COUNT(*) AS at_risk,
                COUNT(*) FILTER (WHERE event = 1 AND duration <= 7 * week) AS deaths,
                COUNT(*) FILTER (WHERE event = 0 AND duration <= 7 * week) AS censored
         FROM weeks w JOIN cohort c ON c.region = w.region AND c.duration > 7 * (w.week - 1)
         GROUP BY w.region, w.week),
lt AS (SELECT *, CAST(deaths AS DOUBLE) / at_risk AS q FROM risk)
SELECT region, week, at_risk, deaths, censored, q, 1.0 - q AS p,
       PRODUCT(1.0 - q) OVER (PARTITION BY region ORDER BY week
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM lt
"""


def life_table_by_market(spark: SparkSession, tables_dir: str, start: str = COHORT_START) -> DataFrame:
    """Weekly life table of the entry cohort in each market, to compare drop-out between markets."""
    by = ["region"]
    risk = survival.risk_table(cohort_of(spark, tables_dir, start), WEEK, by)
    return survival.life_table(risk, by).select(*by, "week", "at_risk", "deaths", "censored", "q", "p", "survival")


GREENWOOD_SELECT = """
g AS (SELECT *,
        PRODUCT(CASE WHEN at_risk > 0 THEN CAST(at_risk - deaths AS DOUBLE) / at_risk ELSE 1.0 END)
          OVER (ORDER BY {t} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
        SUM(CASE WHEN deaths > 0 THEN CAST(deaths AS DOUBLE) / (CAST(at_risk AS DOUBLE) * (at_risk - deaths))
                 ELSE 0.0 END)
          OVER (ORDER BY {t} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gw
      FROM pts),
b AS (SELECT *, CASE WHEN survival > 0 THEN survival * SQRT(gw) END AS se FROM g)
SELECT {t}, at_risk, deaths, censored, survival, se, survival - 1.96 * se AS lower,
       survival + 1.96 * se AS upper
FROM b
"""

CHART_SURVIVAL_REPORT_SQL = f"""
WITH {RISK_CTE},
pts AS (SELECT 0 AS week, (SELECT COUNT(*) FROM cohort) AS at_risk, CAST(0 AS BIGINT) AS deaths,
               CAST(0 AS BIGINT) AS censored
        UNION ALL SELECT week, at_risk, deaths, censored FROM risk),
{GREENWOOD_SELECT.format(t="week")}
"""


@dataclass
class SurvivalReport:
    """The weekly curve of an entry cohort and where it was written."""
    curve: DataFrame
    path: str | None
    end_date: object


def survival_report(spark: SparkSession, tables_dir: str, start: str = COHORT_START,
                    out_dir: str | None = None) -> SurvivalReport:
    """Weekly Kaplan-Meier curve with Greenwood bands of the entry cohort,
    written as a table when ``out_dir`` is given."""
    chart = _chart(spark, tables_dir)
    spells = survival.spells(chart, fields=())
    cohort = survival.entry_cohort(spells, start)
    risk = survival.risk_table(cohort, WEEK)
    size = cohort.agg(F.count(F.lit(1)).alias("n"))
    curve = survival.weekly_curve(risk, size, z=Z95)
    end = chart.agg(F.max("date")).first()[0]
    path = None
    if out_dir is not None:
        path = f"{out_dir}/survival_curve"
        curve.coalesce(1).write.mode("errorifexists").parquet(path)
        curve = spark.read.parquet(path)
    return SurvivalReport(curve, path, end)


def chart_survival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly Kaplan-Meier curve with Greenwood bands for first-day entries."""
    return survival_report(spark, tables_dir, out_dir=work_dir(spark, "survival_report")).curve


KAPLAN_MEIER_CURVE_SQL = f"""
WITH {SPELLS_CTE},
c AS (SELECT duration AS time, COUNT(*) FILTER (WHERE event = 1) AS deaths,
             COUNT(*) FILTER (WHERE event = 0) AS censored, COUNT(*) AS n FROM spells GROUP BY duration),
r AS (SELECT *, CAST(SUM(n) OVER (ORDER BY time DESC) AS BIGINT) AS at_risk FROM c),
pts AS (SELECT 0 AS time, (SELECT COUNT(*) FROM spells) AS at_risk, CAST(0 AS BIGINT) AS deaths,
               CAST(0 AS BIGINT) AS censored
        UNION ALL SELECT time, at_risk, deaths, censored FROM r WHERE deaths > 0),
{GREENWOOD_SELECT.format(t="time")}
"""


def kaplan_meier_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-limit curve of all spells at each drop-out time."""
    return survival.kaplan_meier(chart_spells_of(spark, tables_dir), z=Z95)


KAPLAN_MEIER_BY_MARKET_SQL = f"""
WITH {SPELLS_CTE},
c AS (SELECT region, duration AS time, COUNT(*) FILTER (WHERE event = 1) AS deaths,
             COUNT(*) FILTER (WHERE event = 0) AS censored, COUNT(*) AS n FROM spells GROUP BY region, duration),
r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY region ORDER BY time DESC) AS BIGINT) AS at_risk FROM c),
pts AS (SELECT region, 0 AS time, COUNT(*) AS at_risk, CAST(0 AS BIGINT) AS deaths, CAST(0 AS BIGINT) AS censored
        FROM spells GROUP BY region
        UNION ALL SELECT region, time, at_risk, deaths, censored FROM r WHERE deaths > 0),
g AS (SELECT *,
        PRODUCT(CASE WHEN at_risk > 0 THEN CAST(at_risk - deaths AS DOUBLE) / at_risk ELSE 1.0 END)
          OVER (PARTITION BY region ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival,
        SUM(CASE WHEN deaths > 0 THEN CAST(deaths AS DOUBLE) / (CAST(at_risk AS DOUBLE) * (at_risk - deaths))
                 ELSE 0.0 END)
          OVER (PARTITION BY region ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gw
      FROM pts),
b AS (SELECT *, CASE WHEN survival > 0 THEN survival * SQRT(gw) END AS se FROM g)
SELECT region, time, at_risk, deaths, censored, survival, se, survival - 1.96 * se AS lower,
       survival + 1.96 * se AS upper
FROM b
"""


def kaplan_meier_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-limit curve per market."""
    return survival.kaplan_meier(chart_spells_of(spark, tables_dir), by=["region"], z=Z95)


TIME_IN_CHART_HISTOGRAM_SQL = f"""
WITH {SPELLS_CTE},
v AS (SELECT CAST(duration AS DOUBLE) AS v FROM cohort),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / CAST(6.0 AS DOUBLE) AS w FROM v),
raw AS (SELECT v.v, b.lo, b.w, FLOOR((v.v - b.lo) / b.w) AS r FROM v, b),
binned AS (SELECT CASE WHEN w > 0 THEN LEAST(GREATEST(
                    CASE WHEN v < lo + r * w THEN r - 1 WHEN v >= lo + (r + 1) * w THEN r + 1 ELSE r END,
                    0), 5) ELSE 0 END AS bin FROM raw),
counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.range AS INT) AS bin, b.lo + g.range * b.w AS lower, b.lo + (g.range + 1) * b.w AS upper,
       COALESCE(counts.n, 0) AS "count"
FROM range(6) g CROSS JOIN b LEFT JOIN counts ON counts.bin = g.range WHERE b.lo IS NOT NULL
"""


def time_in_chart_histogram(spark: SparkSession, tables_dir: str, bins: int = 6) -> DataFrame:
    """Cohort spell lengths in six equal-width bins; no rows for an empty cohort."""
    hist = histogram(cohort_of(spark, tables_dir), "duration", bins)
    return hist.where(F.col("lower").isNotNull())


FIRST_ENTRY_CTE = """
entry_rows AS (SELECT * FROM chart_entries
               WHERE chartRankMove = 'NEW' AND episodeUri IS NOT NULL AND region IS NOT NULL),
entry_days AS (SELECT episodeUri, region, MIN(date) AS entry_date FROM entry_rows GROUP BY episodeUri, region),
entries AS (SELECT d.episodeUri, d.region, d.entry_date, MIN(r.rank) AS entry_rank,
                   MIN(r.release_date) AS release_date,
                   CAST(d.entry_date - MIN(r.release_date) AS INT) AS days_to_entry
            FROM entry_days d JOIN entry_rows r
              ON r.episodeUri = d.episodeUri AND r.region = d.region AND r.date = d.entry_date
            GROUP BY d.episodeUri, d.region, d.entry_date)
"""

FIRST_ENTRIES_SQL = f"WITH {FIRST_ENTRY_CTE} SELECT episodeUri, region, entry_date, entry_rank FROM entries"


def first_entries_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival.with_time_to_entry(survival.first_entries(_chart(spark, tables_dir)))


def first_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first day each episode entered each market's chart as new."""
    return first_entries_of(spark, tables_dir).select("episodeUri", "region", "entry_date", "entry_rank")


TIME_TO_ENTRY_SQL = (f"WITH {FIRST_ENTRY_CTE} "
                     "SELECT episodeUri, region, entry_date, release_date, days_to_entry FROM entries")


def time_to_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from release to first chart entry per episode and market."""
    return first_entries_of(spark, tables_dir).select(
        "episodeUri", "region", "entry_date", "release_date", "days_to_entry")


MEAN_TIME_TO_ENTRY_SQL = f"""
WITH {FIRST_ENTRY_CTE}
SELECT upper(region) AS market, COUNT(*) AS n_entries, AVG(days_to_entry) AS mean_days,
       CAST(FLOOR((4.0 * SUM(days_to_entry) + COUNT(*)) / (2.0 * COUNT(*))) AS DOUBLE) / 2 AS mean_days_half
FROM entries WHERE days_to_entry IS NOT NULL GROUP BY ROLLUP (upper(region))
"""


def mean_time_to_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to first entry per upper-cased market (to the half day) and overall."""
    out = survival.mean_by_group_and_overall(first_entries_of(spark, tables_dir), F.upper("region"),
                                             "days_to_entry", "n_entries", "mean_days", "mean_days_half",
                                             steps=2)
    return out.select(F.col("_g").alias("market"), "n_entries", "mean_days", "mean_days_half")


TIME_TO_ENTRY_BY_LANGUAGE_SQL = f"""
WITH {FIRST_ENTRY_CTE},
spoken AS (SELECT e.episodeUri, e.region, e.days_to_entry, MIN(split_part(r.language, '-', 1)) AS base_language
           FROM entries e JOIN entry_rows r
             ON r.episodeUri = e.episodeUri AND r.region = e.region AND r.date = e.entry_date
           WHERE e.days_to_entry IS NOT NULL GROUP BY e.episodeUri, e.region, e.days_to_entry)
SELECT base_language, COUNT(*) AS n_entries, AVG(days_to_entry) AS mean_days,
       ROUND(2.0 * SUM(days_to_entry) / COUNT(*)) / 2 AS mean_days_half
FROM spoken GROUP BY base_language
"""


def time_to_entry_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days from release to first entry per base language (NULL is one),
    also to the nearest half day, halves away from zero."""
    chart = _chart(spark, tables_dir).withColumn("base_language", base_language("language"))
    entries = survival.with_time_to_entry(survival.first_entries(chart, also=["base_language"]))
    total, n = F.sum("days_to_entry"), F.count(F.lit(1))
    return entries.where(F.col("days_to_entry").isNotNull()).groupBy("base_language").agg(
        n.alias("n_entries"), F.avg("days_to_entry").alias("mean_days"),
        (F.signum(total) * ratio_to_step(F.abs(total), n)).alias("mean_days_half"))


ENTRY_TIME_BY_COUNTRY_SQL = f"""
WITH {FIRST_ENTRY_CTE},
coded AS (SELECT m.iso_a2, e.days_to_entry FROM entries e JOIN markets m ON m.market = e.region
          WHERE e.days_to_entry IS NOT NULL),
agg AS (SELECT iso_a2, COUNT(*) AS n, AVG(days_to_entry) AS mean_days FROM coded GROUP BY iso_a2)
SELECT c.name, c.iso_a2, COALESCE(agg.n, 0) AS n_entries, agg.mean_days
FROM countries c LEFT JOIN agg ON agg.iso_a2 = c.iso_a2 AND c.iso_a2 <> '-99'
WHERE c.name <> 'Antarctica'
"""

# Country code used where none is assigned; it never matches a market.
NO_COUNTRY_CODE = "-99"


def entry_time_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days to first entry for every country (Antarctica excepted)."""
    entries = first_entries_of(spark, tables_dir).where(F.col("days_to_entry").isNotNull())
    markets = small_dimension(read_table(spark, tables_dir, MARKETS).select(
        F.col("market").alias("region"), "iso_a2"))
    per_code = (entries.join(markets, "region").groupBy("iso_a2")
                .agg(F.count(F.lit(1)).alias("n_entries"), F.avg("days_to_entry").alias("mean_days")))
    countries = read_table(spark, tables_dir, COUNTRIES).where(F.col("name") != "Antarctica")
    joined = countries.join(per_code, (countries["iso_a2"] == per_code["iso_a2"])
                            & (countries["iso_a2"] != NO_COUNTRY_CODE), "left")
    return joined.select(countries["name"], countries["iso_a2"],
                         F.coalesce(per_code["n_entries"], F.lit(0)).cast("bigint").alias("n_entries"),
                         per_code["mean_days"])


DROP_OUT_FACTORS = ("region", "base_language", "show_media_type", "explicit", "is_playable", "is_externally_hosted")

DROP_OUT_FACTORS_SQL = f"""
WITH {SPELLS_CTE},
firstrows AS (SELECT s.episodeUri, s.region, s.duration, s.event, MIN(split_part(k.language, '-', 1)) AS base_language,
                     MIN(k.show_media_type) AS show_media_type, MIN(k.explicit) AS explicit,
                     MIN(k.is_playable) AS is_playable, MIN(k.is_externally_hosted) AS is_externally_hosted
              FROM spells s JOIN keyed k ON k.episodeUri = s.episodeUri AND k.region = s.region
                                        AND k.date = s.first_date AND k.rank = s.first_rank
              GROUP BY s.episodeUri, s.region, s.duration, s.event),
lv AS ({" UNION ALL ".join(f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, duration, event FROM firstrows "
                           f"WHERE {f} IS NOT NULL" for f in DROP_OUT_FACTORS)}),
per AS (SELECT factor, level, duration, COUNT(*) AS c, SUM(event) AS d FROM lv GROUP BY factor, level, duration),
times AS (SELECT factor, duration AS t, SUM(d) AS all_events,
                 SUM(SUM(c)) OVER (PARTITION BY factor ORDER BY duration DESC) AS all_at_risk
          FROM per GROUP BY factor, duration),
groups AS (SELECT factor, level, SUM(c) AS n_spells, SUM(d) AS observed FROM per GROUP BY factor, level),
risk AS (SELECT g.factor, g.level, t.all_events AS ev, t.all_at_risk AS al, SUM(p.c) / t.all_at_risk AS share
         FROM groups g JOIN times t ON t.factor = g.factor AND t.all_events > 0
         JOIN per p ON p.factor = g.factor AND p.level = g.level AND p.duration >= t.t
         GROUP BY g.factor, g.level, t.t, t.all_events, t.all_at_risk),
stats AS (SELECT factor, level, SUM(ev * share) AS e,
                 SUM(CASE WHEN al > 1 THEN ev * share * (1 - share) * (al - ev) / (al - 1) ELSE 0 END) AS v
          FROM risk GROUP BY factor, level)
SELECT g.factor, g.level, CAST(g.n_spells AS BIGINT) AS n_spells, CAST(g.observed AS BIGINT) AS observed,
       COALESCE(e, 0) AS expected, COALESCE(v, 0) AS variance,
       CASE WHEN v > 0 THEN ROUND((observed - e) * (observed - e) / v, 6) END AS chi_square
FROM groups g LEFT JOIN stats s ON s.factor = g.factor AND s.level = g.level
"""


def drop_out_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which markets, languages, media types and flags go with dropping out of
    the chart sooner or later than all other spells do."""
    chart = _chart(spark, tables_dir).withColumn("base_language", base_language("language"))
    levels = [survival.first_level(F.col(f), f) for f in DROP_OUT_FACTORS if f not in survival.SPELL_KEYS]
    return survival.log_rank(survival.spells(chart, fields=(), also=levels), DROP_OUT_FACTORS)


FORECAST_CHART_STAY_SQL = f"""
WITH {SPELLS_CTE},
per AS (SELECT region, duration, COUNT(*) AS c, SUM(event) AS d FROM spells GROUP BY region, duration),
risk AS (SELECT *, SUM(c) OVER (PARTITION BY region ORDER BY duration DESC) AS n FROM per),
curve AS (SELECT region, duration AS t, n, d,
                 product(CAST(n - d AS DOUBLE) / n) OVER (PARTITION BY region ORDER BY duration) AS s FROM risk),
longest AS (SELECT region, MAX(t) AS t, MIN(s) AS s FROM curve GROUP BY region),
now AS (SELECT DISTINCT s.region, s.duration, w.weeks FROM spells s, (SELECT unnest(range(1, 9)) AS weeks) w WHERE event = 0),
looked AS (SELECT now.*,
                  COALESCE((SELECT MIN(s) FROM curve c WHERE c.region = now.region AND c.t <= now.duration + 7 * weeks - 1), 1) AS later,
                  COALESCE((SELECT MIN(s) FROM curve c WHERE c.region = now.region AND c.t <= now.duration - 1), 1) AS so_far
           FROM now)
SELECT s.episodeUri, s.region, CAST(l.weeks AS INT) AS weeks, s.duration AS days_so_far,
       CASE WHEN s.duration + 7 * l.weeks - 1 <= g.t OR g.s = 0 THEN later / so_far END AS probability
FROM spells s JOIN looked l ON l.region = s.region AND l.duration = s.duration JOIN longest g ON g.region = s.region
WHERE s.event = 0
"""


def forecast_chart_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each episode now in a chart to stay one to eight weeks longer,
    from how long the market's episodes have stayed so far."""
    stays = survival.stay_forecast(chart_spells_of(spark, tables_dir).select("episodeUri", "region", "duration", "event"), ["region"])
    return stays.select("episodeUri", "region", "weeks", F.col("duration").alias("days_so_far"), "probability")


@dataclass
class AftFit:
    """A fitted time-in-chart model with its term names and the design it scores."""
    model: object
    names: list[str]
    design: aft.Design

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(aft.coefficients(self.model, self.names), "term string, estimate double")

    def predictions(self) -> DataFrame:
        return aft.predict(self.model, self.design.vectors())


def aft_design(spark: SparkSession, tables_dir: str) -> aft.Design:
    return aft.design_matrix(survival.spells(_chart(spark, tables_dir)))


AFT_DESIGN_MATRIX_SQL = """
WITH ends AS (SELECT MAX(date) AS end_date FROM chart_entries),
keyed AS (SELECT * FROM chart_entries WHERE episodeUri IS NOT NULL AND region IS NOT NULL),
spans AS (SELECT episodeUri, region, MIN(date) AS first_date, MAX(date) AS last_date FROM keyed
          GROUP BY episodeUri, region),
firstrow AS (SELECT k.*, ROW_NUMBER() OVER (PARTITION BY k.episodeUri, k.region ORDER BY
                    k.rank NULLS FIRST, COALESCE(k.chartRankMove = 'NEW', FALSE) DESC,
                    k.show_total_episodes NULLS FIRST, k.duration_ms NULLS FIRST, k.explicit NULLS FIRST,
                    k.is_playable NULLS FIRST, k.is_externally_hosted NULLS FIRST, k.show_media_type NULLS FIRST,
                    k.language NULLS FIRST, k.release_date NULLS FIRST) AS rn
             FROM keyed k JOIN spans s ON s.episodeUri = k.episodeUri AND s.region = k.region
                                      AND k.date = s.first_date),
design AS (SELECT s.episodeUri, s.region, CAST(s.last_date - s.first_date + 1 AS DOUBLE) AS duration,
                  CASE WHEN s.last_date < (SELECT end_date FROM ends) THEN 1 ELSE 0 END AS event,
                  f.rank, f.show_total_episodes, f.duration_ms, f.explicit, f.is_playable, f.is_externally_hosted,
                  f.show_media_type, split_part(f.language, '-', 1) AS base_language
           FROM spans s JOIN firstrow f ON f.episodeUri = s.episodeUri AND f.region = s.region AND f.rn = 1),
kept AS (SELECT * FROM design WHERE rank IS NOT NULL AND show_total_episodes IS NOT NULL
         AND duration_ms IS NOT NULL AND explicit IS NOT NULL AND is_playable IS NOT NULL
         AND is_externally_hosted IS NOT NULL AND show_media_type IS NOT NULL AND base_language IS NOT NULL),
li AS (SELECT base_language AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, base_language) - 1 AS idx,
              COUNT(*) OVER () AS k FROM kept GROUP BY base_language),
ri AS (SELECT region AS v, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, region) - 1 AS idx,
              COUNT(*) OVER () AS k FROM kept GROUP BY region)
SELECT d.episodeUri, d.region, d.duration, d.event,
       list_concat([CAST(d.rank AS DOUBLE), CAST(d.show_total_episodes AS DOUBLE), CAST(d.duration_ms AS DOUBLE),
                    CAST(d.explicit AS DOUBLE), CAST(d.is_playable AS DOUBLE),
                    CAST(d.is_externally_hosted AS DOUBLE), CAST(d.show_media_type = 'audio' AS DOUBLE)],
                   list_transform(range(li.k - 1), lambda i: CASE WHEN i = li.idx THEN CAST(1.0 AS DOUBLE)
                                                                  ELSE CAST(0.0 AS DOUBLE) END),
                   list_transform(range(ri.k - 1), lambda i: CASE WHEN i = ri.idx THEN CAST(1.0 AS DOUBLE)
                                                                  ELSE CAST(0.0 AS DOUBLE) END)) AS features
FROM kept d JOIN li ON li.v = d.base_language JOIN ri ON ri.v = d.region
"""


def aft_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spell: duration, drop-out flag and covariate vector."""
    return aft_design(spark, tables_dir).rows


def fit_time_in_chart(spark: SparkSession, tables_dir: str) -> AftFit:
    """The Weibull model of days in chart. It is fitted once for each state of
    the chart table and stored; later calls load it."""
    from pyspark.ml.regression import AFTSurvivalRegressionModel

    design = aft_design(spark, tables_dir)

    def fit() -> tuple[object, list[str]]:
        rows = design.vectors().persist()
        model = aft.fit_aft(rows)
        rows.unpersist()
        return model, design.feature_names()

    model, names = stored_model(_chart(spark, tables_dir), "time-in-chart", AFTSurvivalRegressionModel.load, fit)
    return AftFit(model, names, design)


def fit_aft_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named coefficients, intercept and scale of the time-in-chart model."""
    return fit_time_in_chart(spark, tables_dir).coefficients(spark)


def predict_survival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted scale and 30% / 60% quantiles of time in chart per spell."""
    return fit_time_in_chart(spark, tables_dir).predictions()


def aft_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample root mean squared error of the time-in-chart model."""
    return aft.rmse(fit_time_in_chart(spark, tables_dir).predictions())
