"""Profiling reports of the chart table as stored (repeated rows included).

Each function takes the session and the folder of tables. The SQL constants
state the same results per column in plain SQL; they are generated from the
chart table's column lists below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import profiling
from rankscope.plans.chart_reports import CHART_COLUMNS
from rankscope.sources.tables import CHART_ENTRIES, read_table

# Column groups of the chart table by stored type.
DATE_COLUMNS = ("date", "release_date")
NUMERIC_COLUMNS = ("rank", "duration_ms", "show_total_episodes")
BOOLEAN_COLUMNS = ("explicit", "is_externally_hosted", "is_playable", "show_explicit",
                   "show_is_externally_hosted")
TEXT_COLUMNS = tuple(c for c in CHART_COLUMNS
                     if c not in DATE_COLUMNS + NUMERIC_COLUMNS + BOOLEAN_COLUMNS)
ORDINAL_COLUMNS = profiling.CHART_ORDINALS


def _chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHART_ENTRIES)


def _union(template: str, cols) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in cols)


TABLE_SHAPE_SQL = """
SELECT COUNT(*) AS n_rows,
       CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = 'chart_entries') AS INT)
         AS n_columns
FROM chart_entries
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of the chart table."""
    return profiling.table_shape(_chart(spark, tables_dir))


COLUMN_ROLES_SQL = """
SELECT CAST(ordinal_position AS INT) AS position, column_name,
       CASE data_type WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       CASE WHEN data_type IN ('DATE', 'TIMESTAMP') THEN 'date'
            WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'FLOAT') THEN 'numerical'
            WHEN data_type = 'BOOLEAN' THEN 'binary'
            WHEN column_name IN ('chartRankMove', 'release_date_precision') THEN 'ordinal'
            ELSE 'categorical' END AS role
FROM information_schema.columns WHERE table_name = 'chart_entries'
"""


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's analysis role, from its type."""
    return profiling.column_roles(_chart(spark, tables_dir))


NON_NULL_COUNTS_SQL = _union("SELECT '{c}' AS column_name, COUNT(\"{c}\") AS non_null_count FROM chart_entries",
                             CHART_COLUMNS)


def non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL values per column."""
    return profiling.non_null_counts(_chart(spark, tables_dir))


DATE_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, MIN(\"{c}\") AS min_date, MAX(\"{c}\") AS max_date, "
    "CAST(MAX(\"{c}\") - MIN(\"{c}\") AS INT) AS range_days, COUNT(\"{c}\") AS non_null_count, "
    "CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(\"{c}\") AS DOUBLE) / COUNT(*) END AS null_fraction "
    "FROM chart_entries", DATE_COLUMNS)


def date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, span and missing share of the date columns."""
    return profiling.date_profile(_chart(spark, tables_dir))


NUMERIC_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, CAST(MIN(\"{c}\") AS DOUBLE) AS min, CAST(MAX(\"{c}\") AS DOUBLE) AS max, "
    "AVG(CAST(\"{c}\" AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(\"{c}\" AS DOUBLE)) AS stddev, "
    "COUNT(\"{c}\") AS non_null_count, "
    "CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(\"{c}\") AS DOUBLE) / COUNT(*) END AS null_fraction "
    "FROM chart_entries", NUMERIC_COLUMNS)


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extremes, mean, sample standard deviation and missing share of numeric columns."""
    return profiling.numeric_profile(_chart(spark, tables_dir))


EXACT_QUARTILES_SQL = f"""
WITH cells AS ({_union("SELECT '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS value FROM chart_entries "
                       "WHERE \"{c}\" IS NOT NULL", NUMERIC_COLUMNS)}),
counted AS (SELECT column_name, value, COUNT(*) AS n FROM cells GROUP BY column_name, value),
running AS (SELECT *, SUM(n) OVER (PARTITION BY column_name ORDER BY value) AS cum,
                   SUM(n) OVER (PARTITION BY column_name) AS total FROM counted),
picked AS (SELECT column_name,
                  MIN(value) FILTER (WHERE cum >= 0.25 * total) AS q1,
                  MIN(value) FILTER (WHERE cum >= 0.5 * total) AS median,
                  MIN(value) FILTER (WHERE cum >= 0.75 * total) AS q3
           FROM running GROUP BY column_name),
names AS (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name)
SELECT names.column_name, q1, median, q3, q3 - q1 AS iqr FROM names LEFT JOIN picked USING (column_name)
"""


def exact_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and interquartile range of the numeric columns."""
    return profiling.exact_quartiles(_chart(spark, tables_dir))


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles within a small rank error, from one sketch pass."""
    return profiling.approx_quartiles(_chart(spark, tables_dir))


CATEGORICAL_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, "
    "CASE WHEN '{c}' IN ('chartRankMove', 'release_date_precision') THEN 'ordinal' ELSE 'categorical' END AS role, "
    "COUNT(DISTINCT \"{c}\") + MAX(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS distinct_with_null, "
    "COUNT(\"{c}\") AS non_null_count, "
    "CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) - COUNT(\"{c}\") AS DOUBLE) / COUNT(*) END AS null_fraction "
    "FROM chart_entries", TEXT_COLUMNS)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values (NULL counted), non-NULL count and missing share of text columns."""
    return profiling.categorical_profile(_chart(spark, tables_dir))


TOP_VALUES_SQL = f"""
WITH cells AS ({_union("SELECT '{c}' AS column_name, \"{c}\" AS value FROM chart_entries "
                       "WHERE \"{c}\" IS NOT NULL", TEXT_COLUMNS)}),
counted AS (SELECT column_name, value, COUNT(*) AS n FROM cells GROUP BY column_name, value),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS position
           FROM counted)
SELECT column_name, CAST(position AS INT) AS position, value, n AS "count" FROM ranked WHERE position <= 5
"""


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of every text column."""
    return profiling.top_values(_chart(spark, tables_dir))


TEXT_LENGTH_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, AVG(length(\"{c}\")) AS mean_length, "
    "CAST(MIN(length(\"{c}\")) AS INT) AS min_length, CAST(MAX(length(\"{c}\")) AS INT) AS max_length "
    "FROM chart_entries", TEXT_COLUMNS)


def text_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, shortest and longest length of every text column."""
    return profiling.text_length_profile(_chart(spark, tables_dir))


BOOLEAN_PROFILE_SQL = _union(
    "SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\") AS true_count, "
    "COUNT(*) FILTER (WHERE NOT \"{c}\") AS false_count, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    "CAST((COUNT(*) FILTER (WHERE \"{c}\") > 0)::INT + (COUNT(*) FILTER (WHERE NOT \"{c}\") > 0)::INT "
    "+ (COUNT(*) FILTER (WHERE \"{c}\" IS NULL) > 0)::INT AS BIGINT) AS distinct_with_null, "
    "COUNT(\"{c}\") AS non_null_count, "
    "CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / COUNT(*) END "
    "AS null_fraction FROM chart_entries", BOOLEAN_COLUMNS)


def boolean_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True, false and NULL counts of the flag columns."""
    return profiling.boolean_profile(_chart(spark, tables_dir))


MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(CAST(\"{c}\" AS DOUBLE))" if c in NUMERIC_COLUMNS else "")
    + ") AS missing FROM chart_entries" for c in CHART_COLUMNS)


def missing_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column, NaN counted in numeric columns."""
    return profiling.missing_counts(_chart(spark, tables_dir))


PLACEHOLDER_COUNTS_SQL = _union(
    "SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE v IS NULL OR v = '' OR contains(v, 'None') "
    "OR contains(v, 'NULL')) AS placeholder_count, "
    "COUNT(*) FILTER (WHERE v IS NULL OR v IN ('', 'None', 'NULL')) AS exact_count "
    "FROM (SELECT CAST(\"{c}\" AS VARCHAR) AS v FROM chart_entries)",
    tuple(c for c in CHART_COLUMNS if c not in NUMERIC_COLUMNS))


def placeholder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or placeholder values in text, date and flag columns."""
    return profiling.placeholder_counts(_chart(spark, tables_dir))


MOST_MISSING_COLUMNS_SQL = f"""
WITH n AS ({_union("SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
                   "COUNT(*) AS total FROM chart_entries", CHART_COLUMNS)}),
p AS (SELECT column_name, CAST(100.0 AS DOUBLE) * nulls / total AS null_pct FROM n WHERE total > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY null_pct DESC, column_name ASC) AS INT) AS position,
       column_name, null_pct
FROM p WHERE null_pct > 0 ORDER BY position LIMIT 10
"""


def most_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten columns with the highest NULL percentage."""
    return profiling.most_missing(_chart(spark, tables_dir), 10)


DISTINCT_COUNTS_SQL = _union("SELECT '{c}' AS column_name, COUNT(DISTINCT \"{c}\") AS distinct_count "
                             "FROM chart_entries", CHART_COLUMNS)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return profiling.distinct_counts(_chart(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct counts of every column in one pass."""
    return profiling.approx_distinct_counts(_chart(spark, tables_dir))


DROP_CONSTANT_COLUMNS_SQL = _union("SELECT '{c}' AS column_name, COUNT(DISTINCT \"{c}\") AS distinct_count, "
                                   "COUNT(DISTINCT \"{c}\") = 1 AS dropped FROM chart_entries", CHART_COLUMNS)


def prune_constant_columns(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The per-column report and the chart table without its constant
    columns, written to ``out_dir``. The report is computed once; the pruned
    table's schema depends on it."""
    from rankscope.session import checkpoint_dir
    chart = _chart(spark, tables_dir)
    checkpoint_dir(spark)
    report = profiling.constant_columns(chart).checkpoint(eager=True)
    dropped = [r["column_name"] for r in report.where("dropped").select("column_name").collect()]
    chart.drop(*dropped).write.mode("errorifexists").parquet(f"{out_dir}/pruned_chart")
    return report, spark.read.parquet(f"{out_dir}/pruned_chart")


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns hold a single value; the pruned table is written beside."""
    from rankscope.session import work_dir
    return prune_constant_columns(spark, tables_dir, work_dir(spark, "prune_constant"))[0]


def _seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chart(spark, tables_dir).select(
        (F.col("duration_ms").cast("double") / F.lit(1000.0)).alias("seconds"))


DURATION_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(duration_ms AS DOUBLE) / CAST(1000.0 AS DOUBLE) AS v FROM chart_entries
           WHERE duration_ms IS NOT NULL),
b AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / CAST(30.0 AS DOUBLE) AS w FROM v),
raw AS (SELECT v.v, b.lo, b.w, FLOOR((v.v - b.lo) / b.w) AS r FROM v, b),
binned AS (SELECT CASE WHEN w > 0 THEN LEAST(GREATEST(
                    CASE WHEN v < lo + r * w THEN r - 1 WHEN v >= lo + (r + 1) * w THEN r + 1 ELSE r END,
                    0), 29) ELSE 0 END AS bin FROM raw),
counts AS (SELECT bin, COUNT(*) AS n FROM binned GROUP BY bin)
SELECT CAST(g.range AS INT) AS bin, b.lo + g.range * b.w AS lower, b.lo + (g.range + 1) * b.w AS upper,
       COALESCE(counts.n, 0) AS "count"
FROM range(30) g CROSS JOIN b LEFT JOIN counts ON counts.bin = g.range
"""


def duration_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Episode lengths in seconds over 30 equal-width bins."""
    return profiling.histogram(_seconds(spark, tables_dir), "seconds", bins)


DURATION_DENSITY_SQL = """
WITH v AS (SELECT CAST(duration_ms AS DOUBLE) / CAST(1000.0 AS DOUBLE) AS x FROM chart_entries
           WHERE duration_ms IS NOT NULL),
s AS (SELECT COUNT(*) AS n, STDDEV_SAMP(x) AS sd, MIN(x) AS lo, MAX(x) AS hi FROM v),
p AS (SELECT s.*, sd * POW(CAST(n AS DOUBLE), -0.2) AS h, g.range AS j,
             lo + g.range * ((hi - lo) / CAST(199.0 AS DOUBLE)) AS t
      FROM s, range(200) g WHERE n >= 2 AND sd > 0),
terms AS (SELECT p.*, EXP(-POW(t - v.x, 2) / (2.0 * h * h)) AS k FROM p, v)
SELECT CAST(j AS INT) AS point, t AS x,
       n * ((hi - lo) / CAST(30.0 AS DOUBLE)) * (1.0 / (n * h * SQRT(2 * PI()))) * SUM(k) AS density
FROM terms GROUP BY j, t, n, lo, hi, h
"""


def duration_density(spark: SparkSession, tables_dir: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Kernel density of episode lengths, scaled to the 30-bin histogram."""
    return profiling.density(_seconds(spark, tables_dir), "seconds", points, bins)


def profile_chart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table profile: every column's role statistics in one result."""
    return profiling.profile(_chart(spark, tables_dir))


CHART_DEPTH_SQL = """
SELECT date, region, COUNT(*) AS n_rows, CAST(MAX(rank) AS INT) AS max_rank,
       COUNT(DISTINCT rank) AS distinct_ranks, COUNT(*) - COUNT(DISTINCT rank) AS repeated_ranks,
       CAST(MAX(rank) AS BIGINT) - COUNT(DISTINCT rank) AS missing_ranks
FROM (SELECT DISTINCT * FROM chart_entries) GROUP BY date, region
"""


def chart_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market-day chart: rows, deepest rank, distinct ranks, ranks held by
    more than one row, and ranks missing below the deepest one (charts that
    stop early or have holes). Market-days absent from the table are scrape
    gaps and have no row."""
    from rankscope.operators.cleaning import chart_rows
    rows = chart_rows(_chart(spark, tables_dir))
    per = rows.groupBy("date", "region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("rank").cast("int").alias("max_rank"),
        F.count_distinct("rank").alias("distinct_ranks"))
    return per.select("date", "region", "n_rows", "max_rank", "distinct_ranks",
                      (F.col("n_rows") - F.col("distinct_ranks")).alias("repeated_ranks"),
                      (F.col("max_rank").cast("bigint") - F.col("distinct_ranks")).alias("missing_ranks"))
