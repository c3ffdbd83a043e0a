"""Table profiling in a fixed number of passes.

A column's role follows from its type alone. Statistics that are plain
aggregates (counts, extremes, moments, lengths, sketches) are computed for
every column in one ``agg`` and then turned into one row per column. Value
statistics (distinct counts, most frequent values) come from one shared
value-count pass: all columns are unpivoted into (column, value) pairs and
counted with map-side pre-aggregation. The number of scans therefore does
not grow with the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, ByteType, StringType,
                               TimestampNTZType, TimestampType)

from rankscope.operators.running import running_totals

# String columns of a chart table whose values are ordered categories.
CHART_ORDINALS = ("chartRankMove", "release_date_precision")

_NUMERIC = (IntegerType, LongType, FloatType, DoubleType, DecimalType, ShortType, ByteType)
_DATE = (DateType, TimestampType, TimestampNTZType)
_FLOATING = (FloatType, DoubleType)


def role_of(name: str, dtype, ordinal: Sequence[str] = CHART_ORDINALS) -> str | None:
    """date, numerical, binary, categorical or ordinal; None for other types."""
    if isinstance(dtype, _DATE):
        return "date"
    if isinstance(dtype, _NUMERIC):
        return "numerical"
    if isinstance(dtype, BooleanType):
        return "binary"
    if isinstance(dtype, StringType):
        return "ordinal" if name in ordinal else "categorical"
    return None


def roles(df: DataFrame, ordinal: Sequence[str] = CHART_ORDINALS) -> list[tuple[int, str, str, str]]:
    """(position, name, type name, role) for every column with a role."""
    out = []
    for i, f in enumerate(df.schema.fields):
        r = role_of(f.name, f.dataType, ordinal)
        if r is not None:
            out.append((i + 1, f.name, f.dataType.simpleString(), r))
    return out


def columns_with_role(df: DataFrame, *wanted: str, ordinal: Sequence[str] = CHART_ORDINALS) -> list[str]:
    return [name for _, name, _, r in roles(df, ordinal) if r in wanted]


def column_roles(df: DataFrame, ordinal: Sequence[str] = CHART_ORDINALS) -> DataFrame:
    """One row per column: position, name, Spark type name and role (schema only)."""
    return df.sparkSession.createDataFrame(
        roles(df, ordinal), "position int, column_name string, data_type string, role string")


def per_column(df: DataFrame, cols: Sequence[str],
               stats: Callable[[str], list[tuple[str, Column]]],
               extra: Callable[[str], list[tuple[str, Column]]] | None = None) -> DataFrame:
    """Run ``stats(c)`` for every column in a single aggregate, then emit one row
    per column with ``column_name`` and the named statistics.

    ``extra(c)`` adds expressions over the aggregated row (references to the
    statistics are available as ``F.col(name)`` inside a struct).
    """
    cols = list(cols)
    if not cols:
        names = ["column_name"] + [n for n, _ in stats("_")]
        return df.sparkSession.createDataFrame([], ", ".join(
            ["column_name string"] + [f"{n} string" for n in names[1:]]))
    aggs, structs = [], []
    for i, c in enumerate(cols):
        items = stats(c)
        aggs.extend(e.alias(f"c{i}__{n}") for n, e in items)
        fields = [F.lit(c).alias("column_name")] + [F.col(f"c{i}__{n}").alias(n) for n, _ in items]
        structs.append(F.struct(*fields))
    row = df.agg(*aggs)
    out = row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    if extra is not None:
        out = out.select("*", *[e.alias(n) for n, e in extra("")])
    return out


def _nulls(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def _fraction(part: Column | str, whole: Column | str) -> Column:
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double"))


def table_shape(df: DataFrame) -> DataFrame:
    """All rows (repeats included) and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).cast("int").alias("n_columns"))


def non_null_counts(df: DataFrame) -> DataFrame:
    return per_column(df, df.columns, lambda c: [("non_null_count", F.count(c))])


def date_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Range, span in days, non-NULL count and NULL fraction of date columns."""
    cols = columns_with_role(df, "date") if cols is None else cols

    def stats(c):
        return [("min_date", F.min(F.col(c)).cast("date")), ("max_date", F.max(F.col(c)).cast("date")),
                ("non_null_count", F.count(c)), ("_rows", F.count(F.lit(1)))]
    out = per_column(df, cols, stats)
    return out.select("column_name", "min_date", "max_date",
                      F.datediff("max_date", "min_date").alias("range_days"), "non_null_count",
                      _fraction(F.col("_rows") - F.col("non_null_count"), "_rows").alias("null_fraction"))


def numeric_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Extremes, mean, sample standard deviation and missing share of numeric columns."""
    cols = columns_with_role(df, "numerical") if cols is None else cols

    def stats(c):
        x = F.col(c).cast("double")
        return [("min", F.min(x)), ("max", F.max(x)), ("mean", F.avg(x)), ("stddev", F.stddev_samp(x)),
                ("non_null_count", F.count(c)), ("_rows", F.count(F.lit(1)))]
    out = per_column(df, cols, stats)
    return out.select("column_name", "min", "max", "mean", "stddev", "non_null_count",
                      _fraction(F.col("_rows") - F.col("non_null_count"), "_rows").alias("null_fraction"))


def approx_quartiles(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Quartiles within ``1 / accuracy`` rank error (Greenwald-Khanna sketch)."""
    cols = columns_with_role(df, "numerical") if cols is None else cols

    def stats(c):
        return [("_q", F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy))]
    out = per_column(df, cols, stats)
    q1, med, q3 = F.get("_q", 0), F.get("_q", 1), F.get("_q", 2)
    return out.select("column_name", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      (q3 - q1).alias("iqr"))


def _unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every cell, values as text; NULL cells kept."""
    cast = df.select([F.col(c).cast("string").alias(c) for c in cols])
    return cast.unpivot([], list(cols), "column_name", "value")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value), NULL a value; one shuffle for all columns."""
    return _unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_quartiles(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact quartiles: the p-quantile is the smallest value v with at least
    p·n values <= v. Uses value counts and a range-bucketed running sum, so no
    single task sorts a whole column."""
    cols = columns_with_role(df, "numerical") if cols is None else list(cols)
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    if not cols:
        return names.select("column_name", *[F.lit(None).cast("double").alias(n)
                                              for n in ("q1", "median", "q3", "iqr")])
    cells = (df.select([F.col(c).cast("double").alias(c) for c in cols])
             .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, ["column_name"], "value", ["n"])
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_total"))
    picked = (cum.join(totals, "column_name")
              .groupBy("column_name")
              .agg(*[F.min(F.when(F.col("cum_n") >= F.lit(p) * F.col("_total"), F.col("value"))).alias(n)
                     for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]))
    out = names.join(picked, "column_name", "left")
    return out.select("column_name", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def categorical_profile(df: DataFrame, cols: Sequence[str] | None = None,
                        ordinal: Sequence[str] = CHART_ORDINALS) -> DataFrame:
    """Distinct values counting NULL, non-NULL count and NULL fraction of text columns."""
    info = {name: r for _, name, _, r in roles(df, ordinal)}
    cols = [c for c in info if info[c] in ("categorical", "ordinal")] if cols is None else list(cols)
    role_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(info.get(c, "categorical")))]) \
        if cols else None
    counts = value_counts(df, cols)
    per = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_with_null"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null_count"),
        F.sum("n").alias("_rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    per = names.join(per, "column_name", "left").fillna(0)
    return per.select("column_name", role_map[F.col("column_name")].alias("role"), "distinct_with_null",
                      F.col("non_null_count").cast("bigint").alias("non_null_count"),
                      _fraction(F.col("_rows") - F.col("non_null_count"), "_rows").alias("null_fraction"))


def top_values(df: DataFrame, cols: Sequence[str] | None = None, k: int = 5, spread: int = 64) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column, ties by the
    smaller value in code-point order.

    Candidates are cut to ``k`` per hash range of the value first, so the
    final ordering sees at most ``k · spread`` rows per column.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)] if cols is None else cols
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    order = [F.col("n").desc(), F.col("value").asc()]
    local = Window.partitionBy("column_name", "_h").orderBy(*order)
    cands = (counts.withColumn("_h", F.pmod(F.xxhash64("value"), F.lit(spread)))
             .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k))
    final = Window.partitionBy("column_name").orderBy(*order)
    return (cands.withColumn("position", F.row_number().over(final).cast("int"))
            .where(F.col("position") <= k)
            .select("column_name", "position", "value", F.col("n").alias("count")))


def text_length_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Mean, shortest and longest length in code points of text columns."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)] if cols is None else cols

    def stats(c):
        n = F.char_length(F.col(c))
        return [("mean_length", F.avg(n)), ("min_length", F.min(n).cast("int")),
                ("max_length", F.max(n).cast("int"))]
    return per_column(df, cols, stats)


def boolean_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Counts of true, false and NULL, distinct values with NULL, missing share."""
    cols = columns_with_role(df, "binary") if cols is None else cols

    def stats(c):
        return [("true_count", F.count_if(F.col(c))), ("false_count", F.count_if(~F.col(c))),
                ("null_count", _nulls(c)), ("_rows", F.count(F.lit(1)))]
    out = per_column(df, cols, stats)
    present = [F.when(F.col(n) > 0, 1).otherwise(0) for n in ("true_count", "false_count", "null_count")]
    return out.select("column_name", "true_count", "false_count", "null_count",
                      (present[0] + present[1] + present[2]).cast("bigint").alias("distinct_with_null"),
                      (F.col("true_count") + F.col("false_count")).alias("non_null_count"),
                      _fraction("null_count", "_rows").alias("null_fraction"))


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL-or-NaN count for numeric columns, NULL count for the rest."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (IntegerType, LongType) + _FLOATING)}

    def stats(c):
        if c in floating:
            return [("missing", F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))))]
        return [("missing", _nulls(c))]
    return per_column(df, df.columns, stats)


def placeholder_counts(df: DataFrame, tokens: Sequence[str] = ("None", "NULL")) -> DataFrame:
    """Values that are NULL, empty or placeholder text, read as text.

    ``placeholder_count`` matches the tokens as case-sensitive substrings
    (so ``Nonetheless`` counts); ``exact_count`` only whole values.
    """
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, (StringType, DateType, BooleanType))]

    def stats(c):
        v = F.col(c).cast("string")
        blank = v.isNull() | (v == "")
        contains = blank
        for t in tokens:
            contains = contains | v.contains(t)
        exact = blank | v.isin(list(tokens))
        return [("placeholder_count", F.count_if(contains)), ("exact_count", F.count_if(exact))]
    return per_column(df, cols, stats)


def most_missing(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` columns with the highest NULL percentage (above 0)."""
    out = per_column(df, df.columns, lambda c: [("_nulls", _nulls(c)), ("_rows", F.count(F.lit(1)))])
    pct = (F.lit(100.0) * F.col("_nulls").cast("double")) / F.col("_rows").cast("double")
    ranked = out.select("column_name", F.when(F.col("_rows") > 0, pct).alias("null_pct")) \
        .where(F.col("null_pct") > 0)
    w = Window.orderBy(F.col("null_pct").desc(), F.col("column_name").asc())
    return (ranked.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= n).select("position", "column_name", "null_pct"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column (NaN is a value)."""
    cols = df.columns if cols is None else list(cols)
    counts = value_counts(df, cols)
    per = counts.groupBy("column_name").agg(F.count("value").alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts of every column in one pass.

    Cells are unpivoted to (column, value) and sketched per column, so each
    task keeps one sketch per column and only the sketches are shuffled;
    one wide aggregate of many sketches would instead carry every register of
    every column as a separate buffer field.
    """
    cells = _unpivot_text(df, df.columns)
    per = cells.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(per, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))


def constant_columns(df: DataFrame) -> DataFrame:
    """distinct_count per column and whether it is constant (exactly one value)."""
    return distinct_counts(df).withColumn("dropped", F.col("distinct_count") == 1)


def drop_constant(df: DataFrame) -> DataFrame:
    """``df`` without its constant columns. An all-NULL column has no value and stays.

    Runs the distinct-count pass eagerly, since the output schema depends on it.
    """
    dropped = [r["column_name"] for r in constant_columns(df).where("dropped").collect()]
    return df.drop(*dropped)


def _bin_of(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin of ``v`` by comparison with the bin bounds themselves,
    so a value on a bound lands where ``lo + i·w <= v`` says."""
    raw = F.floor((v - lo) / width)
    fixed = (F.when(v < lo + raw * width, raw - 1)
             .when(v >= lo + (raw + 1) * width, raw + 1).otherwise(raw))
    return F.when(width > 0, F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))).otherwise(0)


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts over ``bins`` equal-width bins spanning [min, max]; the maximum
    goes to the last bin, and all values to bin 0 when min = max. Every bin is
    a row, empty ones with count 0. NULL values are skipped."""
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    counts = (v.select(_bin_of(F.col("v"), lo, width, bins).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), (F.col("lo") + F.col("bin") * w).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density(values: DataFrame, col: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points over [min, max],
    with Scott's bandwidth ``h = s · n^(-1/5)``, scaled to counts of a
    ``bins``-bin histogram. Empty when n < 2 or s = 0.

    Values are first counted per distinct value; each distinct value then adds
    its whole kernel row to one vector sum, so no value-by-grid rows are ever
    materialised or shuffled.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi"))
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    spread = (n >= 2) & (s > 0)
    h = F.when(spread, s * F.pow(n.cast("double"), F.lit(-0.2))).otherwise(1.0)
    step = (hi - lo) / F.lit(float(points - 1))
    # a value that counts nothing, as vectors can't be summed over no rows
    nothing = v.sparkSession.range(1).select(F.lit(0.0).alias("v"), F.lit(0.0).alias("c"))
    zero = F.lit(0.0)
    counted = (v.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c")).unionAll(nothing)
               .select("*", F.coalesce(lo, zero).alias("_lo"), F.coalesce(step, zero).alias("_step"), h.alias("_h")))
    kernel_row = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("c") * F.exp(-F.pow(F.col("_lo") + j * F.col("_step") - F.col("v"), 2)
                                     / (2.0 * F.col("_h") * F.col("_h"))))
    summed = (counted.select(array_to_vector(kernel_row).alias("k"))
              .agg(Summarizer.sum(F.col("k")).alias("k"))
              .select(F.posexplode(vector_to_array("k")).alias("point", "ksum")))
    width = (hi - lo) / F.lit(float(bins))
    dens = n * width * F.try_divide(F.lit(1.0), n * h * F.lit(math.sqrt(2 * math.pi))) * F.col("ksum")
    return (summed.where(spread)
            .select(F.col("point").cast("int").alias("point"), (lo + F.col("point") * step).alias("x"),
                    dens.alias("density")))


def profile(df: DataFrame, ordinal: Sequence[str] = CHART_ORDINALS, k: int = 5) -> DataFrame:
    """Whole-table profile: one row per column with the statistics of its role.

    Two passes: one aggregate for all scalar statistics (counts, extremes,
    moments, sketched quartiles, lengths, flag counts) and one shared
    value-count pass for distinct counts and the most frequent values.
    """
    info = roles(df, ordinal)
    role = {name: r for _, name, _, r in info}
    dtype = {name: t for _, name, t, _ in info}
    cols = [name for _, name, _, _ in info]

    def stats(c):
        r, x = role[c], F.col(c)
        num = x.cast("double") if r == "numerical" else F.lit(None).cast("double")
        ln = F.char_length(x) if r in ("categorical", "ordinal") else F.lit(None).cast("int")
        quart = (F.percentile_approx(num, [0.25, 0.5, 0.75], 10000) if r == "numerical"
                 else F.lit(None).cast("array<double>"))
        return [
            ("non_null_count", F.count(x)), ("null_count", _nulls(c)),
            ("min", F.min(x).cast("string") if r != "binary" else F.lit(None).cast("string")),
            ("max", F.max(x).cast("string") if r != "binary" else F.lit(None).cast("string")),
            ("range_days", F.datediff(F.max(x), F.min(x)) if r == "date" else F.lit(None).cast("int")),
            ("mean", F.avg(num)), ("stddev", F.stddev_samp(num)), ("_q", quart),
            ("mean_length", F.avg(ln)), ("min_length", F.min(ln)), ("max_length", F.max(ln)),
            ("true_count", F.count_if(x) if r == "binary" else F.lit(None).cast("bigint")),
            ("false_count", F.count_if(~x) if r == "binary" else F.lit(None).cast("bigint")),
        ]
    scalars = per_column(df, cols, stats)
    scalars = scalars.select(
        "*", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3"),
        _fraction("null_count", F.col("null_count") + F.col("non_null_count")).alias("null_fraction"),
    ).drop("_q")
    distinct = (value_counts(df, cols).groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_with_null"),
                     F.count("value").alias("distinct_count")))
    text_cols = [c for c in cols if role[c] in ("categorical", "ordinal", "binary")]
    tops = (top_values(df, text_cols, k).groupBy("column_name")
            .agg(F.sort_array(F.collect_list(F.struct("position", "value", "count"))).alias("top_values")))
    meta = df.sparkSession.createDataFrame(
        [(p, n, dtype[n], role[n]) for p, n, _, _ in info],
        "position int, column_name string, data_type string, role string")
    return (meta.join(scalars, "column_name", "left").join(distinct, "column_name", "left")
            .join(tops, "column_name", "left").orderBy("position"))
