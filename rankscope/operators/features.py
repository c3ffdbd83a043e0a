"""Feature screening and encoding for the movement classifiers.

Category indexes are tiny tables (one row per value of a category column),
built with an aggregate and a window over that small table, then broadcast
after a size check. The train/test split is a hash of the row key, so it is
the same on every run, partitioning and cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.operators.aft import one_hot_array
from rankscope.operators.relational import small_dimension
from rankscope.operators.running import number_rows
from rankscope.session import checkpoint_dir

CATEGORY_COLUMNS = ("region", "show_media_type", "base_language")
NUMERIC_FEATURES = ("duration_ms", "show_total_episodes", "released_since_days", "times_in_top_200_episode",
                    "total_episodes_per_show", "total_times_in_top_200", "avg_times_in_top_200_per_show")
FLAG_FEATURES = ("explicit", "show_explicit")
LABEL = "rank_movement"
ROW_KEY = ("show_name", "episode_name")


def category_indexes(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """column_name, value, n, idx: values of each column numbered by frequency
    (0 = most frequent), ties in code-point order; NULL gets no row."""
    cells = df.select([F.col(c).cast("string").alias(c) for c in cols]) \
        .unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value", "n", (F.row_number().over(w) - 1).cast("int").alias("idx"))


def screened(rows: DataFrame, pairs: Sequence[tuple[str, str]], numeric: Sequence[str] = ()) -> DataFrame:
    """feature_a, feature_b, n and correlation for pairs of text columns, however many values these have.

    A column's non-NULL values are numbered over all ``rows`` by falling row
    count, ties in code-point order; columns in ``numeric`` are used as they
    are. ``correlation`` is Pearson's over rows where both sides are there, NULL
    for fewer than two or if one side doesn't vary. Rows are counted once per
    combination of values, and all else works on those counts.
    """
    checkpoint_dir(rows.sparkSession)
    counted = rows.groupBy(*dict.fromkeys(c for pair in pairs for c in pair)).agg(F.count(F.lit(1)).alias("_w")).checkpoint()
    out = None
    for a, b in pairs:
        cells = counted.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.sum("_w").alias("w"))
        for side, col, name in (("a", a, "x"), ("b", b, "y")):
            if col in numeric:
                cells = cells.withColumn(name, F.col(side).cast("double"))
                continue
            values = cells.where(F.col(side).isNotNull()).groupBy(side).agg(F.sum("w").alias("n"))
            idx = number_rows(values, [F.col("n").desc(), F.col(side).asc()], name)
            cells = cells.join(idx.select(side, F.col(name).cast("double").alias(name)), side, "left")
        both = cells.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("w", "x", "y")
        names = [F.lit(c if c in numeric else f"{c}_idx").alias(f"feature_{s}") for s, c in (("a", a), ("b", b))]
        row = weighted_correlation(both).select(*names, "n", "correlation")
        out = row if out is None else out.unionByName(row)
    return out


def weighted_correlation(cells: DataFrame) -> DataFrame:
    """n and Pearson correlation of ``x`` and ``y``, each pair standing for ``w`` rows."""
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    n = F.sum("w")
    mean = cells.agg((F.sum(w * x) / n).alias("x"), (F.sum(w * y) / n).alias("y"))
    dx, dy = x - mean.select("x").scalar(), y - mean.select("y").scalar()
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.sum(w * dx * dy), F.sqrt(F.sum(w * dx * dx)) * F.sqrt(F.sum(w * dy * dy)))
    return cells.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), F.when(varies, r).alias("correlation"))


def with_indexes(df: DataFrame, indexes: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS,
                 suffix: str = "_idx") -> DataFrame:
    """Add ``<col>_idx`` for each category column (NULL for NULL or unknown values)."""
    out = df
    for c in cols:
        dim = small_dimension(indexes.where(F.col("column_name") == c)
                              .select(F.col("value").alias(f"_v_{c}"), F.col("idx").alias(f"{c}{suffix}")))
        out = out.join(dim, out[c].cast("string") == dim[f"_v_{c}"], "left").drop(f"_v_{c}")
    return out


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both sides are non-NULL; NULL when
    fewer than two rows or either side has zero variance."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xb, yb = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    corr = F.try_divide(F.covar_samp(xb, yb), F.stddev_samp(xb) * F.stddev_samp(yb))
    return F.when(F.count_if(both) >= 2, corr)


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """feature_a, feature_b, n (complete pairs) and their Pearson correlation,
    all pairs in one aggregate."""
    aggs, structs = [], []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), pearson(a, b).alias(f"r{i}")]
        structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("correlation")))
    return df.agg(*aggs).select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def split_side(keys: Sequence[str] = ROW_KEY, test_fraction: float = 0.2, seed: int = 42,
               resolution: int = 1_000_000) -> Column:
    """'test' or 'train' from a seeded hash of the key columns: the same on
    every run and independent of partitioning. Unstratified."""
    h = F.pmod(F.xxhash64(F.lit(f"split-{seed}"), *[F.col(k) for k in keys]), F.lit(resolution))
    return F.when(h < F.lit(int(test_fraction * resolution)), "test").otherwise("train")


def one_hot_rows(df: DataFrame, indexes: DataFrame, keys: Sequence[str] = ROW_KEY,
                 cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per row and category column: idx and its k - 1 indicator slots."""
    sizes = indexes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("k"))
    idx = with_indexes(df, indexes, cols)
    cells = idx.select(*keys, *[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_idx").alias("idx"))
                                .alias(c) for c in cols])
    long = cells.select(*keys, F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select(*keys, "s.*")
    with_k = long.join(small_dimension(sizes), "column_name", "left")
    return with_k.select(*keys, "column_name", "idx",
                         one_hot_array(F.col("idx"), F.coalesce("k", F.lit(0))).alias("one_hot"))


def standardized(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES, keys: Sequence[str] = ROW_KEY,
                 prefix: str = "z_") -> DataFrame:
    """(x - mean) / sample sd per column over its non-NULL values; NULL when
    x is NULL, sd is 0 or there are fewer than two values. The moments come
    from one aggregate, used as scalar subqueries."""
    moments = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}") for c in cols])
    outs = []
    for c in cols:
        m = moments.select(f"m_{c}").scalar()
        s = moments.select(f"s_{c}").scalar()
        outs.append(F.when(s > 0, (F.col(c).cast("double") - m) / s).alias(f"{prefix}{c}"))
    return df.select(*keys, *outs)
