"""Joins, frequency tables and cross-tabulations.

Dimension tables (market names, countries) are broadcast only after their
row count has been checked against a bound; a larger one is joined by a
shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows above which a dimension table is not broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def frequencies(df: DataFrame, col: str, top: int | None = None,
                count_name: str = "n_rows", nulls_last: bool = True) -> DataFrame:
    """Rows per value, largest first, ties by value; NULL is a group.

    With ``top`` only the first ``top`` values are kept (a top-k sort, not a
    full one). ``position`` numbers the result from 1.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(),
             F.col(col).asc_nulls_last() if nulls_last else F.col(col).asc_nulls_first()]
    ranked = counts.orderBy(*order).limit(top) if top is not None else counts
    # The numbering window sees one row per distinct value (or ``top`` rows),
    # not the input rows.
    w = Window.orderBy(*order)
    return ranked.select(F.row_number().over(w).cast("int").alias("position"),
                         col, count_name)


def crosstab_counts(df: DataFrame, row: str, col: str, values: Sequence[str],
                    names: Sequence[str], other: str | None = "other") -> DataFrame:
    """Counts of ``row`` x listed ``col`` values with 0 in empty cells.

    One aggregate of conditional counts; values not listed (or NULL) land in
    ``other``.
    """
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    if other:
        aggs.append(F.count_if(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))
                    .alias(other))
    return df.groupBy(row).agg(*aggs)


def label_codes(codes: DataFrame, lookup: DataFrame, code: str, lookup_code: str,
                name: str, extra: Sequence[str] = ()) -> DataFrame:
    """Code -> display name; an unknown code, or a NULL name, keeps the code."""
    dim = small_dimension(lookup.select(F.col(lookup_code).alias("_code"), F.col(name).alias("_name"),
                                        *extra))
    joined = codes.join(dim, codes[code] == dim["_code"], "left")
    return joined.select(*codes.columns, F.coalesce("_name", F.col(code)).alias("display_name"),
                         *extra)


def join_spread(big: DataFrame, small: DataFrame, key: str, hot_rows: int = 1_000_000,
                spread: int = 64, how: str = "left", counts: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` (one row per ``key``) without one task
    per hot key: keys with more than ``hot_rows`` rows on the big side are
    spread over ``spread`` salts, and only their small-side rows are
    replicated once per salt. The hot-key list is at most
    ``rows / hot_rows`` long and broadcast after a size check. ``counts``
    (key, ``_n``) may be passed when the caller already has rows per key."""
    if counts is None:
        counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = small_dimension(counts.where((F.col("_n") > hot_rows) & F.col(key).isNotNull())
                          .select(key, F.lit(True).alias("_hot")))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(spread))) \
        .otherwise(F.lit(0)).cast("int")
    big_s = big.join(hot, key, "left").withColumn("_salt", salt)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    small_s = small.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return big_s.join(small_s, [key, "_salt"], how).drop("_hot", "_salt")
