"""Column naming, de-duplication and column pruning.

Chart scrapes repeat whole charts, so most analyses start from the distinct
rows of the chart table. Few rows are repeated, so only those are shuffled
whole; a hash of each row tells which they may be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.operators.relational import BROADCAST_MAX_ROWS
from rankscope.session import checkpoint_dir


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Dots become underscores; refuses names that would then collide."""
    targets = [c.replace(".", "_") for c in columns]
    seen: dict[str, str] = {}
    for src, dst in zip(columns, targets):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both become {dst!r}")
        seen[dst] = src
    return targets


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column, replacing ``.`` with ``_`` (one projection)."""
    return df.toDF(*normalized_names(df.columns))


def column_name_map(df: DataFrame) -> DataFrame:
    """position, source_name, target_name for each column, in table order."""
    targets = normalized_names(df.columns)
    rows = [(i + 1, s, t) for i, (s, t) in enumerate(zip(df.columns, targets))]
    return df.sparkSession.createDataFrame(
        rows, "position int, source_name string, target_name string")


def split_repeated(df: DataFrame, keys: Sequence[str], max_keys: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame | None, DataFrame]:
    """``df`` as two tables: rows whose ``keys`` no other row has, and all others.

    Only a hash of the keys is shuffled, and both tables are then filters of
    ``df``. Keys that share a hash by chance put their rows into the second
    table. If more than ``max_keys`` hashes repeat, it holds all rows and the
    first is None. NULL matches NULL.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.withColumn("_hash", F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    repeated = rows.groupBy("_hash").count().where(F.col("count") > 1).select("_hash").checkpoint()
    if repeated.count() > max_keys:
        return None, df
    alone, others = (rows.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone, others


def chart_rows(df: DataFrame, max_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The distinct rows of a table; NULL matches NULL."""
    alone, others = split_repeated(df, df.columns, max_keys)
    return others.distinct() if alone is None else alone.unionAll(others.distinct())


def surplus_duplicates(df: DataFrame, show: Sequence[str], max_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Groups of n >= 2 equal rows, as ``show`` columns plus ``surplus = n - 1``.

    Equal rows are equal in ``show``, so only rows that share these columns
    with another row are shuffled and compared whole. Counts per whole row
    with one aggregate instead of a bag difference, so a row stored many times
    costs one group, not n copies through a join.
    """
    _, candidates = split_repeated(df, show, max_keys)
    counted = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.where(F.col("_n") >= 2)
            .select(*show, (F.col("_n") - 1).alias("surplus")))


def surplus_rows(df: DataFrame) -> DataFrame:
    """Bag difference between a table and its distinct rows: n copies give n - 1."""
    return df.exceptAll(df.distinct())


def indicators(df: DataFrame, spec: dict[str, object], suffix: str = "_is") -> DataFrame:
    """Add 0/1 columns: 1 where column equals its value, else 0 (NULL gives 0)."""
    return df.withColumns({f"{c}{suffix}": F.when(F.col(c) == F.lit(v), 1).otherwise(0)
                           for c, v in spec.items()})
