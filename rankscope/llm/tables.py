"""Reading corpus tables and adding result columns to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space (space, tab to carriage return) as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


#: The setting that bounds what Spark hands to Python at once, and its value for texts.
BATCH_BYTES, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session now hands rows to Python about 4 MB at a time, unless it sets a size itself.

    By default 10,000 rows go at once. The executor and its Python worker each hold
    such a batch, and neither gives the memory back.
    """
    if docs.sparkSession.conf.get(BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(BATCH_BYTES, TEXT_BATCH)
    return docs


def packed(docs: DataFrame, **work: Column) -> DataFrame:
    """Hold every input column inside one struct ``row``, beside work columns.

    Names of input columns then can't clash with those of work columns.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[c.alias(name) for name, c in work.items()])


def unpacked(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The input columns again, with ``results`` added; a result replaces an input column of its name."""
    kept = [F.col("row").getField(c).alias(c) for c in columns if c not in results]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


#: Join keys over which the rows of one key value are dealt; each takes a copy of ``groups``.
SALTS = 2


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key, when one key may hold a large share of ``rows``.

    The rows of a key are dealt by a hash of column ``by`` over ``SALTS`` join
    keys, and Spark can split those again: it can't split a side that it has
    just aggregated by the same key.
    """
    salted = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(SALTS)).cast("int"))
    return rows.join(salted, [*keys, "_salt"], how).drop("_salt")
