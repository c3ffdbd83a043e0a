"""Reading and writing chart tables.

CSV exports of chart data carry dotted headers (``show.name``) and quote
with ``"``; Parquet is the working format between jobs. Writers never delete: a plain
write fails if its target exists, and the partitioned writer replaces only
the key folders present in the frame it writes (dynamic partition
overwrite), leaving every other key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The project's tables, stored as <folder>/<name>.parquet.
CHART_ENTRIES = "chart_entries"
CHART_DROPS = "chart_drops"
TEXT_VECTORS = "text_vectors"
MARKETS = "markets"
COUNTRIES = "countries"


# Stands for NULL while a CSV file is parsed: two characters that Unicode keeps free, so no text holds them.
CSV_NULL = "\ufffe\uffff"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan Parquet, discovering ``key=value`` partition folders."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = True, sep: str = ",", infer: bool = False,
             multiline: bool = False, strict: bool = False) -> DataFrame:
    """Scan a CSV file or folder; quote and escape are both ``"``.

    An empty field is NULL and a quoted one (``""``) is empty text. With
    ``multiline`` a quoted line break stays inside its field, at the cost of
    one task per file; records then end with a line feed. ``strict`` fails on
    a record with too few or too many fields or with a stray quote. A declared
    schema binds by position in Spark, so pass ``schema=None`` and cast by name
    when the header order is not guaranteed.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"')
              .option("nullValue", CSV_NULL).option("emptyValue", "")
              .option("multiLine", multiline))
    if multiline:
        reader = reader.option("lineSep", "\n")
    if strict:
        reader = reader.option("mode", "FAILFAST").option("unescapedQuoteHandling", "RAISE_ERROR").option("enforceSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def write_partitioned(df: DataFrame, path: str, by: list[str] | str) -> None:
    """One folder per key; keys absent from ``df`` keep their old files."""
    cols = [by] if isinstance(by, str) else list(by)
    (df.repartition(*cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def compact(spark: SparkSession, src: str, dst: str, schema: StructType | str, files: int = 1) -> DataFrame:
    """Merge a partitioned output into ``files`` files at a new path ``dst``.

    ``schema`` gives the types of the partition keys too: folder names don't
    tell the text ``01`` from the number 1.
    """
    merged = spark.read.schema(schema).parquet(src)
    merged.coalesce(files).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)
