"""Fitted models kept beside the data they were learned from.

A model is stored under a folder named for its purpose and for the state of
the table it learned from, so a later job over the same table loads it and a
changed table gets a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.session import checkpoint_dir


def state_of(table: DataFrame) -> str:
    """A name for the files a table is read from: their paths, sizes and times of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & (1 << 64) - 1:016x}"


def _saved(spark: SparkSession, folder: str) -> tuple[str, list[str]] | None:
    try:
        row = spark.read.parquet(f"{folder}/saved").orderBy("path").first()
    except AnalysisException:
        return None
    return (row["path"], row["names"]) if row else None


def stored_model(table: DataFrame, purpose: str, load: Callable[[str], Any],
                 fit: Callable[[], tuple[Any, list[str]]]) -> tuple[Any, list[str]]:
    """The model of ``purpose`` for the present state of ``table``, with its term names.

    ``fit`` is called only if none is stored. A model counts as stored once its
    path is noted, so one whose writing was cut off is never loaded. If ``fit``
    gives no model, None is returned and nothing stored.
    """
    spark = table.sparkSession
    folder = f"{checkpoint_dir(spark)}/rankscope/models/{purpose}/{state_of(table)}"
    if found := _saved(spark, folder):
        return load(found[0]), list(found[1])
    model, names = fit()
    if model is None:
        return None, names
    path = f"{folder}/{uuid.uuid4().hex}"
    model.write().save(path)
    note = spark.createDataFrame([(path, names)], "path string, names array<string>")
    note.coalesce(1).write.mode("append").parquet(f"{folder}/saved")
    return model, names
