"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables. Its result is written as Parquet and read
again by the next one, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm import decontamination, mixing, ngram_join, token_output, toxicity
from rankscope.llm.tables import read
from rankscope.session import work_dir

#: Score from which a document is toxic.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below TOXIC; the model learns from the folder's labels."""
    scored = toxicity.fitted(spark, sf_dir).score(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), "text"))
    return scored.where(F.col("score") < TOXIC).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return ngram_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table, under whatever numbers and names."""
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that keeps the sources at their target weights."""
    mixed = mixing.mix(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), "doc_id", "source"), mixing.target_weights(docs))
    return mixing.in_order(mixed).select("doc.*")


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order of the mix; returns where they hold each document."""
    return token_output.files_as_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
