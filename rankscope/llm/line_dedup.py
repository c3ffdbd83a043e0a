"""Drop lines that many documents repeat (licences, headers, navigation).

Lines are exploded, normalised and hashed; distinct documents are counted per
hash; lines of hashes over the threshold are dropped everywhere but in the
last document that has them; what stays is put together again by position.
Only hashes, ids and positions are exchanged for the counts, and Spark
pre-aggregates them per task. To mark the lines, each hash is dealt over
several join keys, so a line that a third of all documents hold doesn't land
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import join_spread, packed, read, unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at either end, A-Z as a-z; other letters keep their case."""
    line = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Documents without the lines that ``min_documents`` or more of them share.

    ``docs`` needs ``doc_id`` and ``text``. Keys shorter than ``min_length``
    code points never count. The document with the largest ``doc_id`` keeps
    its lines. ``text`` becomes the remaining lines; ``n_lines`` and
    ``n_dropped`` are added (before and by the drop).

    A null or empty text is one empty line. Rows with the same ``doc_id`` are
    one document when documents are counted, and each is returned. Rows
    without a ``doc_id`` are no document: their lines neither count nor go.
    """
    source = packed(docs, id=F.col("doc_id"), body=F.coalesce("text", F.lit("")))
    source = source.withColumn("body_hash", F.xxhash64("body"))
    lines = (source.where(F.col("id").isNotNull())
             .select("id", "body_hash", F.posexplode(F.split("body", "\n")).alias("position", "line"))
             .where(F.char_length("line") >= min_length)
             .select("id", "body_hash", "position", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_length)
             # 128 bits, so that no two of even 10^12 different lines are likely to meet
             .select("id", "body_hash", "position", F.xxhash64("key").alias("hash"),
                     F.xxhash64(F.lit(1), "key").alias("hash2")))
    repeated = (lines.groupBy("hash", "hash2")
                .agg(F.count_distinct("id").alias("n_documents"), F.max("id").alias("keeper"))
                .where(F.col("n_documents") >= min_documents))
    dropped = (join_spread(lines, repeated, ["hash", "hash2"], by="id")
               .where(F.col("id") != F.col("keeper"))
               .groupBy("id", "body_hash").agg(F.collect_set("position").alias("gone")))
    marked = (source.join(dropped, ["id", "body_hash"], "left")
              .withColumn("lines", F.split("body", "\n")))
    size = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), size - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("body")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n"))
    return unpacked(marked, docs.columns, text=text, n_lines=size.cast("long"),
                    n_dropped=F.coalesce(F.size("gone"), F.lit(0)).cast("long"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped and the digest of the text that stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result in DuckDB's SQL.
REPEATED_LINES_DROPPED_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS position, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines,
    count(*) FILTER (keeper IS NOT NULL AND doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
        FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""
