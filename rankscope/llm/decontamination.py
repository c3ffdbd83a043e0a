"""Find documents that hold benchmark items, also with other numbers and names.

Texts become templates: numbers, the units after them and capitalised words,
which may be names, are replaced by typed placeholders. Windows of template words are
hashed and joined to those of the items. A match counts if most slots agree
too: a number, unit or name of the item should stand for one value in the
document, and the other way round. New values may coincide now and then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension
from rankscope.session import checkpoint_dir

from .tables import read

#: Template words of a window; windows that prove a copy whatever the length of the item.
WINDOW, ENOUGH = 8, 12
#: Template words of the shortest item that is searched for: fewer stand in any text.
SHORTEST = 3
#: Share of an item's windows that proves a copy of a short item.
SHARE = 0.5

NUMBER = r"\p{N}+(?:[.,]\p{N}+)*"
#: Units of length, weight, volume, time, temperature, data, power and money.
UNITS = ("mm|cm|m|km|in|ft|mi|miles?|inch(?:es)?|feet|met(?:er|re)s?|mg|g|kg|t|tons?|lbs?|pounds?|oz|ml|l|lit(?:er|re)s?|gallons?"
         "|ms|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|C|F|K|degrees?|kB|MB|GB|TB|W|kW|V|A"
         r"|USD|EUR|GBP|dollars?|euros?|cents?|percent|%|\$|€|£")
UNIT = rf"(?<=\p{{N}}\x20?)(?:{UNITS})(?![\p{{L}}\p{{N}}])"
NAME = r"(?<!\p{L})\p{Lu}\p{Ll}+"
SLOT = f"{NUMBER}|{UNIT}|{NAME}"


def template(text: Column) -> Column:
    """Lower-case words of a text, with @n, @u and @p for numbers, units and names."""
    text = F.regexp_replace(F.translate(text, "@", "#"), NAME, " @p ")
    with_numbers = F.regexp_replace(F.regexp_replace(text, UNIT, " @u "), NUMBER, " @n ")
    text = F.when(text.rlike(r"\p{N}"), with_numbers).otherwise(text)
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}@]+"), "")


def _windows(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hashes (128 bits) of all windows of ``size`` of the ``words``, with their position."""
    w = F.col("words")
    starts = F.sequence(F.lit(0), F.size(w) - size)
    each = [w[F.col("at") + k] for k in range(size)]
    return (df.where(F.size(w) >= size).select(*keys, "words", F.explode(starts).alias("at"))
            .select(*keys, "at", F.xxhash64(*each).alias("hash"), F.xxhash64(F.lit(1), *each).alias("hash2")))


def _slots(text: str, words: str, start: str, end: str) -> Column:
    """Values of the placeholders among the words from ``start`` to ``end``, by their distance from ``start``."""
    mark = lambda x: x.isin("@n", "@u", "@p")
    marks = lambda upto: F.size(F.filter(F.slice(words, F.lit(1), upto), mark))
    values = F.regexp_extract_all(text, F.lit(f"({SLOT})"), F.lit(1))
    before = marks(F.col(start))
    places = F.filter(F.sequence(F.lit(0), F.col(end) - F.col(start) - 1), lambda k: mark(F.get(words, F.col(start) + k)))
    return F.map_from_arrays(places, F.slice(F.transform(values, lambda v: F.lower(v)), before + 1, F.size(places)))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``item_id`` of each document that holds a benchmark item.

    A document holds an item if at one alignment it has at least ``SHARE`` of
    the item's template windows, or ``ENOUGH`` of them, and at most one
    coincidence for every two slots: two values of one side for a single one of the other.
    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    An item of fewer than ``WINDOW`` words is one window, and all of its slots
    must have the item's own values. Null and empty texts hold nothing; items
    of fewer than ``SHORTEST`` words are never found. Equal rows give one result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
             .withColumn("text_hash", F.xxhash64("text")))
    # A copy in capitals or small letters has other names, so each item is searched for in these forms too.
    forms = F.explode(F.array_distinct(F.array("text", F.upper("text"), F.lower("text"))))
    items = (items.where(F.col("text").isNotNull()).select("item_id", forms.alias("item_text")).distinct()
             .withColumn("form", F.xxhash64("item_id", "item_text")).withColumn("words", template(F.col("item_text"))))
    length = F.size("words")
    items = items.where(length >= SHORTEST).checkpoint()
    sizes = items.select("form", F.greatest(length - WINDOW + 1, F.lit(1)).alias("n_windows"))
    templates = texts.withColumn("words", template(F.col("text")))
    # Documents get windows of other sizes only where short items have them.
    short = [r.size for r in items.where(length < WINDOW).select(length.alias("size")).distinct().collect()]
    matches = None
    for size in (WINDOW, *short):
        asked = _windows(items.where((length >= WINDOW) if size == WINDOW else (length == size)), size, "form").withColumnRenamed("at", "item_at")
        some = _windows(templates, size, "doc_id", "text_hash").join(small_dimension(asked), ["hash", "hash2"]).withColumn("width", F.lit(size))
        matches = some if matches is None else matches.unionAll(some)
    matches = (matches
               .groupBy("doc_id", "text_hash", "form", (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.count_distinct("item_at").alias("n"), F.min("item_at").alias("item_start"),
                    F.max(F.col("item_at") + F.col("width")).alias("item_end"))
               .join(small_dimension(sizes), "form")
               .where((F.col("n") >= ENOUGH) | (F.col("n") >= SHARE * F.col("n_windows"))))
    # the few documents left are read again for the values of their slots
    named = matches.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("own_hash"), "form", "item_start",
                           "item_end", (F.col("item_start") + F.col("shift")).alias("start"),
                           (F.col("item_end") + F.col("shift")).alias("end"))
    same = texts["doc_id"].eqNullSafe(named["id"]) & (texts["text_hash"] == named["own_hash"])
    pairs = F.transform(F.array_intersect(F.map_keys("own"), F.map_keys("theirs")), lambda k: F.struct(
        F.col("own")[k].alias("own"), F.col("theirs")[k].alias("theirs")))
    checked = (texts.join(small_dimension(named.checkpoint()), same)
               .withColumn("words", template(F.col("text")))
               .withColumn("own", _slots("text", "words", "start", "end"))
               .drop("words").join(small_dimension(items.withColumn("short", F.size("words") < WINDOW)), "form")
               .withColumn("theirs", _slots("item_text", "words", "item_start", "item_end"))
               .withColumn("pairs", pairs))
    distinct = lambda values: F.size(F.array_distinct(values))
    coincidences = 2 * distinct("pairs") - distinct("pairs.own") - distinct("pairs.theirs")
    same_values = F.forall("pairs", lambda p: p["own"] == p["theirs"])
    agree = F.when(F.col("short"), same_values).otherwise(2 * coincidences <= F.size("pairs"))
    return checked.where(agree).select("doc_id", "text_hash", "item_id").distinct()


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    found = small_dimension(contamination(docs, items).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct().checkpoint())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds benchmark items, with the list of those items."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
