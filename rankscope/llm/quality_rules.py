"""Quality rules kept as a ledger: one bit per failed rule, beside the measurements.

Every rule is evaluated once per document. Policies, which may change from
version to version, are only masks over those bits, so trying another policy
or leaving a rule out never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SPACE, packed, read, unpacked, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rules() -> dict[str, Column]:
    """Name and failure condition of each rule, in the order of their bits."""
    n, chars, symbols, lines, repeats = (F.col(c) for c in MEASURES)
    return {
        "few_words": n < 50,
        "repeated_words": 100 * repeats > 50 * n,
        "many_symbols": 10 * symbols > 2 * n,
        "short_words": chars < 2 * n,
        "long_words": chars > 15 * n,
        "repeated_lines": (n > 0) & (lines >= 10) & (20 * lines > n),
    }


#: Rules that each version of the policy enforces.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "length_and_repetition": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "many_symbols", "short_words", "long_words", "repeated_lines"),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in names)


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows of 3 words that occur twice or more in the text.

    Window hashes are sorted with their positions; equal neighbours are
    repeats, and each adds the words that the window before it hasn't covered.
    """
    w = F.col("words")
    starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))
    df = df.withColumn("ranked", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    ranked = F.col("ranked")
    repeats = F.filter(ranked, lambda x, k: (F.get(ranked, k - 1)["hash"] == x["hash"])
                       | (F.get(ranked, k + 1)["hash"] == x["hash"]))
    df = df.withColumn("starts", F.array_sort(F.transform(repeats, lambda x: x["at"])))
    covered = F.aggregate(
        "starts", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
        lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(F.lit(3), at - seen["last"])).alias("total")),
        lambda seen: seen["total"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def ledger(docs: DataFrame) -> DataFrame:
    """Documents with their measurements and ``failed``, the bits of the rules they fail.

    ``docs`` needs ``text``; null and empty texts have no words, so they fail
    ``few_words`` only. A word is a run without ASCII white space. Rows are
    independent: repeated ones get the same bits.
    """
    df = packed(docs, body=F.coalesce("text", F.lit(""))).withColumn("words", words(F.col("body")))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(SPACE.replace("[", "[^")))
    df = (df.withColumn("n_words", F.size("words").cast("long"))
          .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
          .withColumn("n_symbols", F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long"))
          .withColumn("lines", lines)
          .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")))
    df = _repeat_words(df)
    bits = sum((F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(rules().values())),
               start=F.lit(0).cast("long"))
    return unpacked(df, docs.columns, **{c: F.col(c) for c in MEASURES}, failed=bits)


def passes(policy: str = "standard") -> Column:
    """True where a ledger row fails no rule that the policy enforces."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str = "standard") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The second figure is what leaving the rule out would bring back. Rows are
    counted per combination of bits first, of which there are a few dozen.
    """
    enforced = mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(enforced)).alias("bits")).agg(F.count("*").alias("n"))
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).alias("bit"))
                                for name in POLICIES[policy]])).alias("r")
    return (counts.select("bits", "n", named)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measurements, whether the basic policy rejects it, and the standard policy's verdict."""
    rows = ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *MEASURES, (~passes("length_and_repetition")).alias("base_failed"),
                       passes("standard").alias("kept"), "failed")
