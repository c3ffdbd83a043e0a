"""Find personal data: known forms, and identifiers that stand where those do.

Known forms are e-mail and IP addresses, payment cards and phone numbers. They
are the seeds. The words before a seed make a lexical pattern. Patterns are
scored by how many of their instances are known, instances by the patterns
they stand in, a few rounds in turn, so that trusted patterns bring in
identifiers of forms that no rule describes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators.relational import small_dimension
from rankscope.session import checkpoint_dir

from .tables import read

KINDS = ("email", "ip", "card", "phone", "other")
#: Repeats are possessive where nothing after them could need a character back. A match that fails where a run of
#: its first characters begins fails within the run too, so it is tried only there or where the last match ended.
EMAIL = r"((?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
IP = r"((?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)"
#: Shorter runs of digits can't hold a card number; a longer one is taken whole.
CARD = r"([0-9](?:[\x20-]?[0-9]){11,}+)"
PHONE = r"(\+[0-9][\x20().0-9-]+[0-9])"
#: A run of visible characters with a digit or an @ in it, without signs at its ends.
IDENTIFIER = r"((?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@](?:[^\x20\x09-\x0D]*[\p{L}0-9])?)"

#: Matches of a text that are gathered at a time; characters before a match that may be its context.
RUN, BEFORE = 256, 40
#: Rounds of scoring; least score of a pattern and of an instance; least known instances of a pattern.
ROUNDS, TRUST, LEAST_KNOWN = 3, 0.8, 5
#: Trusted patterns, of at most BEFORE characters each, that are sent to all tasks; more are joined by a shuffle.
MOST_SENT = 100_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _last(text: Column) -> Column:
    return F.right(text, F.lit(BEFORE))


def _spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive), value and the characters before each match, leftmost first, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    between = F.split(text, pattern)
    steps = F.arrays_zip(found.alias("value"), F.slice(between, F.lit(1), F.size(found)).alias("gap"))
    span = "struct<start:int,end:int,value:string,before:string>"

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["value"])
        before = _last(F.concat(seen["tail"], step["gap"]))
        return F.struct(end.alias("at"), _last(F.concat(before, step["value"])).alias("tail"), F.concat(seen["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), before.alias("before")))).alias("spans"))

    def add_run(seen: Column, run: Column) -> Column:
        last = F.get(seen, F.size(seen) - 1)
        begin = F.struct(F.coalesce(last["at"], F.lit(0)).alias("at"), F.coalesce(last["tail"], F.lit("")).alias("tail"),
                         F.array().cast(f"array<{span}>").alias("spans"))
        return F.concat(seen, F.array(F.aggregate(run, begin, add)))

    # Adding to an array copies it, so matches are gathered in runs of RUN.
    runs = _once(steps, lambda steps: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(RUN)), lambda k: F.slice(steps, k, RUN)))
    none = F.array().cast(f"array<struct<at:int,tail:string,spans:array<{span}>>>")
    return F.flatten(F.aggregate(runs, none, add_run)["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    digits = F.reverse(_digits(value))
    each = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _octets(value: Column) -> Column:
    bare = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    return F.forall(bare, lambda part: (F.char_length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))


def _ranked(spans: Column, rank: int, valid: Callable[[Column], Column]) -> Column:
    """The valid spans, in the order of fields that sorts them."""
    return F.transform(F.filter(spans, lambda s: valid(s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value")))


def known_forms(text: Column) -> Column:
    """Spans of the known forms of a text, by start and then by kind: start, rank, end, value."""
    size = lambda value: F.char_length(_digits(value))
    tests = {
        "email": (EMAIL, text.contains("@"), lambda v: F.lit(True)),
        "ip": (IP, text.rlike("[0-9]"), _octets),
        "card": (CARD, text.rlike("[0-9]"), lambda v: size(v).between(12, 19) & _luhn(v)),
        "phone": (PHONE, text.contains("+"), lambda v: size(v).between(9, 15)),
    }
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    parts = [F.when(possible, _ranked(_spans(text, pattern), rank, valid)).otherwise(none)
             for rank, (pattern, possible, valid) in enumerate(tests.values())]
    return F.array_sort(F.concat(*parts))


def _candidates(rows: DataFrame) -> DataFrame:
    """Identifier-like runs with their pattern, and whether they touch a known form."""
    marked = _once(F.col("known"), lambda known: F.transform(_spans(F.col("body"), IDENTIFIER), lambda s: F.struct(
        "row", s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"),
        F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])).alias("seed"))))
    each = rows.where(F.col("body").rlike("[0-9@]")).select(F.inline(marked))
    context = F.regexp_extract(F.lower("before"), r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
    return each.select("row", "start", "end", F.lower("value").alias("value"), context.alias("context"), "seed")


def _trusted(candidates: DataFrame) -> DataFrame:
    """Values that the graph of patterns and instances holds for identifiers, though no rule does.

    A pattern's score is the mean score of its instances. An instance's is the
    mean score of the places where it stands, those in patterns without trust
    counting 0; seeds keep 1. Both sides are counted per distinct value and
    pattern, so neither a frequent pattern nor a frequent value is gathered.
    """
    edges = (candidates.where(F.col("context") != "")
             .groupBy("value", "context").agg(F.max("seed").alias("seed"), F.count("*").alias("n")).checkpoint())
    scores = edges.select("value", "context", "seed", F.col("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = (scores.groupBy("context").agg(F.avg("score").alias("trust"), F.sum("score").alias("known"))
                    .where((F.col("trust") >= TRUST / 2) & (F.col("known") >= LEAST_KNOWN)).select("context", "trust"))
        trust = F.sum(F.col("n") * F.coalesce("trust", F.lit(0.0))) / F.sum("n")
        values = edges.join(small_dimension(patterns.checkpoint(), MOST_SENT), "context", "left").groupBy("value").agg(trust.alias("trust"))
        scores = (edges.join(values, "value")
                  .withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")))
                  .select("value", "context", "seed", "score").checkpoint())
    return scores.where(~F.col("seed") & (F.col("score") >= TRUST)).select("value").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end, value) of every row of ``docs``.

    ``rank`` is the place of the kind in KINDS; places are code points, by
    start and then kind. Null and empty texts have none. Spans of the known
    forms stay whatever the patterns find, and a new one never touches them.
    Rows with the same ``doc_id`` are separate texts.
    """
    checkpoint_dir(docs.sparkSession)
    rows = (docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"),
                        F.coalesce("text", F.lit("")).alias("body"))
            .withColumn("known", known_forms(F.col("body"))))
    candidates = _candidates(rows).checkpoint()
    new = (candidates.where(~F.col("seed")).join(_trusted(candidates), "value", "left_semi")
           .select("row", F.struct("start", F.lit(len(KINDS) - 1).alias("rank"), "end", "value").alias("span")).distinct()
           .groupBy("row").agg(F.collect_list("span").alias("new")))
    return (rows.select("row", "known").join(new, "row", "left")
            .select("row.doc_id", F.when(F.col("new").isNull(), F.col("known"))
                    .otherwise(F.array_sort(F.concat("known", "new"))).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def personal_data_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans."""
    found = find_personal_data(read(spark, folder, "documents"))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("spans", lambda s: s["rank"] < len(KINDS) - 1)
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])],
                        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
