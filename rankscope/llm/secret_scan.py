"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments (``token = "..."``), access keys and long hex
strings. Beyond those, two character Markov models, one of random strings and
one of ordinary identifiers, are trained from labelled samples. A run of
identifier characters is a secret when the log-likelihood ratio of the two
models exceeds what the rarity of secrets demands.
"""

from __future__ import annotations

import builtins
import random
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import packed, read, unpacked, words
from .words import by_parts, runs, text_bytes

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Known forms on bytes with A-Z as a-z (assign) or as they are (access, hex).
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")

#: Bytes that runs tested for randomness are made of, and their least length.
IDENTIFIER = np.zeros(256, bool)
IDENTIFIER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
LEAST_RUN = 16
#: One run in so many is expected to be a secret; the ratio must outweigh that.
RARITY = 1e8
#: Rows of each kind in the training sample, at most.
SAMPLE = 20_000


def identifiers(n: int, seed: int = 1) -> list[str]:
    """``n`` ordinary identifiers: names of Python's modules and of the functions of Spark and numpy,
    and new ones that join their words as code and file systems do."""
    names = sorted({*sys.stdlib_module_names, *dir(builtins), *dir(F), *dir(np), *dir(str), *dir(re)})
    parts = sorted({w.lower() for name in names for w in re.findall("[A-Z]?[a-z]{2,}", name)})
    draw, out = random.Random(seed), list(names)
    while len(out) < n:
        some = draw.choices(parts, k=draw.randint(2, 6))
        if draw.random() < 0.2:
            some.insert(draw.randint(1, len(some)), str(draw.randint(0, 2030)))
        joined = draw.choice(["", "_", "/", "-", "camel", "Camel"])
        if joined.lower() == "camel":
            out.append("".join(w if k == 0 and joined == "camel" else w.capitalize() for k, w in enumerate(some)))
        else:
            out.append(("/" if joined == "/" else "") + joined.join(some))
    return out[:n]


def labelled_samples(docs: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """Strings with a label ``secret``: words, identifiers, numbers and sequences, and random strings.

    Words come from all of the ``rows`` / 10 texts of the smallest hash;
    random strings are digests written in the alphabets that keys use. All are
    bounded by ``rows``, whatever the size of ``docs``.
    """
    spark, texts = docs.sparkSession, docs.select("text").where(F.col("text").isNotNull()).withColumn("hash", F.xxhash64("text"))
    # Only hashes are ordered; the texts that they stand for are then read.
    chosen = texts.select("hash").distinct().orderBy("hash").limit(rows // 10)
    ordinary = (texts.join(F.broadcast(chosen), "hash").select(F.explode(words(F.col("text"))).alias("value"))
                .where(F.col("value").rlike(r"^[A-Za-z_/=+-]{6,40}[.,;:]?$"))
                .select(F.regexp_replace("value", r"[.,;:]$", "").alias("value")).distinct()
                .orderBy(F.xxhash64("value")).limit(rows))
    named = spark.createDataFrame([(name,) for name in identifiers(rows)], "value string")
    n = spark.range(rows // 4, numPartitions=1)
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 256)
    numbers = n.select(F.explode(F.array(F.regexp_replace(digest, "[a-f]", ""), F.translate(digest, "0123456789abcdef", "ACGT" * 4))).alias("value"))
    random_ones = n.select(F.explode(F.array(
        F.substring(digest, 1, 40), F.upper(F.substring(digest, 1, 40)),
        F.substring(F.base64(F.unhex(digest)), 1, 40),
        F.regexp_replace(F.upper(F.base64(F.unhex(digest))), "[^A-Z0-9]", ""))).alias("value"))
    return (ordinary.unionAll(named).unionAll(numbers).select("value", F.lit(False).alias("secret"))
            .unionAll(random_ones.select("value", F.lit(True).alias("secret"))))


def _transitions(values: list[str]) -> np.ndarray:
    """Smoothed log-probability of each character given the one before it."""
    counts = np.full((128, 128), 0.05)
    for value in values:
        codes = np.frombuffer(value.encode("ascii", "ignore"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(1, keepdims=True))


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each pair of characters.

    ``samples`` (``value``, ``secret``) is collected, so it must be bounded,
    as ``labelled_samples`` is. Ordinary words also count capitalised and in
    capitals, as headings write them.
    """
    rows = [(r.value, r.secret) for r in samples.where(F.col("value").isNotNull()).collect()]
    ordinary = [form for v, secret in rows if not secret for form in (v, v.upper(), v.capitalize())]
    return _transitions([v for v, secret in rows if secret]) - _transitions(ordinary)


def _known(data: bytes) -> list[tuple[int, int, int]]:
    """Spans (begin, end, kind) of the known forms in a text's bytes."""
    found, lower = [], data.lower()
    if any(name in lower for name in NAMES):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= 6]
    if b"AKIA" in data:
        found += [(*m.span(), 1) for m in ACCESS.finditer(data) if m.end() - m.start() >= 20]
    return found


def _scan(texts: pa.Array, ratio: np.ndarray, least: float) -> pa.Array:
    data, offsets = text_bytes(texts)
    at, to = runs(IDENTIFIER[data], offsets)
    long = to - at >= LEAST_RUN
    at, to = at[long], to[long]
    score = np.zeros(len(at))
    if len(at):
        size = to - at - 1
        first = np.cumsum(size) - size
        pairs = np.arange(size.sum()) + np.repeat(at - first, size)
        score = np.add.reduceat(ratio[data[pairs], data[pairs + 1]], first)
    begin = np.searchsorted(at, offsets)
    out = []
    for i in range(len(texts)):
        a, b = int(offsets[i]), int(offsets[i + 1])
        text = data[a:b].tobytes()
        found = _known(text)
        tested = range(begin[i], begin[i + 1])
        for k in tested:  # a long hex string is a run, or part of one
            found += [(int(at[k]) - a + m.start(), int(at[k]) - a + m.end(), 2)
                      for m in HEX.finditer(text[at[k] - a : to[k] - a])]
        base = list(found)
        for k in tested:
            x, y = int(at[k]) - a, int(to[k]) - a
            if score[k] > least and not any(s < y and x < e for s, e, _ in base):
                found.append((x, y, 3))
        if found:
            points = np.cumsum((data[a:b] & 0xC0) != 0x80)  # code points up to each byte
            found = sorted((int(points[s]) - 1, int(points[e - 1]), kind) for s, e, kind in found)
            found.sort(key=lambda f: (f[0], f[2]))
        out.append([{"kind": KINDS[kind], "start": s, "end": e} for s, e, kind in found])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def secret_spans(text: Column, ratio: np.ndarray, rarity: float = RARITY) -> Column:
    """Secrets of a text, by start: kind, start and end (exclusive) in code points."""
    least = float(np.log(rarity))

    def scan(texts: pa.Array) -> pa.Array:
        return by_parts(texts, lambda part: _scan(part, ratio, least))

    scan.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, SPANS)(text)


def find_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Documents with ``secrets``, the spans found in ``text``.

    Null and empty texts have none. Spans of the known forms are never changed
    by the models; a random-looking run that touches one isn't listed again.
    Repeated rows stay, with the same spans; a column ``secrets`` of the input is replaced.
    """
    rows = packed(docs, spans=secret_spans(F.col("text"), ratio))
    return unpacked(rows, docs.columns, secrets=F.col("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the known forms, a digest of their spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(span_list(known), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
