"""Write documents as token ids in byte planes, and read them back.

Format: a Parquet table with one row per chunk. A chunk holds the ids of whole
documents, in order, cut into blocks of ``BLOCK`` ids (the last is shorter).
The ids of a block, as 32-bit little-endian numbers, are transposed into four
byte planes, each compressed with zstandard: the high planes are nearly
constant and shrink to a few bytes. Beside the planes, a row is its own entry
of the chunk index: part, chunk, ids before it in its part, and the ids and
lengths of its documents. Reading the index skips the planes.

Parts are ranges of the order column, so no task sees more than its share, and
all files go through Spark's writer, to any store that Spark knows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.session import work_dir

from .tables import in_small_batches, read
from .words import EXACT, run_hashes, text_bytes

#: Ids of a block, and ids after which a chunk ends with its document.
BLOCK, CHUNK = 1 << 16, 1 << 20
END = 0

#: Bytes that may follow a space at which a text is cut: neither white space
#: nor the first byte of a white space character beyond ASCII.
_WORD_START = np.zeros(256, bool)
_WORD_START[33:] = True
_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_LETTER = np.zeros(256, bool)
_LETTER[list(range(65, 91)) + list(range(97, 123))] = True
#: ASCII signs, but for the one inside the marks of special tokens.
_SIGN = np.zeros(256, bool)
_SIGN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~")] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places at which no token of a byte-level tokenizer crosses, in order, with both ends.

    They lie before the space of a word, between a letter and a sign, and
    around a single line feed between visible characters.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here = data[:-1], data[1:]
        cut[:-2] = (before == 32) & _WORD_START[here]
        cut[1:-1] |= _LETTER[before] & _SIGN[here]
        feed = np.flatnonzero(data[1:-1] == 10) + 1
        feed = feed[_VISIBLE[data[feed - 1]] & _LETTER[data[feed + 1]]]
        cut[feed] = cut[feed + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of texts by a byte-level tokenizer file, remembering the pieces it has seen.

    A text may be cut where such tokenizers never join characters to a token,
    so that each different piece is encoded once.
    Up to ``1 << slots`` pieces are remembered; one that loses its place is
    encoded again when it comes back.
    """

    def __init__(self, path: str, slots: int = 21):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.mask = np.uint64((1 << slots) - 1)
        self.clear()

    def clear(self) -> None:
        n = int(self.mask) + 1
        self.keys = np.zeros(n, np.uint64)
        self.start = np.zeros(n, np.int64)
        self.size = np.zeros(n, np.int32)
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, data: np.ndarray, at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces; where their ids begin in ``self.ids``, and how many there are."""
        raw = data.tobytes()
        each = self._ids([raw[a:b].decode() for a, b in zip(at.tolist(), to.tolist())])
        size = np.fromiter(map(len, each), np.int32, len(each))
        total = int(size.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(max(total, self.used), np.int32)])
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(each), np.int32, total)
        start = self.used + np.cumsum(size) - size
        self.used += total
        return start, size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``END``, and the number of ids of each."""
        data, offsets = text_bytes(texts)
        if self.used > 1 << 25:
            self.clear()
        edges = _cuts(data, offsets)
        at, to = edges[:-1], edges[1:]
        keys, first, which = np.unique(run_hashes(data, at, to, EXACT), return_index=True, return_inverse=True)
        slot = keys & self.mask
        start, size = self.start[slot], self.size[slot]
        new = self.keys[slot] != keys
        if new.any():
            start[new], size[new] = self._learn(data, at[first[new]], to[first[new]])
            self.keys[slot[new]], self.start[slot[new]], self.size[slot[new]] = keys[new], start[new], size[new]
            # of pieces that share a slot one stays, with its own start and size
            lost = self.keys[slot] != keys
            mine = ~lost & new
            self.start[slot[mine]], self.size[slot[mine]] = start[mine], size[mine]
        start, size = start[which], size[which]
        before = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.arange(before[-1]) + np.repeat(start - before[:-1], size)]
        upto = before[np.searchsorted(at, offsets)]
        return np.insert(flat, upto[1:], END), np.diff(upto) + 1


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def pack(ids: np.ndarray) -> list[list[bytes]]:
    """The compressed byte planes of each block of ids."""
    press = zstandard.ZstdCompressor(level=3)
    blocks = (ids[k : k + BLOCK].astype("<u4") for k in range(0, len(ids), BLOCK))
    return [[press.compress(plane.tobytes()) for plane in b.view(np.uint8).reshape(-1, 4).T] for b in blocks]


def unpack(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that ``pack`` packed."""
    open_ = zstandard.ZstdDecompressor()
    out = [np.stack([np.frombuffer(open_.decompress(plane), np.uint8) for plane in planes], 1).reshape(-1).view("<u4")
           for planes in blocks]
    return np.concatenate(out) if out else np.zeros(0, "<u4")


CHUNK_SCHEMA = ("part int, chunk int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "blocks array<array<binary>>")
_ARROW = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.list_(pa.binary())))])


def _chunks(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """The documents of one part as chunks."""
    part, chunk, before = TaskContext.get().partitionId(), 0, 0
    docs, lengths, held, n = [], [], [], 0

    def row() -> pa.RecordBatch:
        ids = np.concatenate(held)
        return pa.RecordBatch.from_pylist([{"part": part, "chunk": chunk, "before": before, "n_ids": len(ids),
                                            "doc_ids": docs, "lengths": lengths, "blocks": pack(ids)}], _ARROW)

    for batch in batches:
        names, texts = batch.column(0).to_pylist(), batch.column(1)
        _, offsets = text_bytes(texts)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (4 << 20))))
            ids, sizes = encoder(tokenizer).encode(texts.slice(at, to - at))
            ends = np.cumsum(sizes)
            done = 0
            for k, end in enumerate(ends.tolist()):
                docs.append(names[at + k])
                lengths.append(int(sizes[k]))
                if n + end - done >= CHUNK:
                    held.append(ids[done:end])
                    yield row()
                    before += sum(map(len, held))
                    chunk, done, n = chunk + 1, end, 0
                    docs, lengths, held = [], [], []
            held.append(ids[done:])
            n += len(ids) - done
            at = to
    if docs:
        yield row()


def write_tokens(docs: DataFrame, tokenizer: str, path: str, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Write the ids of each ``text`` under ``path``, in ascending order of the ``order`` columns.

    Null and empty texts have the end id only. Rows with equal order columns
    follow one another, by the hash of their text; null ones come first. An
    empty table writes an empty table.
    """
    ranged = in_small_batches(docs).repartitionByRange(*order).sortWithinPartitions(*order, F.xxhash64("text"))
    chunks = ranged.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _chunks(batches, tokenizer), CHUNK_SCHEMA)
    chunks.write.option("compression", "none").parquet(path)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, end = unpack(row["blocks"]), np.cumsum(row["lengths"])
            begin = end - row["lengths"]
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begin, end)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + begin, pa.int64()),
                 pa.array(row["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Part, chunk and ``start``, the number of ids in all files before the chunk; reads no planes."""
    rows = spark.read.schema(CHUNK_SCHEMA).parquet(path).select("part", "chunk", "before", "n_ids")
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # one row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("ahead"))
    return rows.join(parts, "part").select("part", "chunk", (F.col("ahead") + F.col("before")).alias("start"), "n_ids")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: per document the position of its ids, their number and CRC-32."""
    blocks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    parts = chunk_index(spark, path).where(F.col("chunk") == 0).select("part", F.col("start").alias("ahead"))
    rows = blocks.join(F.broadcast(parts), "part").select(
        (F.col("ahead") + F.col("before")).alias("start"), "doc_ids", "lengths", "blocks")
    return rows.mapInArrow(_decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents_as_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids and report what the files hold of each.

    ``tokenizer`` is the path of a tokenizers file.
    """
    path = work_dir(spark, "tokens")
    write_tokens(read(spark, folder, "documents"), tokenizer or default_tokenizer(), path)
    return read_digests(spark, path)


def files_as_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write documents as token ids in the order of their rows in their files, and report what was written.

    ``docs`` must come straight from files, as ``spark.read`` gives them.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    rows = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"),
                       F.col("_metadata.row_index").alias("row"))
    path = work_dir(docs.sparkSession, "tokens")
    write_tokens(rows, tokenizer or default_tokenizer(), path, order=("part", "file", "row"))
    return read_digests(docs.sparkSession, path)
