"""Removal of passages that occur more than once, by prefix-free parsing.

A byte goes if a 200-byte string that covers it also starts anywhere else, in the
same document or another. Comparing every position of a corpus would move many
times its size, so each text is parsed first: the smallest rolling hash of 64 bytes
among the 137 within 200 bytes is a trigger, and a phrase holds all starts that share
a trigger, with the bytes their strings cover. Equal strings have their trigger at the
same place, hence:

1. phrases whose trigger bytes occur once in the corpus hold no repeat;
2. phrases that occur twice or more (the dictionary's repeated entries) are repeats whole;
3. the few others, at the edges of shared passages, are compared start by start.

Suffix order matters here only up to equality of 200-byte prefixes, so classes of equal
prefixes, found by grouping hashes, stand in for ranks of one corpus-wide suffix array,
which no set of machines could build in bounded memory.

NULL text is empty; texts under 200 bytes stay whole. Strings never cross documents.
Rows with equal texts, NULL or repeated ids need no care: texts are told apart by content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.hashing import mix
from caudal.llm.near_duplicates import text_key
from caudal.llm.storage import short_lived_shuffles, working_folder

SPAN = 200     # bytes of a string that counts as repeated
TRIGGER = 64   # bytes of a trigger
CHUNK = 1 << 21
BASE = 0x2545F4914F6CDD1D
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any substring of a byte buffer from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        step = lambda base: np.multiply.accumulate(
            np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
        self.back = step(pow(BASE, -1, 1 << 64))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * step(BASE)[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def _window_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` successive values."""
    n = len(x) - width + 1
    pad = np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)
    blocks = np.concatenate([x, pad]).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def parse(hashes: RollingHash, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first start, last start, trigger hash, phrase hash) of every phrase."""
    size = len(hashes.sums) - 1
    empty = np.zeros(0, np.int64)
    if size < SPAN:
        return empty, empty, empty, empty, empty
    at = np.arange(size - TRIGGER + 1)
    bits = np.uint64(max(int(size).bit_length(), 1))
    low = (np.uint64(1) << bits) - np.uint64(1)
    ranked = (hashes.of(at, at + TRIGGER) & ~low) | at.astype(np.uint64)
    trigger = (_window_min(ranked, SPAN - TRIGGER + 1) & low).astype(np.int64)
    start = np.arange(len(trigger))
    text = np.searchsorted(ends, start, side="right")
    inside = start + SPAN <= ends[text]
    start, text, trigger = start[inside], text[inside], trigger[inside]
    new = np.ones(len(start), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    text, lo, hi, mark = text[first], start[first], start[last], trigger[first]
    phrase = mix(hashes.of(lo, hi + SPAN) ^ mix(((mark - lo) * 4096 + hi - lo).astype(np.uint64)))
    return text, lo, hi, hashes.of(mark, mark + TRIGGER), phrase


def _buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, bytes of its texts, end of each) in pieces of about CHUNK bytes, one text at least."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        ends = np.cumsum(np.array([len(t.as_py() or b"") for t in texts], np.int64))
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            to = max(row + 1, int(np.searchsorted(ends, before + CHUNK)))
            data = b"".join(t.as_py() or b"" for t in texts[row:to])
            yield batch.slice(row, to - row), np.frombuffer(data, np.uint8), ends[row:to] - before
            row = to


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, ends in _buffers(batches):
        text, lo, hi, trigger, phrase = parse(RollingHash(data), ends)
        begin = np.concatenate([[0], ends[:-1]])[text]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(text)), pa.array((lo - begin).astype(np.int32)),
             pa.array((hi - begin).astype(np.int32)), pa.array(trigger.view(np.int64)),
             pa.array(phrase.view(np.int64))], ["node", "lo", "hi", "trigger", "phrase"])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every start in the phrases listed in `probe`, with the hash of its string."""
    for batch, data, ends in _buffers(batches):
        hashes, begin = RollingHash(data), np.concatenate([[0], ends[:-1]])
        probes = batch.column("probe")
        row = np.repeat(np.arange(len(batch)), probes.value_lengths().to_numpy(zero_copy_only=False))
        part = probes.flatten()
        lo, hi, many = (part.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        n = hi - lo + 1
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)
        row = np.repeat(row, n)
        at = start + begin[row]
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(pa.array(row)), pa.array(start.astype(np.int32)),
             pa.array(np.repeat(many, n).astype(np.int32)), pa.array(hashes.of(at, at + SPAN).view(np.int64))],
            ["node", "start", "copies", "string"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the strings that begin at `runs` (first and last start) from each text."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = (text.as_py() or "").encode()
            edge = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                edge[run["lo"]] += 1
                edge[run["hi"] + SPAN] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
                        kept.decode("utf-8", "ignore") if gone.any() else text.as_py()))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        cols = [pa.array([r[i] for r in out], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *cols], ["row", *names])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(node, runs): per text with repeats, the first and last start of repeated strings."""
    with working_folder(docs.sparkSession, "repeated-text") as folder, short_lived_shuffles(docs.sparkSession):
        return _runs(docs, folder).checkpoint()


def _runs(docs: DataFrame, folder: str) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(text_key("text").alias("node"), "text")
    phrases = texts.mapInArrow(_phrases, "node binary, lo int, hi int, trigger bigint, phrase bigint")
    triggers = phrases.groupBy("trigger").agg(
        F.count("*").alias("n"), (F.min("phrase") != F.max("phrase")).alias("mixed")).where("n > 1")
    with working_folder(spark, "repeated-text-candidates") as candidates:
        phrases.join(triggers.drop("n"), "trigger").drop("trigger").write.parquet(candidates)
        found = spark.read.parquet(candidates)
        copies = found.groupBy("phrase").agg(F.count("*").alias("copies"),
                                             F.min(F.struct("node", "lo")).alias("one"))
        found.join(copies, "phrase").select(
            "node", "lo", "hi", "copies",
            (F.col("mixed") & (F.col("one") == F.struct("node", "lo"))).alias("probe")
        ).distinct().write.parquet(f"{folder}/phrases")
    found = spark.read.parquet(f"{folder}/phrases")
    whole = found.where("copies > 1").select("node", "lo", "hi")

    # a phrase that occurs once may still share some of its strings with another phrase
    probes = found.where("probe").groupBy("node").agg(
        F.collect_list(F.struct("lo", "hi", F.least("copies", F.lit(2)).cast("int").alias("copies"))).alias("probe"))
    (texts.join(probes, "node").select("node", "text", "probe")
     .mapInArrow(_starts, "node binary, start int, copies int, string bigint")
     .write.parquet(f"{folder}/starts"))
    starts = spark.read.parquet(f"{folder}/starts")
    (starts.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
     .write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    single = (starts.where("copies = 1").join(repeated, "string", "left_semi")
              .select("node", F.col("start").alias("lo"), F.col("start").alias("hi")))
    return (whole.unionByName(single).groupBy("node")
            .agg(F.collect_list(F.struct("lo", "hi")).alias("runs")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept_sha256, kept_text) of every row; `row` holds its columns.

    `kept_text` leaves out characters of which only a part remains.
    """
    rows = docs.select(text_key("text").alias("node"), "text", F.struct("*").alias("row"))
    joined = rows.join(repeated_runs(docs), "node", "left").select("row", "text", "runs")
    kind = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"row {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                   "kept_sha256 string, kept_text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, the bytes and spans removed, and a digest of what remains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = docs.select(text_key("text").alias("node"), "doc_id", "text")
    joined = rows.join(repeated_runs(docs), "node", "left").select(F.col("doc_id").alias("row"), "text", "runs")
    return joined.mapInArrow(_cut, "row bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                   "kept_sha256 string, kept_text string").drop("kept_text").withColumnRenamed("row", "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated passages; documents with nothing left go."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return (remove_repeats(docs).where("n_removed = 0 or trim(kept_text) <> ''")
            .select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns)))
