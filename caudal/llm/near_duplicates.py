"""Near-duplicate documents by MinHash from hashed darts.

Every distinct five-word shingle of a document is an element of weight one, however
often it occurs, so that signatures follow the similarity that is checked later. Seeded
darts fall on each unit of weight in order of rank and hit one coordinate each; the earliest dart of a coordinate is its MinHash. Only
about `K log K` darts per document are thrown, whatever its length. Bands of
eight coordinates propose partners, the exact Jaccard similarity of the shingle
sets confirms them at 0.8, and connected documents form a class.

Equal texts are one node, so copies never meet in pairs. Within a bucket all texts
are first compared with its smallest member; texts of a bucket that still belong to
different classes are then compared with each other, so no proposed link is lost
and a large group of near copies costs one comparison per member and bucket.

NULL and empty texts are copies of each other. A text of one to four words is one
shingle. Rows with a NULL or repeated `doc_id` are kept apart by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.hashing import GOLDEN, mix
from caudal.llm.storage import short_lived_shuffles, working_folder
from caudal.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 8
K = BANDS * ROWS
ROUNDS = 2  # rounds with one member of the largest class before all of it is compared
WORD_HASHES = "transform(array_remove(split(coalesce({0}, ''), '\\\\s+'), ''), w -> xxhash64(w))"


def shingles(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and the text each belongs to; texts end at `ends`."""
    words = words.view(np.uint64)
    sizes = np.diff(ends, prepend=0)
    n = np.maximum(sizes - WORDS + 1, sizes > 0)
    text = np.repeat(np.arange(len(ends)), n)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends - sizes, n)
    out = np.zeros(len(text), np.uint64)
    for i in range(WORDS):
        inside = first + i < ends[text]
        out = mix(out + np.where(inside, words[np.minimum(first + i, len(words) - 1)], np.uint64(i)))
    return out, text


def dart_minhash(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """(texts, K) MinHashes of weighted sets given as parallel arrays; equal entries of two
    rows estimate their weighted Jaccard similarity. Sets without elements get zeros."""
    units = np.ceil(weights).astype(np.int64)
    of = np.repeat(np.arange(len(elements)), units)
    level = np.arange(len(of)) - np.repeat(np.cumsum(units) - units, units)
    cover = np.minimum(1.0, weights[of] - level)  # share of this unit that the weight reaches
    unit = mix(elements[of] ^ mix(level.astype(np.uint64)))
    owner = text[of]
    total = np.bincount(text, weights, texts)
    limit = K * (np.log(K) + 3) / np.maximum(total, 1e-9)
    rank = np.full(texts * K, np.inf)
    dart = np.zeros(texts * K, np.uint64)
    open_texts = total > 0
    while open_texts.any():
        live = np.flatnonzero(open_texts[owner])
        at, seed, who, reach = np.zeros(len(live)), unit[live], owner[live], cover[live]
        while len(seed):
            seed = mix(seed)
            at = at - np.log1p((seed >> np.uint64(11)) * -(2.0 ** -53))
            near = at <= limit[who]
            at, seed, who, reach = at[near], seed[near], who[near], reach[near]
            aim = mix(seed ^ np.uint64(GOLDEN))
            hit = (aim >> np.uint64(40)) * 2.0 ** -24 < reach
            cell = who[hit] * K + (aim[hit] % np.uint64(K)).astype(np.int64)
            np.minimum.at(rank, cell, at[hit])
            first = rank[cell] == at[hit]
            dart[cell[first]] = aim[hit][first]
        open_texts &= np.isinf(rank).reshape(texts, K).any(axis=1)
        limit = np.where(open_texts, limit * 2, limit)
    return dart.reshape(texts, K)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the end of each list in them."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    return values, column.offsets.to_numpy()[1:].astype(np.int64) - column.offsets[0].as_py()


def _chunks(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose lists in `column` hold about `most` values, one row at least."""
    for batch in batches:
        ends = _lists(batch.column(column))[1]
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            to = max(row + 1, int(np.searchsorted(ends, before + most)))
            yield batch.slice(row, to - row)
            row = to


def _band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches, "words"):
        element, text = shingles(*_lists(batch.column("words")))
        order = np.lexsort((element, text))
        element, text = element[order], text[order]
        new = np.ones(len(element), bool)
        new[1:] = (element[1:] != element[:-1]) | (text[1:] != text[:-1])
        element, text = element[new], text[new]
        rows = dart_minhash(element, np.ones(len(element)), text, len(batch)).reshape(-1, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
        for i in range(ROWS):
            key = mix(key ^ rows[:, :, i])
        flat = pa.array(key.reshape(-1).view(np.int64))
        bands = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)
        yield pa.RecordBatch.from_arrays([batch.column("node"), bands], ["node", "bands"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches, "x"):
        sets = [shingles(*_lists(batch.column(c))) for c in ("x", "y")]
        keep = []
        (xs, xt), (ys, yt) = sets
        rows = np.arange(len(batch) + 1)
        xa, ya = np.searchsorted(xt, rows), np.searchsorted(yt, rows)
        for i in range(len(batch)):
            x, y = np.unique(xs[xa[i]:xa[i + 1]]), np.unique(ys[ya[i]:ya[i + 1]])
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    texts = words.select(F.col("node"), "words")
    both = (pairs.distinct()
            .join(texts.select(F.col("node").alias("a"), F.col("words").alias("x")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("words").alias("y")), "b"))
    return both.mapInArrow(_similar, "a binary, b binary")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _chunks(batches, "words"):
        element, text = shingles(*_lists(batch.column("words")))
        order = np.lexsort((element, text))
        element, text = element[order], text[order]
        new = np.ones(len(element), bool)
        new[1:] = (element[1:] != element[:-1]) | (text[1:] != text[:-1])
        ends = np.searchsorted(text[new], np.arange(len(batch) + 1)).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(element[new].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("node"), sets], ["node", "shingles"])


def _possible_pairs(placed: DataFrame, words: DataFrame, folder: str) -> DataFrame:
    """Pairs (x, y) of `placed(bucket, node, label, main)` in one bucket, but not in one class,
    whose similarity can reach the limit.

    The core of a bucket's largest class are the shingles that most of its members hold. Two
    texts of the bucket share at most as many core shingles as either has, and at most as many
    others as either shares with any text at all. These numbers and the sizes bound their
    similarity. Few combinations of the numbers occur, however large a bucket is; only members
    of fitting combinations are paired.
    """
    (words.join(placed.select("node").distinct(), "node", "left_semi")
     .mapInArrow(_shingle_sets, "node binary, shingles array<bigint>").write.parquet(f"{folder}/sets"))
    sets = placed.sparkSession.read.parquet(f"{folder}/sets")
    alone = (sets.select("node", F.explode("shingles").alias("s")).groupBy("s")
             .agg(F.count("*").alias("n"), F.first("node").alias("node")).where("n = 1")
             .groupBy("node").agg(F.count("*").alias("alone")))
    members = placed.where("label = main").select("node", "main").distinct()
    core = (members.join(sets, "node").select("main", F.explode("shingles").alias("s")).groupBy("main", "s")
            .agg(F.count("*").alias("n")).join(members.groupBy("main").agg(F.count("*").alias("all")), "main")
            .where("n > 1 and 2 * n > all").groupBy("main").agg(F.collect_list("s").alias("core")))
    inside = F.when(F.col("core").isNull(), 0).otherwise(F.size(F.array_intersect("shingles", "core")))
    facts = (placed.select("node", "main").distinct().join(sets, "node").join(core, "main", "left")
             .select("node", "main", F.size("shingles").alias("size"),
                     inside.alias("inside")).join(alone, "node", "left")
             .withColumn("outside", F.col("size") - F.col("inside") - F.coalesce("alone", F.lit(0))).drop("alone"))
    placed.join(facts, ["node", "main"]).drop("a", "one").write.parquet(f"{folder}/measured")
    known = placed.sparkSession.read.parquet(f"{folder}/measured")
    numbers = ["bucket", "label", "size", "inside", "outside"]
    other = known.where("label <> main").select(
        "bucket", "main", F.col("node").alias("y"), *(F.col(c).alias(f"{c}_y") for c in numbers[1:]))
    both = F.least("inside", "inside_y") + F.least("outside", "outside_y")
    fitting = other.join(known.select(numbers).distinct(), "bucket").where(
        (F.col("label") != F.col("label_y")) & (both >= SIMILARITY * (F.col("size") + F.col("size_y") - both)))
    return (fitting.select("main", "y", *numbers).join(known.drop("main"), numbers)
            .where("label = main or node < y").select(F.col("node").alias("x"), "y"))


def text_key(text):
    """Identity of a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(node, class) of every distinct text that has a near duplicate; `node` is its `text_key`."""
    with working_folder(docs.sparkSession, "near-duplicates") as folder, short_lived_shuffles(docs.sparkSession):
        return _classes(docs, folder)


def _classes(docs: DataFrame, folder: str) -> DataFrame:
    spark = docs.sparkSession
    words = docs.select(text_key("text").alias("node"), F.expr(WORD_HASHES.format("text")).alias("words"))
    signed = words.mapInArrow(_band_hashes, "node binary, bands array<bigint>")
    (signed.where(F.size("bands") > 0).select("node", F.explode("bands").alias("bucket"))
     .distinct().write.parquet(f"{folder}/members"))
    members = spark.read.parquet(f"{folder}/members")
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    members.join(shared, "bucket").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    # one row per text that may have a partner, so that copies are compared once
    wanted = shared.select("node").distinct()
    (words.join(wanted, "node", "left_semi").groupBy("node").agg(F.first("words").alias("words"))
     .write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    links = _confirm(shared.where("a <> node").select("a", F.col("node").alias("b")), words).checkpoint()
    classes = connected_components(links)

    # texts of one bucket that are still in different classes meet each other: first with
    # one member of the bucket's largest class, another in each round, then with all others
    # that could be similar
    for seed in range(ROUNDS + 1):
        placed = (shared.where("n > 2").join(classes, "node", "left")
                  .select("bucket", "node", "a", F.coalesce("label", "node").alias("label")))
        sizes = placed.groupBy("bucket", "label").agg(
            F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node", F.lit(seed)), "node"))["node"].alias("one"))
        main = (sizes.groupBy("bucket").agg(F.max(F.struct("n", "label", "one")).alias("m"), F.count("*").alias("labels"))
                .where("labels > 1").select("bucket", F.col("m.label").alias("main"), "m.one"))
        placed = placed.join(main, "bucket")
        if seed < ROUNDS:
            rest = placed.where("label <> main").select(F.col("one").alias("x"), F.col("node").alias("y"))
        else:
            placed.write.parquet(f"{folder}/placed")
            rest = _possible_pairs(spark.read.parquet(f"{folder}/placed"), words, folder)
        more = _confirm(rest.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")), words).checkpoint()
        if not more.isEmpty():
            links = links.unionByName(more)
            classes = connected_components(links)
    return classes.select("node", F.col("label").alias("class"))


def label_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with `_node` (identity of the text) and `_class` (identity of its class)."""
    classes = near_duplicate_classes(docs.select("text")).withColumnRenamed("node", "_node")
    return (docs.withColumn("_node", text_key("text")).join(classes, "_node", "left")
            .withColumn("_class", F.coalesce("class", "_node")).drop("class"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: `class_id`, the smallest doc_id among it and its near duplicates."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labelled = label_duplicates(docs).select("doc_id", "_class")
    ids = labelled.groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return labelled.join(ids, "_class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class, the one with the smallest doc_id."""
    first = Window.partitionBy("_class").orderBy(F.col("doc_id").asc_nulls_last(), "_node")
    marked = label_duplicates(docs.select("doc_id", "text", F.struct("*").alias("_row")))
    return marked.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("_row.*")
