"""Ranked lexical search: every document against a set of items, by exact scores.

Terms are runs of ASCII letters, digits and characters beyond ASCII, in lower case. Each task holds
a slice of the documents as posting lists of the items' terms, rarest terms first. A list is divided
geometrically: its documents join the most similar of a few of them, and every block keeps the
coordinatewise maximum of its documents' term scores. For an item these maxima bound the score of
every document of the block, as far as it was not met in the list of a rarer term; a block is skipped
only if that bound stays under the item's lowest score kept so far. All others are scored exactly.

Statistics cover all documents. Items are searched in sets of about ITEMS_PER_PASS, each with a pass
over the documents. NULL and empty texts have no terms and never rank; rows without an id are
counted, but can't be returned. Repeated documents rank one after the other. Repeated items count
once, and several texts of one item are searched together. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.storage import working_folder

TOP = 20
ITEMS_PER_PASS = 1000
SLICE = 4096     # documents whose posting lists are held at once
BLOCK = 256      # documents of a posting list per block, on average
SKETCH = 16      # dimensions in which documents are compared when a list is divided
SATURATION = 1_000_000_000
# Term characters keep their byte (A-Z in lower case), all others become spaces.
FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): the documents' lengths and their terms of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text)
                known = Counter(vocabulary[w] for w in words if w in vocabulary)
                found.extend(known.keys())
                counts.extend(known.values())
                sizes.append(len(words))
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Slice:
    """Term scores of some documents, by document and by term."""

    def __init__(self, docs: np.ndarray, owner: np.ndarray, term: np.ndarray, score: np.ndarray, n_terms: int):
        self.docs, self.term, self.score, self.n_terms = docs, term, score, n_terms
        self.first = np.searchsorted(owner, np.arange(len(docs) + 1))
        order = np.argsort(term, kind="stable")
        self.postings, self.list_first = owner[order], np.searchsorted(term[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, term, score)
        signs = np.random.default_rng(7).choice(np.array([-1.0, 1.0]), (n_terms, SKETCH))
        self.sketch = np.zeros((len(docs), SKETCH))
        np.add.at(self.sketch, owner, signs[term] * score[:, None])
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all term scores of `rows`, and for each its place in `rows`."""
        size = self.first[rows + 1] - self.first[rows]
        place = np.repeat(np.arange(len(rows)), size)
        return np.arange(len(place)) + np.repeat(self.first[rows] - np.cumsum(size) + size, size), place

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a term's list, the block of each, and the blocks' highest term scores."""
        rows = self.postings[self.list_first[term]:self.list_first[term + 1]]
        centres = rows[::BLOCK]
        block = np.argmax(self.sketch[rows] @ self.sketch[centres].T, axis=1)
        summary = np.zeros((len(centres), self.n_terms), np.int64)
        at, place = self.entries(rows)
        np.maximum.at(summary, (block[place], self.term[at]), self.score[at])
        return rows, block, summary


class Ranking:
    """The best documents of one item so far; `terms` are in list order, each with its count."""

    def __init__(self, item: Counter):
        self.terms = np.array(sorted(item), np.int64)
        self.counts = np.array([item[t] for t in self.terms], np.int64)
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    def needed(self, top: int) -> int:
        """The score that a document must reach to be of use."""
        return int(self.scores[-1]) if len(self.scores) == top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray, top: int) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[:top]
        self.scores, self.docs = scores[best], docs[best]


def search_slice(part: Slice, rankings: list[Ranking], top: int) -> int:
    """Bring the rankings up to date with the slice; return how many documents were scored."""
    asking: dict[int, list[tuple[int, int, int]]] = {}
    for q, ranking in enumerate(rankings):
        bounds = np.cumsum((part.highest[ranking.terms] * ranking.counts)[::-1])[::-1]
        for i, (term, bound) in enumerate(zip(ranking.terms.tolist(), bounds.tolist())):
            if part.highest[term]:
                asking.setdefault(term, []).append((q, i, bound))
    met = np.zeros((len(rankings), len(part.docs)), bool)
    weight, scored = np.zeros(part.n_terms, np.int64), 0
    for term in sorted(asking):
        waiting = [(q, i) for q, i, bound in asking[term] if bound >= rankings[q].needed(top)]
        if not waiting:
            continue
        rows, block, summary = part.blocks(term)
        for q, i in waiting:
            ranking = rankings[q]
            wanted = summary[:, ranking.terms[i:]] @ ranking.counts[i:] >= ranking.needed(top)
            chosen = rows[wanted[block] & ~met[q, rows]]
            if len(chosen):
                met[q, chosen] = True
                weight[ranking.terms] = ranking.counts
                at, place = part.entries(chosen)
                total = np.zeros(len(chosen), np.int64)
                np.add.at(total, place, part.score[at] * weight[part.term[at]])
                weight[ranking.terms] = 0
                ranking.add(total, part.docs[chosen], top)
                scored += len(chosen)
    return scored


def _search(index: DataFrame, items: list[Counter], place: np.ndarray, weights: np.ndarray,
            n_docs: int, n_terms: int, top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every task for each item.

    `place` gives every term of the vocabulary its place in list order, in which `items` and `weights` stand.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = [Ranking(item) for item in items]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                n = rows.column("n").to_numpy()
                found = rows.column("terms")
                owner = np.repeat(np.arange(len(n)), found.value_lengths().to_numpy())
                term = place[found.flatten().to_numpy()]
                tf = rows.column("counts").flatten().to_numpy().astype(np.int64)
                length = 100 - 25 + (25 * n * n_docs) // n_terms
                score = weights[term] * ((SATURATION * tf) // (1000 * tf + 12 * length[owner]))
                use = score > 0
                search_slice(Slice(rows.column("doc_id").to_numpy(), owner[use], term[use], score[use], len(weights)), rankings, top)
        item = np.repeat(np.arange(len(items)), [len(r.docs) for r in rankings])
        columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in ([r.docs for r in rankings], [r.scores for r in rankings])]
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), *map(pa.array, columns)], ["item", "doc_id", "score"])

    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _rank(docs: DataFrame, items: DataFrame, folder: str, top: int) -> DataFrame:
    """One pass over the documents for a bounded set of items."""
    spark = docs.sparkSession
    asked: dict[int, Counter] = {}
    for r in items.collect():
        asked.setdefault(r["item_id"], Counter()).update(terms(r["text"].encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
    _index(docs, vocabulary).write.parquet(folder)
    index = spark.read.parquet(folder)
    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["count"] for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for t, i in vocabulary.items()}
    rarest = sorted(vocabulary, key=lambda t: (-weights[t], t))
    place = np.empty(len(rarest), np.int64)
    place[[vocabulary[t] for t in rarest]] = np.arange(len(rarest))
    found = _search(index, [Counter({int(place[vocabulary[t]]): c for t, c in item.items()}) for item in asked.values()],
                    place, np.array([weights[t] for t in rarest], np.int64), n_docs, max(n_terms, 1), top)
    ids = spark.createDataFrame(list(enumerate(asked)), "item bigint, item_id bigint")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best rows of `docs(doc_id, text)` per item of `items(item_id, text)`."""
    items = items.where("text is not null").select("item_id", "text").distinct()
    passes = math.ceil(items.count() / ITEMS_PER_PASS)
    ranked = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for i in range(passes):
        with working_folder(docs.sparkSession, "search") as folder:
            part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
            ranked = ranked.unionByName(_rank(docs, part, folder, top).checkpoint())
    return ranked


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
