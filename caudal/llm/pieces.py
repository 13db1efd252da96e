"""SentencePiece encoding with the best segmentations of a text, and decoding.

The pieces of a text form a lattice. A forward Viterbi pass gives the best score of every
prefix; an A* search from the end uses these scores as its exact heuristic, so complete
segmentations leave the queue best first. The N best pass each position with its N best
ends only, so the search takes linear time too.

A text is cut into words, each with all spaces before it, only if no piece of the model goes
on from a word into a space. The forward pass of a word also tells how much its second best
segmentation loses. The N best of a text change only the N - 1 words that lose least, so only
these are searched from the end.

The score of a segmentation is the sum of its pieces' log-probabilities, taken from how often
the model's own encoding of the whole corpus uses each piece: the scores stored in a model
built by merges are mere ranks, whose sums mean nothing. Characters without a piece fall back
to their bytes. Decoding gives the text back exactly. NULL and empty texts have one
segmentation, without pieces. Repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LITERAL = "\ufdd0"  # stands for a SPACE mark found in the text, which is encoded as bytes
END = "\ufdd1"  # part of no piece
BEST = 2
CACHED_WORDS = 500_000
CACHED_LENGTH = 64  # longer words rarely come again


class PieceLattice:
    """N-best segmentation with the pieces of a SentencePiece model.

    `counts` says how often each piece id is used; without it the model's own scores apply.
    """

    def __init__(self, path: str, best: int = BEST, counts: Sequence[int] | None = None):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
        ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if counts is None:
            self.scores = [model.get_score(i) for i in ids]
            unknown = min(self.scores) - 10
            for i in self.bytes.values():
                self.scores[i] = unknown
        else:
            total = math.log(sum(counts) + len(ids))
            self.scores = [math.log(n + 1) - total for n in counts]
        self.raw = [b"" if special(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for b, i in self.bytes.items():
            self.raw[i] = bytes([b])
        self.raw = pa.array(self.raw, pa.binary())
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.longest = max(map(len, self.ids))
        # score and 32-bit id of every piece, and of every beginning of one, which has no id
        self.begins = {piece[:n]: (0.0, b"") for piece in self.ids for n in range(2, len(piece))}
        self.begins |= {piece[0]: self._fallback(piece[0]) for piece in self.ids}
        self.begins |= {piece: (self.scores[i], np.int32(i).tobytes()) for piece, i in self.ids.items()}
        self.best = best
        self.first: dict[str, tuple[float, float, bytes]] = {}
        self.known: dict[str, list[tuple[float, bytes]]] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the spaces before it."""
        return self.words.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE))

    def _fallback(self, char: str) -> tuple[float, bytes]:
        """Score and ids of a character's bytes."""
        raw = [self.bytes[b] for b in char.replace(LITERAL, SPACE).encode()]
        return sum([self.scores[i] for i in raw]), np.array(raw, np.int32).tobytes()

    def _edges(self, word: str) -> list[list[tuple[int, float, list[int]]]]:
        """Per end position, the pieces that end there: start, score, ids."""
        edges = []
        get, scores = self.ids.get, self.scores
        for end in range(1, len(word) + 1):
            here = [(start, scores[i], [i]) for start in range(max(0, end - self.longest), end)
                    if (i := get(word[start:end])) is not None]
            if not here or here[-1][0] != end - 1:
                score, raw = self._fallback(word[end - 1])
                here.append((end - 1, score, np.frombuffer(raw, np.int32).tolist()))
            edges.append(here)
        return edges

    def _forward(self, word: str) -> tuple[float, float, bytes]:
        """Best score of a word, what its second best segmentation loses, and the best ids.

        A second segmentation leaves the best one at some position, so it loses at least the
        difference between the two best ways to reach a position on the best path.
        """
        size, get, closed = len(word), self.begins.get, word + END
        top, second = [-math.inf] * (size + 1), [-math.inf] * (size + 1)
        came: list = [None] * (size + 1)
        top[0] = 0.0
        for start, char in enumerate(word):
            so_far, end = top[start], start + 1
            here = get(char) or self._fallback(char)
            while here:
                gain, ids = here
                if ids:
                    score = so_far + gain
                    if score > top[end]:
                        second[end], top[end], came[end] = top[end], score, (start, ids)
                    elif score > second[end]:
                        second[end] = score
                end += 1
                here = get(closed[start:end])
        at, loss, parts = size, math.inf, []
        while at:
            if top[at] - second[at] < loss:
                loss = top[at] - second[at]
            at, ids = came[at]
            parts.append(ids)
        parts.reverse()
        found = top[size], loss, b"".join(parts)
        if size <= CACHED_LENGTH:
            if len(self.first) >= CACHED_WORDS:
                self.first.clear()
            self.first[word] = found
        return found

    def segment(self, word: str) -> list[tuple[float, bytes]]:
        """The best segmentations of one word, best first: score and 32-bit ids."""
        if word in self.known:
            return self.known[word]
        edges, forward = self._edges(word), [0.0]
        for here in edges:
            forward.append(max([forward[start] + score for start, score, _ in here]))
        order, found, passed = count(1), [], [0] * (len(word) + 1)
        # of equal scores the one nearest to the start goes first
        queue = [(-forward[-1], len(word), 0, 0.0, None)]
        while queue and len(found) < self.best:
            _, at, _, score, path = heapq.heappop(queue)
            if passed[at] == self.best:
                continue
            passed[at] += 1
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((score, np.array(ids, np.int32).tobytes()))
                continue
            for start, gain, ids in edges[at - 1]:
                heapq.heappush(queue, (-(forward[start] + score + gain), start, next(order), score + gain, (ids, path)))
        if len(word) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of a text: (score, ids), best first."""
        if not text:
            return [(0.0, np.zeros(0, np.int32))]
        words = self.split(text)
        known, forward = self.first.get, self._forward
        scores, losses, parts = zip(*[known(w) or forward(w) for w in words])
        cheap = heapq.nsmallest(self.best - 1, range(len(words)), key=losses.__getitem__)
        found = {i: self.segment(words[i]) for i in cheap}
        plans = [(0.0, ())]
        for i, ways in found.items():
            plans = heapq.nsmallest(self.best, (
                (loss + ways[0][0] - score, (*change, (i, ids)))
                for loss, change in plans for score, ids in ways), key=lambda plan: plan[0])
        total, out = math.fsum(scores), []
        for loss, change in plans:
            chosen = list(parts)
            for i, ids in change:
                chosen[i] = ids
            out.append((total - loss, np.frombuffer(b"".join(chosen), np.int32)))
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text of a segmentation."""
        raw = self.raw.take(pa.array(np.asarray(ids, np.int32)))
        return pc.binary_join(pa.ListArray.from_arrays([0, len(raw)], raw), b"")[0].as_py().decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _lattice(path: str, best: int, counts: tuple[int, ...]) -> PieceLattice:
    """One lattice for all tasks of a worker, which keeps the words that it knows."""
    return PieceLattice(path, best, counts)


def count_pieces(docs: DataFrame, model_path: str) -> list[int]:
    """How often the model's own encoding of all texts uses each piece, by piece id.

    Each task encodes its distinct words once and sends one row per piece at most.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(model_path)
        size, seen = lattice.model.get_piece_size(), Counter()
        total = np.zeros(size, np.int64)

        def add() -> None:
            found = lattice.model.encode([w[1:].replace(SPACE, " ") for w in seen], num_threads=1)
            times = np.repeat(np.fromiter(seen.values(), np.int64), [len(ids) for ids in found])
            np.add.at(total, np.fromiter(chain.from_iterable(found), np.int64), times)
            seen.clear()

        for batch in batches:
            for text in batch.column("text"):
                seen.update(lattice.split(text.as_py() or ""))
                if len(seen) >= CACHED_WORDS:
                    add()
        add()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["piece", "n"])

    found = docs.select("text").mapInArrow(counted, "piece int, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    used = dict(found.collect())  # one row per piece of the vocabulary at most
    return [used.get(i, 0) for i in range(PieceLattice(model_path).model.get_piece_size())]


def encode_documents(docs: DataFrame, model_path: str, best: int = BEST) -> DataFrame:
    """(doc_id, rank, score, ids, round_trip) of the best segmentations of `docs(doc_id, text)`."""
    counts = tuple(count_pieces(docs, model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model_path, best, counts)
        for whole in batches:
            for begin in range(0, len(whole), 500):
                batch = whole.slice(begin, 500)
                rows = [(d, rank, score, ids, lattice.decode(ids) == (text or ""))
                        for d, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for rank, (score, ids) in enumerate(lattice.encode(text or ""), 1)]
                columns = list(zip(*rows)) or [()] * 5
                kinds = [pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int32()), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "rank", "score", "ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, rank int, score double, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Best segmentations of every document: score, number of pieces and a digest of their ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return found.select("doc_id", "rank", "score", F.size("ids").cast("bigint").alias("n_pieces"),
                        F.xxhash64("ids").alias("ids_hash"), "round_trip")
