"""Packing of tokenised documents into training windows by the sum-of-squares rule.

Each task packs its documents online: a document goes to the fill level whose choice
keeps the sum of squares of the counts of partly filled windows smallest. Long
documents first fill whole windows. At most `MAX_OPEN` windows stay open; beyond that,
and at the end, tokens are cut to fill gaps, so a task leaves at most one window that
is not full. Memory is bounded by the open windows, and a lost task packs its own
documents again in the same way.

NULL and empty texts hold only the closing id. Rows are packed one by one, repeated or
not. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

WINDOW = 2048
END_ID = 1
MAX_OPEN = 512
CHUNK = 1 << 23  # bytes of text that are encoded together
CACHED_PARTS = 500_000
TOKENIZER = "byte_bpe_50k.json"


def _take(values: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `picks` of `values` one after another, and where each ends; run i ends at `ends[i]`."""
    sizes = np.diff(ends, prepend=0)[picks]
    to = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(ends[picks] - to, sizes)], to


class WordTokenizer:
    """Ids of whole texts by a byte-level tokenizer, encoding each distinct part of a word once.

    The tokenizer never joins text across a single space that stands beside a visible
    character, nor a letter with a punctuation mark after it, so texts are cut there. Texts
    with other runs of white space or with added tokens are encoded whole. Parts of letters
    alone are one unit of the tokenizer: its model encodes them without a search for units.
    """

    _cut = "\x1f"
    _whole = r"[\s\x0b\x1c-\x1f\x{85}\pZ] ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)|\x1f"
    _letters = "A-Za-zÀ-ÖØ-öø-ɏ"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # the model has visible bytes as they are and the others as characters from 256 on
        visible = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
        self.chars = np.where(visible, np.arange(256), 255 + np.cumsum(~visible)).astype("<u4")
        self.chars[10] = 10
        self.known: dict[str, int] = {}
        self.known_ids = self._encode(pa.array([], pa.string()))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, and where those of each text end."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum([len(ids) for ids in found], dtype=np.int64)

    def _encode_letters(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for letters with one space before them or none."""
        if len(self.known) > CACHED_PARTS:
            self.known, self.known_ids = {}, self._encode(parts[:0])
        texts = parts.to_pylist()
        new = np.fromiter(map(self.known.get, texts, repeat(-1)), np.int64) < 0
        if new.any():
            fresh = parts.filter(pa.array(new))
            self.known.update(zip(fresh.to_pylist(), count(len(self.known))))
            lines = pc.binary_join(pa.ListArray.from_arrays([0, len(fresh)], fresh), "\n")[0].as_buffer()
            text = self.chars[np.frombuffer(lines, np.uint8)].tobytes().decode("utf-32-le")
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum(pc.binary_length(fresh).to_numpy(), dtype=np.int64)
            stops = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
            old, old_stops = self.known_ids
            self.known_ids = np.concatenate([old, ids]), np.concatenate([old_stops, stops + len(old)])
        return _take(*self.known_ids, np.fromiter(map(self.known.__getitem__, texts), np.int64))

    def _encode_parts(self, texts: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts cut at `_cut`; `encode` gets each distinct part once."""
        cut = pc.split_pattern(texts, self._cut)
        parts = cut.flatten().dictionary_encode()
        ids, to = _take(*encode(parts.dictionary), parts.indices.to_numpy())
        return ids, np.append(0, to)[np.cumsum(pc.list_value_length(cut).to_numpy(), dtype=np.int64)]

    def _either(self, texts: pa.Array, first: pa.Array, one: Callable, other: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The same with `one` where `first` holds and `other` elsewhere."""
        (a, a_ends), (b, b_ends) = one(texts.filter(first)), other(texts.filter(pc.invert(first)))
        place = np.argsort(~first.to_numpy(zero_copy_only=False), kind="stable")
        return _take(np.concatenate([a, b]), np.concatenate([a_ends, b_ends + len(a)]), np.argsort(place))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring_regex(words, rf"([{self._letters}])([!-/:-@\[-`{{-~])", rf"\1{self._cut}\2")
        return self._encode_parts(marked, lambda parts: self._either(
            parts, pc.match_substring_regex(parts, f"^ ?[{self._letters}]+$"), self._encode_letters, self._encode))

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text and the closing one."""
        texts, row = pc.fill_null(texts, ""), 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        while row < len(texts):
            to = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + CHUNK)))
            part, row = texts[row:to], to
            whole = pc.match_substring_regex(part, self._whole)
            for token in self.added:
                whole = pc.or_(whole, pc.match_substring(part, token))
            ids, stops = self._either(part, whole, self._encode, lambda rest: self._encode_parts(
                pc.replace_substring(rest, " ", f"{self._cut} "), self._encode_words))
            for a, b in zip(np.append(0, stops), stops):
                yield np.append(ids[a:b], np.uint32(END_ID))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, which keeps the parts that it knows."""
    return WordTokenizer(path)


class Packer:
    """Open windows by fill level; closed windows are appended to `done`."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open = window, max_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)
        self.done: list[list[tuple]] = []

    def _put(self, level: int, piece: tuple) -> None:
        pieces = [] if level == 0 else self.open[level].pop()
        if level:
            self.levels[level] -= 1
        pieces.append(piece)
        level += len(piece[2])
        if level == self.window:
            self.done.append(pieces)
        else:
            self.levels[level] += 1
            self.open[level].append(pieces)

    def add(self, doc: int, ids: np.ndarray, start: int = 0) -> None:
        """Place the ids of one document; `start` is the position of the first of them."""
        while len(ids) >= self.window:
            self.done.append([(doc, start, ids[:self.window])])
            start, ids = start + self.window, ids[self.window:]
        if not len(ids):
            return
        if self.levels.sum() >= self.max_open:
            self._fill(doc, ids, start)
            return
        size = len(ids)
        counts = self.levels[:self.window - size + 1]
        # growth of the sum of squares, halved: a window leaves level h for level h + size
        growth = (self.levels[size:] - counts + 1).astype(float)
        growth[0] -= 0.5
        growth[-1] = 0.5 - counts[-1] if size < self.window else 0
        growth[1:][counts[1:] == 0] = np.inf
        self._put(int(np.argmin(growth)), (doc, start, ids))

    def _fill(self, doc: int, ids: np.ndarray, start: int) -> None:
        """Cut the ids into the gaps of the fullest windows."""
        while len(ids):
            filled = np.flatnonzero(self.levels)
            level = int(filled[-1]) if len(filled) else 0
            n = min(self.window - level, len(ids))
            self._put(level, (doc, start, ids[:n]))
            start, ids = start + n, ids[n:]

    def finish(self) -> None:
        """Pour the emptiest windows into the gaps of the fullest until one is left."""
        while self.levels.sum() > 1:
            level = int(np.flatnonzero(self.levels)[0])
            self.levels[level] -= 1
            for doc, start, ids in self.open[level].pop():
                self._fill(doc, ids, start)
        self.done += [w for ws in self.open.values() for w in ws]
        self.open.clear()


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of `docs(doc_id, text)` and their place in a sequence of at most WINDOW ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_path), Packer()
        base, sequences, names = TaskContext.get().partitionId() << 40, 0, {}

        def closed() -> pa.RecordBatch:
            nonlocal sequences
            rows = []
            for pieces in packer.done:
                offset = 0
                for doc, start, ids in pieces:
                    rows.append((*names[doc], start, len(ids), zlib.crc32(ids.tobytes()), base + sequences, offset))
                    offset += len(ids)
                sequences += 1
            packer.done.clear()
            columns = list(zip(*rows)) or [()] * 7
            order = ["doc_id", "doc_tokens", "start", "length", "ids_crc32", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], order)

        count = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text"))):
                names[count] = (doc_id, len(ids))
                packer.add(count, ids)
                count += 1
            yield closed()
            live = {p[0] for ws in packer.open.values() for w in ws for p in w}
            names = {k: v for k, v in names.items() if k in live}
        packer.finish()
        yield closed()

    schema = ("doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids_crc32 bigint, "
              "sequence_id bigint, offset bigint")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with the tokenizer found in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Training windows of every document."""
    return pack_corpus(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
