"""Ranked search against scores computed for every document in one process."""

import math
import random
import re
from collections import Counter

import numpy as np

from caudal.llm import search

DOCS = "doc_id bigint, text string, score string, item_id string"  # the last two names clash with the operator's own
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, top=20):
    docs = {i: Counter(_terms(t)) for i, t in enumerate(texts)}
    n, total = sum(1 for d in docs.values() if d), sum(sum(d.values()) for d in docs.values())
    held, rows = Counter(t for d in docs.values() for t in d), []
    for item, text in items:
        scores = Counter()
        for term in _terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            for i, d in docs.items():
                if term in d:
                    m = 75 + 25 * sum(d.values()) * n // total
                    scores[i] += weight * (10**9 * d[term] // (1000 * d[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


def _corpus(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(1, 6))) for _ in range(400)]
    return [" ".join(words[int(rng.paretovariate(0.6)) % 400] for _ in range(rng.randint(1, 80))) for _ in range(n)]


def _ranked(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    return sorted(map(tuple, search.rank_documents(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()))


def test_search_matches_exhaustive_scores(spark):
    texts = [None, "", "...", "Ünï-CODE ÀB x1y2 z KK", "same words", "same words", "long " * 50_000] + _corpus(700, 3)
    items = [(i, t) for i, t in enumerate(_corpus(30, 4))] + [(90, "same WORDS same"), (91, "Ünï K ÀB"), (92, ""), (93, "!?"), (94, "unseen")]
    assert _ranked(spark, texts, items) == _expected(texts, items)


def test_item_sets_and_null_texts(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_PER_PASS", 2)
    texts, items = _corpus(60, 5), list(enumerate(_corpus(7, 6)))
    assert _ranked(spark, texts, [*items, items[0], (50, None)]) == _expected(texts, items)


def test_empty_tables(spark):
    assert _ranked(spark, [], [(1, "a")]) == [] == _ranked(spark, ["a"], []) == _ranked(spark, [None], [(1, "a")])


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(1)
    n, n_terms = 4000, 60
    topic = rng.integers(0, 6, n)
    hit = rng.random((n, n_terms)) < np.where(np.arange(n_terms) // 10 == topic[:, None], 0.7, 0.02)
    hit[:, -1] = True  # one term that every document holds
    owner, term = np.nonzero(hit)
    score = rng.integers(1, 1000, len(owner))
    score[term == n_terms - 1] = 1
    part = search.Slice(np.arange(n), owner, term, score, n_terms)
    rankings = [search.Ranking(Counter(range(10 * t, 10 * t + 8)) + Counter([n_terms - 1])) for t in range(5)]
    scored = search.search_slice(part, rankings, 20)
    table = np.zeros((n, n_terms), np.int64)
    table[owner, term] = score
    for ranking in rankings:
        total = table[:, ranking.terms] @ ranking.counts
        best = np.lexsort((np.arange(n), -total))[:20]
        assert ranking.docs.tolist() == best.tolist() and ranking.scores.tolist() == total[best].tolist()
    assert scored < 0.6 * n * len(rankings)
