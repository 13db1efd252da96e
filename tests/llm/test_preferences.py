"""The preference classifier: accuracy on documents held out of learning, and odd rows."""

import random

import pytest

from caudal.llm import preferences

DOCS = "doc_id bigint, text string, score string, row string"  # the last two names clash with the operator's own


def _text(good, seed):
    """Made-up prose, or the same with its words repeated or broken up by symbols."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 120))]
    if not good:
        words = [w + "$#" for w in words] if seed % 4 < 2 else [w for w in words for _ in range(5)]
    return " ".join(words)


def _scores(spark, texts, labels):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    got = preferences.quality_scores(docs, spark.createDataFrame(labels, "doc_id bigint, good int"))
    assert got.columns == ["doc_id", "score"]
    return {r.doc_id: r.score for r in got.collect()}


def test_held_out_accuracy_and_odd_rows(spark):
    good = [seed % 3 > 0 for seed in range(300)]
    texts = [_text(g, seed) for seed, g in enumerate(good)] + [None, "", "é ▁ \x00", "a " * 60_000, "twice", "twice"]
    scores = _scores(spark, texts, [(i, int(g)) for i, g in enumerate(good[:200])] + [(201, None), (300, 0), (9999, 1)])
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == good[i] for i in range(200, 300)) >= 95
    assert scores[300] == scores[301] and scores[304] == scores[305]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 0)], [(0, None)]])
def test_without_both_labels_nothing_is_judged(spark, labels):
    assert _scores(spark, ["a", "b"], labels) == {0: 0.5, 1: 0.5}


def test_empty_table(spark):
    assert _scores(spark, [], [(1, 1)]) == {}


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    seen, pairs = [], preferences.preference_pairs
    monkeypatch.setattr(preferences, "preference_pairs", lambda rows, *n: seen.append((rows.count(), *n)) or pairs(rows, *n))
    docs = spark.range(20_100).selectExpr("id as doc_id", "if(id % 3 = 0, '# #', 'some words') as text")
    preferences.learn_preferences(docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) as good"))
    assert seen == [(20_100, 13_400, 6_700)]


def test_pairs_use_every_document_and_quantiles_are_exact(spark):
    rows = spark.range(900).selectExpr("named_struct('doc_id', id, 'good', int(id % 3 > 0)) as row", "array(double(id)) as x")
    met = preferences.preference_pairs(rows, 600, 300)
    assert met.count() == preferences.PAIRS * 600 and met.where("label = 1").count() == preferences.PAIRS * 300
    values = spark.range(5_000).selectExpr("double(id * id % 4999) as s")
    for share in (0.0, 0.013, 0.5, 1.0):
        assert preferences.quantile(values, share, 5_000) == pytest.approx(values.selectExpr(f"percentile(s, {share})").first()[0])
