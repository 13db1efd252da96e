"""The Merkle manifest against a plain tree built in one process."""

import hashlib

from pyspark.sql import functions as F

from caudal.llm import manifest
from caudal.session import fresh_folder


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root of a list of digests, and every leaf's siblings from the bottom up."""
    siblings, place = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, p in enumerate(place):
            if p ^ 1 < len(leaves):
                siblings[i].append(leaves[p ^ 1])
        place = [p // 2 for p in place]
        leaves = [_hash("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0], siblings


def _prove(spark, rows):
    leaves = spark.createDataFrame(rows, "tree string, id bigint, text string").select(
        "tree", "id", manifest.row_digest([F.col("id"), F.col("text")]).alias("digest"), F.struct("id", "text").alias("row"))
    return manifest.prove_rows(leaves, fresh_folder(spark, "manifest-test"))


def _expected(rows):
    digest = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for tree, i, text in rows:
        trees.setdefault(tree, []).append((i is not None, i or 0, _hash(digest(i) + digest(text))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    grown = {t: _tree([d for *_, d in sorted(trees[t])]) for t in names}
    root, above = _tree([grown[t][0] for t in names])
    return root, {t: {(d, "".join(s + above[k])) for (*_, d), s in zip(sorted(trees[t]), grown[t][1])}
                  for k, t in enumerate(names)}


def test_proofs_match_a_plain_tree(spark):
    # one tree of more than two blocks, one of exactly one block, single leaves, nulls, ties and a very long text
    rows = [("en", i, f"text {i}") for i in range(2 * manifest.BLOCK + 1)]
    rows += [("Ä", 3 * i, None) for i in range(manifest.BLOCK)] + [(None, 5, "é" * 100_000), ("", None, "")]
    rows += [("b", 7, "same"), ("b", 7, "same"), ("b", 7, "other"), ("b", None, None)]
    root, proofs = _expected(rows)
    got = _prove(spark, rows).withColumn("folded", manifest.fold(F.col("digest"), F.col("path"))).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root} == {r.folded for r in got}
    for tree, expected in proofs.items():
        assert {(r.digest, "".join(s.left + s.right for s in r.path)) for r in got if r.tree == tree} == expected


def test_a_changed_row_does_not_fold_to_the_root(spark):
    row = _prove(spark, [("a", i, "x") for i in range(5)]).withColumn(
        "folded", manifest.fold(manifest.row_digest([F.col("row.id"), F.lit("y")]), F.col("path"))).collect()
    assert all(r.folded != r.root for r in row)


def test_empty_table_and_single_row(spark):
    assert _prove(spark, []).count() == 0
    only = _prove(spark, [(None, None, None)]).first()
    assert only.digest == only.subroot == only.root == _hash("--") and only.path == []


def test_registered_columns(spark, tmp_path):
    spark.createDataFrame([(i, "t", None, "s", 1 if i % 2 else None, 0.5) for i in range(40)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint, digest double"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = got.collect()
    altered = {r.doc_id for r in spark.range(40).where("crc32(cast(id as string)) % 7 = 0 and id % 2 = 1")
               .withColumnRenamed("id", "doc_id").collect()}
    assert altered and {r.doc_id for r in rows if not r.verified} == altered
