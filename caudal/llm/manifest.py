"""A Merkle manifest of a dataset: digests that prove each row's content against one root.

Rows are leaves, ordered by id within their tree (for example one tree per language). Each level
of a tree hashes runs of FAN_OUT neighbouring digests into one; a tree ends in its subroot, and the
subroots, ordered by tree, form the tree of the root.

An aligned block of BLOCK digests keeps each of its levels as one string of hex digests: parents are
hashes of fixed-width substrings, and what flanks a digest within its run are its siblings. The last
digests of all blocks are the leaves of the next round, until every tree has one digest left. No task
holds more than a block, and a tree may hold any share of the rows.

NULL values have a digest of their own; a NULL tree comes first. Rows of equal id are ordered by
digest, so repeated rows keep one result. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.storage import working_folder
from caudal.session import fresh_folder

FAN_OUT = 2
BLOCK_LEVELS = 9
BLOCK = FAN_OUT ** BLOCK_LEVELS
WIDTH = 64  # hex digits of a SHA-256 digest


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns: each is `-` if NULL, else its UTF-8 length, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings left and right of its path."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def _positions(leaves: DataFrame, folder: str) -> DataFrame:
    """`leaves(tree, id, digest, row)` with `pos`, their place in the tree, and `n`, its leaves.

    The sorted rows are stored with their place in the part that sorted them; the places
    in the tree follow from the sizes of the parts before.
    """
    order = ["tree", "id", "digest"]
    (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    stored = leaves.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    sizes = stored.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    sizes = sizes.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), "first",
                         F.sum("size").over(tree).alias("n"),
                         (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("before"))
    return (stored.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .select("tree", "n", (F.col("at") - F.col("first") + F.col("before")).alias("pos"), "digest", "row"))


def _parents(level: Column) -> Column:
    runs = F.ceil(F.length(level) / (WIDTH * FAN_OUT)).cast("int")
    digest = lambda i: F.sha2(F.substring(level, i * WIDTH * FAN_OUT + 1, F.lit(WIDTH * FAN_OUT)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), runs - 1), digest), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of `nodes(tree, n, pos, digest, row)` with the strings of all their levels."""
    member = F.struct("pos", "digest", "row")
    heights = F.array(*(F.lit(FAN_OUT ** h).cast("bigint") for h in range(BLOCK_LEVELS)))
    return (nodes.groupBy("tree", "n", F.floor(F.col("pos") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(member), lambda a, b: (a["pos"] - b["pos"]).cast("int")).alias("members"))
            .select("tree", "n", "block", F.transform("members", lambda m: m["row"]).alias("rows"),
                    F.aggregate(F.filter(heights, lambda h: h < F.col("n")),
                                F.array(F.array_join(F.transform("members", lambda m: m["digest"]), "").cast("binary")),
                                lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
                    .alias("levels")))


def _grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The stored blocks of every round, from the leaves up to one digest per tree."""
    rounds = []
    while True:
        path = f"{folder}/round={len(rounds)}"
        _blocks(nodes).write.parquet(path)
        blocks = nodes.sparkSession.read.parquet(path)
        rounds.append(blocks)
        if not blocks.where("block > 0").limit(1).count():
            return rounds
        nodes = blocks.select("tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("pos"),
                              F.element_at("levels", -1).cast("string").alias("digest"), F.lit(0).alias("row"))


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its path, from `above(tree, subroot, root, path)`, the paths of whole trees."""
    def sibling(level: Column, node: Column) -> Column:
        start = node - node % FAN_OUT
        cut = lambda a, b: F.substring(level, (a * WIDTH + 1).cast("int"), ((b - a) * WIDTH).cast("int")).cast("string")
        return F.struct(cut(start, node).alias("left"), cut(node + 1, start + FAN_OUT).alias("right"))

    above = above.withColumn("pos", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds):
        up = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), "subroot", "root", F.col("path").alias("_path"))
        inner = F.slice("levels", F.lit(1), F.size("levels") - 1)
        leaf = lambda row, i: F.struct(
            row.alias("row"), (F.col("block") * BLOCK + i).alias("pos"),
            F.substring(F.element_at("levels", 1), i * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"),
            F.concat(F.transform(inner, lambda level, h: sibling(level, F.floor(i / F.pow(F.lit(FAN_OUT), h)))),
                     F.col("_path")).alias("path"))
        above = (blocks.join(up, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_pos")))
                 .select("tree", "subroot", "root", F.inline(F.transform("rows", leaf))))
    return above


def prove_rows(leaves: DataFrame, store: str) -> DataFrame:
    """The proof of every row of `leaves(tree, id, digest, row)`; the manifest is kept in `store`.

    Columns: `tree`, `subroot`, `root`, `row` as it came, `pos` (place in the tree), `digest` and `path`
    (the siblings left and right, from the leaf to the root).
    """
    spark = leaves.sparkSession
    with working_folder(spark, "manifest-order") as folder:
        rounds = _grow(_positions(leaves, f"{folder}/leaves"), f"{store}/trees")
        subroots = rounds[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("id"),
                                     F.element_at("levels", -1).cast("string").alias("digest"), F.struct("tree").alias("row"))
        forest = _grow(_positions(subroots, f"{folder}/subroots"), f"{store}/forest")
    root = F.element_at("levels", -1).cast("string")
    empty = F.array().cast("array<struct<left:string,right:string>>")
    top = forest[-1].select("tree", F.lit("").alias("subroot"), root.alias("root"), empty.alias("path"))
    trees = _paths(forest, top).select("row.tree", F.col("digest").alias("subroot"), "root", "path")
    return _paths(rounds, trees)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, one tree per language, and a check of a copy in which some lengths differ."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = {"n_chars": F.col("n_chars") + 1}
    differs = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("id"), row_digest([F.col(c) for c in fields]).alias("digest"),
        F.struct("doc_id", F.when(differs, row_digest([altered.get(c, F.col(c)) for c in fields])).alias("copy")).alias("row"))
    proven = prove_rows(leaves, fresh_folder(spark, "manifest"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("row.copy", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
