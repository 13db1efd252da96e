"""Connected components by alternating large-star and small-star steps.

Each step regroups the edges around every node's smallest neighbour, so labels
travel along stars instead of one edge per round and even a long chain settles
in about log(n) rounds. Steps are grouped aggregations and joins: hubs reduce
map-side, and the edge table is checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.join(smallest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    ends = F.array(F.struct("u", F.col("m").alias("v")),
                   F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return (links.join(smallest, "u").select(F.explode(ends).alias("e")).select("e.*")
            .where("u <> v").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node in `edges(a, b)`; the label is the component's smallest node.

    Rows with a NULL end and loops add no link. An empty edge table gives no rows.
    """
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    heads = links.select(F.col("v").alias("node")).distinct()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(heads.withColumn("label", F.col("node"))))


def field_operator_components(unified: DataFrame) -> DataFrame:
    """One row per field: its component (smallest field) and the component's field and operator counts."""
    # one pass over the production rows: distinct (field, operator) pairs, stored
    pairs = (unified.where(F.col("campo").isNotNull()).select("campo", "operador")
             .distinct().checkpoint())
    edges = pairs.where(F.col("operador").isNotNull())
    field = F.concat(F.lit("0"), "campo")  # fields sort before operators, so a field labels each component
    labels = connected_components(edges.select(field.alias("a"), F.concat(F.lit("1"), "operador").alias("b")))
    labels = (pairs.select("campo").distinct()
              .join(labels.select(F.expr("substring(node, 2)").alias("campo"),
                                  F.expr("substring(label, 2)").alias("label"))
                    .where(F.col("node").startswith("0")), "campo", "left")
              .select("campo", F.coalesce("label", "campo").alias("label")))
    field_counts = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("fields"))
    op_counts = (edges.join(labels, "campo").select("label", "operador").distinct()
                 .groupBy("label").agg(F.count("*").cast("bigint").alias("operators")))
    return (labels.join(field_counts, "label").join(op_counts, "label", "left")
            .select("campo", F.col("label").alias("component"), "fields",
                    F.coalesce("operators", F.lit(0)).cast("bigint").alias("operators")))
