"""Chat formatting by perspective: each participant in turn is the assistant.

For every participant of a conversation the whole dialogue is rendered with that speaker
as the assistant and the others as named users, and the spans to learn from (the speaker's
own words) are listed. System turns stay instructions.

Conversations with turn numbers from PART_TURNS on come in numbered parts, so that no group
grows with the data; each later part opens with the instructions in force, which are the last
system turn before it. Marks of the format inside a turn or a name are broken up by a space
(`<|im_end|>` becomes `< |im_end|>`), so no speaker can forge a turn.

Exact repeats of a turn count once. NULL text is empty, a NULL role is the speaker
`unknown`, a NULL turn sorts first, in part 0. A conversation of system turns only has no
participant and gives no row. Turns with the same number are ordered by speaker and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_TURNS = 256


def _plain(text: Column) -> Column:
    """Text without marks of the format."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _instructions(said: DataFrame) -> DataFrame:
    """The last system turn before each part of a conversation but its first, as a turn of that part."""
    parts = said.groupBy("conv_id", "part").agg(
        F.max(F.when(F.col("role") == "system", F.struct("turn", "text"))).alias("last"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("last", F.last("last", ignorenulls=True).over(before)).where("last IS NOT NULL")
            .select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("system").alias("role"),
                    F.col("last.text").alias("text"), "part"))


def render_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, perspective, part, text, learn) from `turns(conv_id, turn, role, text)`.

    `learn` is an array of (start, end) code points of the rendered text, end exclusive.
    """
    said = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                        _plain(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    people = said.where("role <> 'system'").select("conv_id", F.col("role").alias("perspective")).distinct()
    said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)))
    said = said.unionByName(_instructions(said))
    own = F.col("role") == F.col("perspective")
    name = F.regexp_replace(_plain(F.col("role")), "[\r\n]+", " ")
    head = F.when(F.col("role") == "system", "<|im_start|>system\n").when(own, "<|im_start|>assistant\n").otherwise(
        F.concat(F.lit("<|im_start|>user name="), name, F.lit("\n")))
    parts = (said.join(people, "conv_id")
             .groupBy("conv_id", "perspective", "part")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text", head.alias("head"), own.alias("own")))).alias("said")))
    tail = "<|im_end|>\n"
    spans = F.aggregate(
        "said", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out")),
        lambda a, s: F.struct(
            (a["at"] + F.length(s["head"]) + F.length(s["text"]) + len(tail)).alias("at"),
            F.when(s["own"], F.concat(a["out"], F.array(F.struct(
                (a["at"] + F.length(s["head"])).alias("start"),
                (a["at"] + F.length(s["head"]) + F.length(s["text"])).alias("end"))))).otherwise(a["out"]).alias("out")),
        lambda a: a["out"])
    text = F.concat_ws("", F.transform("said", lambda s: F.concat(s["head"], s["text"], F.lit(tail))))
    return parts.select("conv_id", "perspective", "part", text.alias("text"), spans.alias("learn"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its participants."""
    return render_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
