"""Licence scans: lines and runs of words compared with licence notices and full licence texts.

A passage and a notice are normalised to lower-case words and compared by the Dice
coefficient of their sets of word pairs. A coefficient of `c` is impossible when one set is
over (2 - c) / c times as large as the other, so most notices are ruled out by size alone.
Each line is compared as a whole, and so is every run of as many successive words as the notice
has, wherever it starts: wrapped texts and notices inside a paragraph are found too.
One pass over the word pairs of a text finds those of any notice, and only notices that share enough
of them are compared. The notices are few and fixed, so they are constants of the plan: each document is judged
where it lies, without a shuffle, by DataFrame functions only.

NULL and empty texts match nothing; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.7

# Usual notices by SPDX identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-3-Clause": ("Released under the 3-Clause BSD License.",
                     "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC0-1.0": ("Released under CC0 1.0 Universal.",),
}


# The section in which the Affero licence differs from the GNU General Public License, version 3.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports
such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by
version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with
a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
resulting work. The terms of this License will continue to apply to the part which is the covered work, but the
work with which it is combined will remain governed by version 3 of the GNU General Public License. """


def _affero(gpl: str) -> str:
    """The Affero licence from the text of the GNU General Public License, version 3."""
    gpl = re.sub(r"(?i)gnu general public license", "GNU Affero General Public License", " ".join(gpl.split()))
    return gpl[:gpl.index("13. Use with")] + AFFERO_SECTION + gpl[gpl.index("14. Revised Versions"):]


for _path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
    NOTICES[_path.stem] = (*NOTICES.get(_path.stem, ()), _path.read_text())

NOTICES["AGPL-3.0"] = ("This work is licensed under the GNU Affero General Public License, version 3.",
                       _affero(NOTICES["GPL-3.0"][-1]))

LONG = 60  # pairs from which a notice is looked for by size, not by its words


def _words(text: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()


def _pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({" ".join(p) for p in zip(words, words[1:])})


def _signs(pairs: list[str], least: float) -> set[str]:
    """Words of which every passage with `least` of the pairs holds one; long words are rare, so they come first."""
    signs, left = set(), [p.split() for p in pairs]
    for word in sorted({w for p in left for w in p}, key=lambda w: (-len(w), w)):
        if len(left) < least:
            break
        signs.add(word)
        left = [p for p in left if word not in p]
    return signs


def _runs(pairs, own, m: int, size: int, min_dice: float):
    """Array of (dice, shared, at): the best runs of `size` successive `pairs` that match the notice `own` of `m` pairs.

    A pair counts in the runs that hold it but not its previous occurrence, so two events per
    pair, in order of the runs' starts, give the set sizes of all runs in one pass.
    """
    placed = F.array_sort(F.transform(pairs, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    before = F.concat(F.array(F.struct(F.lit("").alias("p"), F.lit(-1).alias("i"))), placed)

    def both(x, y):
        last = F.when(x["p"] == y["p"], y["i"]).otherwise(-1)
        hit = F.array_contains(own, x["p"]).cast("int")
        return F.array(F.struct((F.greatest(last, x["i"] - size) + 1).alias("at"), F.lit(1).alias("n"), hit.alias("h")),
                       F.struct((x["i"] + 1).alias("at"), F.lit(-1).alias("n"), (-hit).alias("h")))

    events = F.array_sort(F.flatten(F.zip_with(placed, F.slice(before, F.lit(1), F.size(placed)), both)))
    run = "struct<dice:double,shared:int,at:int>"
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("h"),
                     F.lit(None).cast(run).alias("best"), F.array().cast(f"array<{run}>").alias("out"))

    def step(a, x):
        dice = 2.0 * a["h"] / (a["n"] + m)
        here = F.struct(dice.alias("dice"), a["h"].alias("shared"), (x["at"] - 1).alias("at"))
        good = (x["at"] > a["at"]) & (dice >= min_dice)
        apart = a["best"].isNotNull() & (x["at"] - 1 >= a["best"]["at"] + size)
        better = a["best"].isNull() | apart | (dice > a["best"]["dice"])
        return F.struct(x["at"].alias("at"), (a["n"] + x["n"]).alias("n"), (a["h"] + x["h"]).alias("h"),
                        F.when(good & better, here).otherwise(a["best"]).alias("best"),
                        F.when(good & apart, F.concat(a["out"], F.array(a["best"]))).otherwise(a["out"]).alias("out"))

    return F.aggregate(events, start, step, lambda a: F.when(a["best"].isNull(), a["out"]).otherwise(
        F.concat(a["out"], F.array(a["best"]))))


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """`docs` with `licenses`: array of (line, license, dice), the notices found and the lines they start in."""
    bound = (2 - min_dice) / min_dice
    known = [(name, p, len(_words(t)) - 1, F.split(F.lit("|".join(p)), "[|]"))
             for name, texts in notices.items() for t in texts if (p := _pairs(t))]
    sign = lambda ws: rf"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(ws))})(?![a-z0-9])"
    signs = set().union(*(_signs(p, len(p) / bound) for _, p, _, _ in known if len(p) < LONG))
    any_sign = sign(signs) if signs else "(?!)"
    longest = min((len(p) for _, p, _, _ in known if len(p) >= LONG), default=1 << 30) / bound
    words = lambda t: F.array_remove(F.split(F.lower(t), "[^a-z0-9]+"), "")
    successive = lambda w: F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b))
    text = F.coalesce("text", F.lit(""))
    # a passage of n pairs has 2 n characters at least
    possible = lambda t: t.rlike(any_sign) | (F.length(t) >= 2 * longest)
    df = docs.withColumn("_w", F.when(possible(text), words(text)).otherwise(F.array().cast("array<string>")))
    df = df.withColumn("_q", successive(F.col("_w")))

    # one pass finds the pairs of any notice; few texts hold enough of them for a match, as a whole or in a line
    pairs = sorted({pair for _, p, _, _ in known for pair in p})
    any_pair = ", ".join(f"'{pair}'" for pair in pairs) or "NULL"
    df = df.withColumn("_h", F.array_distinct(F.expr(f"filter(_q, x -> x IN ({any_pair}))")))
    df = df.withColumn("_c", F.array(*(
        (F.size("_h") >= len(p) / bound) & (F.size(F.array_intersect("_h", own)) >= len(p) / bound)
        for _, p, _, own in known)).cast("array<boolean>"))

    found = []
    for i, (name, p, size, own) in enumerate(known):
        found.append(F.when(F.col("_c")[i], F.transform(_runs(F.col("_q"), own, len(p), size, min_dice), lambda x: F.struct(
            (2 * x["shared"] - len(p)).alias("lead"), x["dice"].alias("dice"), F.lit(name).alias("license"), x["at"].alias("at"),
            (x["at"] + size).alias("end")))).otherwise(F.array().cast(
                "array<struct<lead:int,dice:double,license:string,at:int,end:int>>")))
    df = df.withColumn("_r", F.reverse(F.array_sort(F.concat(*found))))
    # of runs that overlap, the one stays whose notice has most pairs found beyond those missing
    none = F.array().cast("array<struct<lead:int,dice:double,license:string,at:int,end:int>>")
    df = df.withColumn("_r", F.aggregate("_r", none, lambda a, x: F.when(
        F.exists(a, lambda y: (x["at"] < y["end"]) & (y["at"] < x["end"])), a).otherwise(F.concat(a, F.array(x)))))

    lines = F.split(text, "\n")

    def line_of(at):
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("line"))
        return F.aggregate(lines, zero, lambda a, t: F.when(a["n"] > at, a).otherwise(F.struct(
            (a["n"] + F.size(words(t))).alias("n"), (a["line"] + 1).alias("line"))), lambda a: a["line"] - 1)

    df = df.withColumn("_r", F.transform("_r", lambda x: F.struct(
        line_of(x["at"]).alias("line"), x["license"].alias("license"), x["dice"].alias("dice"), line_of(x["end"] - 1).alias("last"))))

    marked = F.when(F.array_contains("_c", True), F.filter(
        F.transform(lines, lambda t, i: F.struct(i.alias("line"), t.alias("text"))), lambda x: possible(x["text"]))
    ).otherwise(F.array().cast("array<struct<line:int,text:string>>"))
    df = df.withColumn("_p", F.transform(marked, lambda x: F.struct(
        x["line"].alias("line"), F.array_distinct(successive(words(x["text"]))).alias("p"))))

    def dice(p, own, m):
        n = F.size(p)
        near = (n <= m * bound) & (n * bound >= m)
        return F.when(near, 2.0 * F.size(F.array_intersect(p, own)) / (n + m)).otherwise(0.0)

    best = lambda p: F.array_max(F.array(*(F.struct(dice(p, own, len(pairs)).alias("dice"), F.lit(name).alias("license"))
                                           for name, pairs, _, own in known)))
    judged = F.transform("_p", lambda x: F.struct(x["line"].alias("line"), best(x["p"]).alias("b")))
    whole = F.transform(F.filter(judged, lambda x: (x["b"]["dice"] >= min_dice) & ~F.exists(
        "_r", lambda r: x["line"].between(r["line"], r["last"]))),
                        lambda x: F.struct(x["line"], x["b"]["license"].alias("license"), x["b"]["dice"].alias("dice")))
    runs = F.transform("_r", lambda x: F.struct(x["line"], x["license"], x["dice"]))
    return df.withColumn("licenses", F.array_sort(F.concat(runs, whole))).drop("_w", "_q", "_h", "_c", "_r", "_p")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.size("licenses").alias("n_notices"), "licenses")
