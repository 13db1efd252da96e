"""Personal data: patterns propose spans, checksums confirm them, nearby words score them.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers stand on their pattern and check alone. Two further kinds are added:
`iban` needs a valid mod-97 checksum, and `phone_local` (a number without a
country prefix) needs a telephone word shortly before it or before the list it is in.

Every span has a score: the usual one of its kind, raised by a word that fits the kind
shortly before it, or else lowered by a word that speaks against it. The basic kinds are
kept at any score, the further kinds from `MIN_SCORE` on. Only DataFrame functions run,
row by row, without a shuffle.

Matches are found by putting a private-use mark around each and splitting there;
such marks in the text are first replaced by another character, so positions
(code points, end exclusive) stay those of the text. NULL text is empty and has
no span. Patterns use possessive repetition, so long runs take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK, OTHER = "\ue000", "\ue001"
_LOCAL = "A-Za-z0-9._%+-"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# kind: (pattern of a proposed span, text that must occur for a match to be possible)
PATTERNS = {
    "email": (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    # the whole run of digits must hold 13 to 19 of them
    "card": (r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", ""),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", ""),
    "phone_local": (r"(?<![0-9+().-])(?<![0-9+().-] )\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![ .-]?[0-9])", ""),
}
BASE_KINDS = ("email", "ip", "card", "phone")
_PHONE = "tel|phone|mobile|call|fax|telefon|tel[eé]fono|t[eé]l[eé]phone"
_NUMBERED = "order|invoice|isbn|serial|version|part|ref|reference|ticket"

# kind: (usual score, words that raise it, words that lower it)
CONTEXT = {
    "email": (0.9, "e-?mail|mail|contact|write", "example|package"),
    "ip": (0.6, "ip|address|host|server|client|from", "version|release|section|chapter"),
    "card": (0.7, "card|visa|mastercard|amex|credit|debit|payment", _NUMBERED),
    "phone": (0.7, _PHONE, _NUMBERED),
    "iban": (0.9, "iban|account|bank|konto|cuenta|compte", _NUMBERED),
    "phone_local": (0.3, _PHONE, _NUMBERED),
}
SHIFT, MIN_SCORE = 0.3, 0.5
# what stands between the members of a list, which share the words before it
BETWEEN = r"(?i)^[ \t]*[,;/|&]?[ \t]*(?:and|or|und|oder|y|o|et|ou)?[ \t]*$"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _mod97(s: Column) -> Column:
    """Remainder of an IBAN by 97, its first four characters moved to the end and letters as 10 to 35."""
    plain = F.replace(s, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
        (F.when(F.ascii(c) >= 65, a * 100).otherwise(a * 10) + value(c)) % 97))


def _confirmed(kind: str, s: Column) -> Column:
    if kind == "ip":
        return s.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(s))
    if kind == "phone":
        return F.length(_digits(s)).between(9, 15)
    if kind == "iban":
        return _mod97(s) == 1
    return F.lit(True)


def _score(kind: str, before: Column) -> Column:
    usual, fitting, against = CONTEXT[kind]
    near = lambda words: before.rlike(rf"(?iu)\b(?:{words})\b[^\n]{{0,20}}$")
    return (F.when(near(fitting), round(min(usual + SHIFT, 1.0), 2))
            .when(near(against), round(max(usual - SHIFT, 0.0), 2)).otherwise(usual))


def _spans(kind: str, text: Column) -> Column:
    """Array of (kind, start, end, score) of the confirmed matches of one kind."""
    pattern, needs = PATTERNS[kind]
    marked = F.split(F.regexp_replace(text, f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    kind_of = "array<struct<s:int,e:int,m:string,b:string>>"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("b"), F.lit("").alias("last"), F.lit(0).alias("i"),
                     F.array().cast(kind_of).alias("out"))

    def step(a: Column, part: Column) -> Column:
        end = a["at"] + F.length(part)
        match = a["i"] % 2 == 1
        found = F.struct(a["at"].alias("s"), end.alias("e"), part.alias("m"), a["b"].alias("b"))
        # the text before the next match; a match joins it with the part that follows
        before = F.when(match | ((a["i"] > 0) & part.rlike(BETWEEN)), a["b"]).otherwise(
            F.substring(F.concat(a["b"], a["last"], part), -40, 40))
        return F.struct(end.alias("at"), before.alias("b"), F.when(match, part).otherwise("").alias("last"),
                        (a["i"] + 1).alias("i"),
                        F.when(match, F.concat(a["out"], F.array(found))).otherwise(a["out"]).alias("out"))

    found = F.aggregate(marked, start, step, lambda a: a["out"])
    good = F.transform(F.filter(found, lambda x: _confirmed(kind, x["m"])), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["s"].alias("start"), x["e"].alias("end"), _score(kind, x["b"]).alias("score")))
    if kind not in BASE_KINDS:
        good = F.filter(good, lambda x: x["score"] >= MIN_SCORE)
    possible = text.contains(needs) if needs else text.rlike("[0-9][ -]?[0-9]")
    return F.when(possible, good).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`: array of (kind, start, end, score) by kind, then start."""
    text = F.replace(F.coalesce("text", F.lit("")), F.lit(MARK), F.lit(OTHER))
    df = docs.withColumns({f"_{k}": _spans(k, text) for k in PATTERNS})
    return df.withColumn("spans", F.concat(*(F.col(f"_{k}") for k in PATTERNS))).drop(
        *(f"_{k}" for k in PATTERNS))


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(ordered, zero, lambda a, x: F.when(x["start"] < a["at"], F.struct(
        F.greatest(a["at"], x["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
            x["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]),
                                           F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("out"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans per kind, all spans and their scores as text, and a digest of the basic ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    joined = lambda xs: F.concat_ws(",", F.transform(
        xs, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("bigint").alias(f"n_{k}")
    return found.select("doc_id", *(count(k) for k in BASE_KINDS),
                        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))), 256)
                        .alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.concat_ws(",", F.transform("spans", lambda x: x["score"].cast("string"))).alias("scores"))


def redact_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind; clean texts stay as they are."""
    found = find_personal_data(docs.select("text", F.struct("*").alias("_row")))
    cleaned = found.select("_row", redact(F.col("text"), F.col("spans")).alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast("bigint")}
    return cleaned.select(*(new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns))
