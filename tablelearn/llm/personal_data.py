"""Finding and redacting personal data with column expressions only.

Regular expressions propose spans, checksums confirm them (Luhn for card
numbers, mod 97 for bank accounts, value ranges for addresses), and words near a
span move its score. Spans whose form or checksum proves them are kept whatever
stands around them; weaker forms need a matching word nearby.

The patterns use possessive repeats and start only where a run of their
characters starts, so they stay linear in the text and find the same leftmost,
non-overlapping matches as their plain forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
BASE_KINDS = KINDS[:4]

# Every pattern matches whole runs: \G also allows a start right after the match before.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Score of a confirmed span before its surroundings are read, and the words that raise it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|server|host|login",
    "card": "card|credit|debit|visa|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|tax id",
}
CONTEXT_CHARACTERS = 40
CONTEXT_GAIN = 0.4
ACCEPTED = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """Remainder of an account number with its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add)


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        # At most 255 whatever zeros lead; longer parts would not fit a number type.
        return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind in text order: kind, start, end, score."""
    pattern = F.lit(PATTERNS[kind])
    matches = F.regexp_extract_all(text, pattern, F.lit(0))

    def placed() -> Column:
        # What stands between the matches gives their places, in code points.
        pairs = F.arrays_zip(F.transform(F.split(text, PATTERNS[kind], -1), F.length).alias("gap"), matches.alias("match"))

        def step(found: Column, pair: Column) -> Column:
            start = found["at"] + pair["gap"]
            end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
            span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

        none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
        walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
        return F.filter(walked, lambda span: span["match"].isNotNull() & _confirmed(kind, span["match"]))

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
        near = F.lower(F.substring(text, first + 1, span["end"] - first + CONTEXT_CHARACTERS))
        score = F.least(F.lit(SCORES[kind]) + F.when(near.rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0), F.lit(1.0))
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    kept = F.filter(F.transform(placed(), scored), lambda span: span["score"] >= ACCEPTED)
    return F.when(F.size(matches) > 0, kept).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """Array of ``kind, start, end, score`` by kind and start; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(whole, kind) for kind in KINDS])


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = F.concat(between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        part = F.when(span["start"] >= done["at"], fresh).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["parts"], F.array(part)).alias("parts"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    whole = F.aggregate(by_start, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, 2147483647)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text; repeated rows are searched once
    each, null and empty texts have no spans, and other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), personal_spans(F.col("text")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and ``n_chars`` to match; null texts stay null."""
    found = docs.withColumn("__spans", personal_spans(F.col("text")))
    changed = F.size("__spans") > 0
    clean = found.withColumn("text", redacted(F.col("text"), F.col("__spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*[F.col(f"`{name}`") for name in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(of, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
