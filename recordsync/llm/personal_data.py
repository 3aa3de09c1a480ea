"""Find and mask personal data with column expressions only.

Regular expressions propose spans, checksums and value ranges confirm them (Luhn
for payment cards, mod 97 for bank accounts), and words just before a span raise
its score.  Kinds that a pattern and check settle stay whatever their score;
identity numbers, whose pattern is weak, need a word that speaks for them.

Patterns use possessive quantifiers and start only where a run of their
characters starts, so that very long runs take linear time and no stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.sources.tables import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    words: str  # before a span, they speak for this kind
    score: float
    raised: float = 0.3


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"mail|contact|write", 0.7),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"card|visa|credit|karte|carte|tarjeta", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|call|tel|fax|mobile", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", r"iban|account|konto|compte|cuenta", 0.7),
    Kind("id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"\bssn\b|social security|tax|passport|identity", 0.3),
)
#: Kinds that stay on their pattern and check alone.
BASE = ("email", "ip", "card", "phone")


def _luhn(digits: Column) -> Column:
    """True when the digits, doubled at every second place from the right, add up to a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def _mod_97(account: Column) -> Column:
    """True when the account, its first four characters last and letters as 10 to 35, leaves 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = lambda c: F.when(c < "A", c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = lambda a, c: (a * F.when(c < "A", 10).otherwise(100) + value(c)) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), rest) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")
    if kind == "card":
        digits = F.regexp_replace(found, "[^0-9]", "")
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(F.regexp_replace(found, "[^0-9]", "")).between(9, 15)
    if kind == "iban":
        return _mod_97(F.replace(found, F.lit(" ")))
    return F.lit(True)


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.words)
    return F.lit(kind.score) + F.when(near, kind.raised).otherwise(0.0)


def _accepted(kind: Kind, found: Column, before: Column, min_score: float) -> Column:
    strong = F.lit(True) if kind.name in BASE else _score(kind, before) >= min_score
    return found.isNotNull() & F.coalesce(_confirmed(kind.name, found) & strong, F.lit(False))


_SPAN = "struct<start: long, rank: int, end: long, kind: string, score: double>"


def _spans(text: Column, found: Column, rank: int, kind: Kind, min_score: float) -> Column:
    """Accepted spans: the text between matches and the matches add up to the offsets."""
    pieces = F.zip_with(F.split(text, kind.pattern, -1), found, lambda before, hit: F.struct(before.alias("before"), hit.alias("hit")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
            _score(kind, piece["before"]).alias("score"),
        )
        accepted = _accepted(kind, piece["hit"], piece["before"], min_score)
        spans = F.when(accepted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add, lambda state: state["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id`` and ``found``, an array of ``start`` and ``end``
    (code points, end exclusive), ``rank`` (the kind's place in ``KINDS``),
    ``kind`` and ``score``, ordered by start and then kind.  Matches of one kind do
    not overlap; those of different kinds may.

    Null, empty and blank texts have an empty array.  Repeated rows and ids are
    each searched.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(k.name) for k in KINDS))
    spans = [_spans(F.col("text"), F.col(k.name), rank, k, min_score) for rank, k in enumerate(KINDS)]
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def _masked(kind: Kind, min_score: float) -> Column:
    found = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))

    def put(before: Column, hit: Column) -> Column:
        mask = F.when(_accepted(kind, hit, before, min_score), f"<{kind.name.upper()}>")
        return F.concat(before, F.coalesce(mask, hit, F.lit("")))

    masked = F.array_join(F.zip_with(F.split("text", kind.pattern, -1), found, put), "")
    return F.when(F.col("text").rlike(kind.pattern), masked).otherwise(F.col("text"))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with every accepted match in ``text`` replaced by its kind in angle brackets, kind after kind."""
    for kind in KINDS:
        docs = docs.withColumn("text", _masked(kind, min_score))
    return docs


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind, a digest of the spans of the plain kinds, and all spans of every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: s["rank"] < len(BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
