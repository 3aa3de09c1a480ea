"""Personal data spans against Python's regular expressions.  All data are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from recordsync.llm.personal_data import document_personal_data, find_personal_data, mask_personal_data
from recordsync.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


def found(docs):
    rows = find_personal_data(docs).collect()
    return sorted((str(r.doc_id), [f"{s.kind}:{s.start}:{s.end}" for s in r.found if s.rank < 4]) for r in rows)


def test_random_texts(spark):
    rng = random.Random(9)
    parts = ["a@b.c", "x.y@mail.example.com", "_z@", "..", "1.2.3.4", "256.1.1.1", "007.0.0.255", "4111 1111-1111 1111", "5500005555555559"]
    parts += ["+1 (425) 555-0100", "+44", " ", "é", "𝄞", "\n", "-", "9", "12", "@", ".", "+", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)] + [None, "", " \n"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a@b.c", 0), (1, "+1 (425) 555-0100", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    assert found(docs) == sorted((str(i), plain_spans(t)) for i, t, _ in rows)
    assert found(docs.limit(0)) == []


def test_very_long_runs(spark):
    texts = ["a" * 200_000, "a." * 100_000 + "@b" + ".c" * 100_000, "1" * 200_000, "1." * 9000, "+1" + " (" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(found(docs))
    assert got["0"] == got["2"] == got["4"] == [] and got["1"] == ["email:0:400002"] and len(got["3"]) == 2250


def test_whole_table(spark, small):
    docs = read_table(spark, small, "documents")
    got = {r.doc_id: r for r in document_personal_data(spark, small).collect()}
    for row in docs.collect():
        spans = [s for s in plain_spans(row.text)]
        assert [s for s in got[row.doc_id].spans.split(",") if s.split(":")[0] in PATTERNS] == spans


def test_added_kinds_and_masks(spark):
    texts = {
        "IBAN GB82 WEST 1234 5698 7654 32 paid": "IBAN <IBAN> paid",
        "IBAN GB83 WEST 1234 5698 7654 32 paid": "IBAN GB83 WEST 1234 5698 7654 32 paid",
        "his social security number 078-05-1120.": "his social security number <ID>.",
        "part 078-05-1120.": "part 078-05-1120.",
        "mail a@b.c or +1 (425) 555-0100, from 1.2.3.4": "mail <EMAIL> or <PHONE>, from <IP>",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = mask_personal_data(docs.withColumn("given", F.col("text")))
    assert {r.given: r.text for r in masked.collect()} == texts
