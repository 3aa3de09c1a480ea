"""Records matched by name against a comparison of all pairs."""

from __future__ import annotations

import random

from recordsync.operators.linkage import match_by_name
from recordsync.plans import changes
from tests.oracle import assert_same, duck


def one_edit(a: str, b: str) -> int | None:
    """0 or 1 edits between the names, or null if there are more."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    near = {b[:i] + b[i + 1 :] for i in range(len(b))}
    changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return 1 if changed or a in near else None


def brute_force(records, existing):
    out = []
    for key, name, group in records:
        norm = " ".join(name.split()).lower()
        found = []
        for i, other, theirs in existing:
            edits = one_edit(norm, " ".join(other.split()).lower())
            if edits is not None and (group is None or theirs is None or group == theirs):
                found.append((edits, i))
        best = [f for f in found if f[0] == min(found)[0]]
        status = "new" if not best else "matched" if len(best) == 1 else "ambiguous"
        out.append((key, status, best[0][1] if len(best) == 1 else None, best[0][0] if best else None, len(best)))
    return sorted(out)


def test_equals_brute_force(spark):
    """Made-up names over few letters, so that near ones are common; one name is very common."""
    rng = random.Random(8)

    def rows(prefix, count):
        names = ["".join(rng.choice("ab É𝒳") for _ in range(rng.randint(1, 6))) + "z" for _ in range(count)]
        names += ["Hot  Name"] * (count // 3)
        return [(f"{prefix}{i:04}", n, rng.choice(["x", "y", "Y", None])) for i, n in enumerate(names)]

    records, existing = rows("c", 300), rows("a", 200)
    left = spark.createDataFrame(records, "key string, name string, industry string")
    right = spark.createDataFrame(existing, "id string, name string, industry string")
    want = brute_force(records, existing)
    assert {r[1] for r in want} == {"new", "matched", "ambiguous"}
    assert sorted(map(tuple, match_by_name(left, right, "key").collect())) == want
    none = match_by_name(left, right.where("false"), "key").collect()
    assert len(none) == len(records) and {r["status"] for r in none} == {"new"}


def test_job_matches_sql(spark, small):
    assert_same(changes.match_changes_without_id(spark, small), duck(small), changes.MATCH_CHANGES_WITHOUT_ID_SQL)
