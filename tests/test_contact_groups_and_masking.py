"""Groups of contacts that are one person, and contacts without personal data."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from recordsync.operators.identity import identity_groups
from recordsync.operators.masking import mask_contacts
from recordsync.plans.relations import contact_identity_groups, mask_contacts_for_test_org
from recordsync.sources.tables import read_table

FIELDS = ["id", "account_id", "first_name", "last_name", "email"]


def grouped(rows):
    """The expected groups, by merging sets one shared value after the other."""
    holders = defaultdict(list)
    for id_, account, first, last, email in rows:
        first, last, email = ((v or "").strip().lower() for v in (first, last, email))
        if email:
            holders[email].append(id_)
        if account is not None and first and last:
            holders[account, first, last].append(id_)
    group = {r[0]: {r[0]} for r in rows}
    for ids in holders.values():
        merged = set().union(*(group[i] for i in ids))
        for i in merged:
            group[i] = merged
    return sorted((i, min(g), len(g)) for i, g in group.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_the_contacts_table(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = read_table(spark, folder, "contacts").where("NOT is_deleted").select(FIELDS).collect()
    got = sorted(map(tuple, contact_identity_groups(spark, folder).collect()))
    assert got == grouped(rows)


def test_links_carry_on_and_blanks_link_nothing(spark):
    # Contacts made up for the test: a long chain, a value that many share, and blank values.
    rng = random.Random(3)
    chain = [(f"c{i:03}", f"a{i // 2}", "Ann", "Lee", f" Mail{(i + 1) // 2}@x.org".upper() + "\t" * (i % 2)) for i in range(60)]
    shared = [(f"s{i:03}", None, "Bo", "Ek", "info@x.org") for i in range(300)]
    blank = [("b1", "a", " ", "Lee", ""), ("b2", "a", None, "Lee", " \t"), ("b3", None, "Ann", "Lee", None), ("b4", None, "Ann", "Lee", None)]
    rows = chain + shared + blank
    rng.shuffle(rows)
    want = grouped(rows)
    assert Counter(size for _, _, size in want) == {60: 60, 300: 300, 1: 4}
    contacts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FIELDS))
    assert sorted(map(tuple, identity_groups(contacts).collect())) == want
    assert identity_groups(contacts.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_masked_contacts_keep_their_relations(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    masked = mask_contacts_for_test_org(spark, folder, "made up for the test")
    before = {r.id: r for r in read_table(spark, folder, "contacts").collect()}
    after = {r.id: r for r in masked.collect()}
    assert before.keys() == after.keys()
    for column in ("first_name", "last_name", "email", "phone"):
        pairs, originals = set(), {r[column] for r in before.values()}
        for id_, row in after.items():
            old, new = before[id_][column], row[column]
            if old is None or not old.strip():
                assert new == old
            else:
                assert new not in originals
                pairs.add((old.strip().lower() if column == "email" else old, new))
        assert len(pairs) == len({old for old, _ in pairs}) == len({new for _, new in pairs}) > 0
    for id_, row in after.items():
        old = before[id_]
        assert (row.account_id, row.owner_id, row.created_date, row.is_deleted) == (
            old.account_id, old.owner_id, old.created_date, old.is_deleted)
        assert row.birthdate == (old.birthdate and old.birthdate.replace(month=1, day=1))
        assert row.email is None or not row.email.strip() or row.email.endswith(".invalid")


def test_replacements_follow_from_a_secret_that_plans_do_not_show(spark, tiny):
    contacts = read_table(spark, tiny, "contacts")
    one, again, other = (mask_contacts(contacts, s) for s in ("secret made up", "secret made up", "another one"))
    assert one.exceptAll(again).isEmpty()
    assert one.select("last_name").intersect(other.select("last_name")).isEmpty()
    one.collect()
    assert "secret made up" not in one._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        mask_contacts(contacts, "")
