"""Benchmark items found as copies, with other values, and not in like phrases."""

from __future__ import annotations

from recordsync.llm.decontamination import benchmark_leaks, benchmark_matches
from recordsync.sources.tables import read_table

#: Made up for the test.
ITEM = "A train leaves Boston at 9 and travels 120 km to Denver. When does the train from Boston arrive if it travels 60 km every hour?"


def found(spark, texts, items=((7, ITEM), (8, ITEM), (9, None), (10, "too short"))):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, ITEM, 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(list(items), "item_id long, text string")
    return {r.doc_id: (r.item_id, r.new_values) for r in benchmark_matches(docs, benchmark).collect()}


def test_copies_and_new_values(spark):
    other = ITEM.replace("Boston", "Lyon").replace("Denver", "Paris").replace("120", "300").replace("km", "miles")
    mixed = other.replace("train from Lyon", "train from Rome")
    cut = " ".join(ITEM.split()[:11])
    texts = [f"Before it. {ITEM} After.", ITEM.lower().replace(" boston", " Boston").replace(" denver", " Denver"), other, mixed, cut, None, "", "word " * 5000]
    got = found(spark, texts)
    assert got[0] == (7, False) and got[1] == (7, False) and got[2] == (7, True)
    assert set(got) == {0, 1, 2}  # not the text with two names where the item repeats one


def test_items_without_a_window(spark):
    # Made up for the test.
    capital, drive, total = "What is the capital city of France?", "A car drives 60 km in 45 minutes and 90 km in 2 hours. How far?", "12 + 30 = ?"
    after_colon = "Which of these two large old rivers is the longest?"
    texts = [
        f"Question: {capital} Paris.",
        "Quiz: What is the capital city of Spain?",
        f"Asked: {drive}",
        f"Sum {total}",
        "Sum 12 + 31 = ?",
        "The capital city of France is Paris.",
        f"Question: {after_colon}",
        capital.upper(),
        "short",
    ]
    items = [(1, capital), (2, drive), (3, total), (4, after_colon), (5, "?!"), (6, " ")]
    want = {0: (1, False), 1: (1, True), 2: (2, False), 3: (3, False), 6: (4, False), 7: (1, False)}
    assert found(spark, texts, items) == want


def test_very_short_items_reject_no_other_text(spark):
    # Made up for the test.
    texts = ["The answer was paris in the end.", "Yes, they said yes.", "paris", "yes."]
    assert found(spark, texts, [(1, "Paris"), (2, "Yes.")]) == {2: (1, False), 3: (2, False)}


def test_german_questions_with_other_values(spark):
    # Made up for the test: nouns have capitals, units are German.
    item = "Ein Zug fährt um 9 in Bremen ab und braucht 3 Stunden nach Kassel. Wann ist er in Kassel, wenn er noch 20 Minuten hält?"
    other = item.replace("Bremen", "Mainz").replace("Kassel", "Trier").replace("3 Stunden", "2 Tage").replace("20", "45")
    unlike = other.replace("in Trier", "in Worms")
    assert found(spark, [f"Frage: {item}", f"Frage: {other}", unlike], [(1, item)]) == {0: (1, False), 1: (1, True)}


def test_in_is_a_unit_after_numbers_only(spark):
    # Made up for the test; six plain words are left if "in" is one of them.
    item = "Anna and Ben live in Rome, Carl in Oslo with Dora."
    assert found(spark, [f"So: {item}", "Now Eva and Max live in Bonn, Paul in Bern with Lena."], [(1, item)])[0] == (1, False)
    board = "The board is 40 in long and the shelf is as long as it."
    assert found(spark, [board.replace("40 in", "90 cm")], [(1, board)]) == {0: (1, True)}


def test_a_copied_part_of_a_long_item(spark):
    # Made up for the test: 300 different words, and a rule of one sign.
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnprstvwxyz"]
    item = " ".join(words) + " -" * 100
    texts = ["Before it " + " ".join(words[80:220]) + " after", " ".join(words[80:105]) + " after", "- " * 200]
    assert found(spark, texts, [(1, item)]) == {0: (1, False)}


def test_empty_tables(spark):
    assert found(spark, [ITEM], []) == {}
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert benchmark_matches(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string")).collect() == []


def test_finds_exactly_the_documents_with_copies(spark, small):
    items = [r.text.split() for r in read_table(spark, small, "benchmark").collect()]
    items = [" ".join(i) for i in items]
    docs = read_table(spark, small, "documents").where("text IS NOT NULL").collect()
    want = {d.doc_id for d in docs if any(i in " ".join(d.text.split()) for i in items)}
    assert want and {r.doc_id for r in benchmark_leaks(spark, small).collect()} == want
