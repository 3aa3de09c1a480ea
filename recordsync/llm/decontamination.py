"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders,
other words lose their case and outer punctuation.  Windows of template words
are hashed; a bitmap of fixed size keeps only document windows whose hash may
belong to the benchmark, and Spark joins those with the benchmark's windows on
the full hash.  A pair of windows counts if its slots agree: equal values on one
side stand for equal values on the other, so that a question asked again with
other values is found while unrelated values in a like phrase are not.

Short items and those made mostly of placeholders have no window that tells them
apart.  They are searched for as a whole: word for word, and with other values
if enough plain words remain.  Of long items, a passage copied word for word is
enough, however small a part of the item it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recordsync.llm.storage import stored
from recordsync.llm.words import Runs, mixed
from recordsync.sources.tables import read_table
from recordsync.workspace import ship_by_value

WINDOW = 10
LITERALS = 6
SHARE = 0.5
PASSAGE = 30  # words in a row that two texts do not share by chance
LEAST_WORDS = 4  # of an item that is searched for within other text
FILTER_BITS = 1 << 20

#: Units of measure, time and money, singular and plural, in English, German, French and Spanish; "in" is one after a number only.
UNITS = frozenset(
    "mm cm m km ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "kilometer kilometers kilometre kilometres mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds "
    "ml l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees kmh mph "
    "sekunde sekunden minuten stunde stunden tag tage tagen woche wochen monat monate monaten jahr jahre jahren meile meilen "
    "gramm kilogramm pfund prozent grad "
    "seconde secondes heure heures jour jours semaine semaines mois an ans mètre mètres kilomètre kilomètres gramme grammes "
    "kilogramme kilogrammes litre litres degré degrés "
    "segundo segundos minuto minutos hora horas día días semana semanas mes meses año años metro metros kilómetro kilómetros "
    "gramo gramos kilogramo kilogramos litro litros grado grados".split()
)

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_ENDS_SENTENCE = 4
_PLACEHOLDERS = np.array([0, xxh64_intdigest(b"<number>"), xxh64_intdigest(b"<unit>"), xxh64_intdigest(b"<name>")], np.uint64)
_IN = np.uint64(xxh64_intdigest(b"in") & ~7)
#: What a row of the window tables stands for: a window, a whole item word for word, a whole item's template, or a passage.
_WINDOW, _COPY, _TEMPLATE, _PASSAGE = range(4)
_OUTER = ".,;:!?\"'()[]{}«»„“”‚‘’¿¡"


class _Lexicon(dict):
    """Word to the hash of its plain form, with kind and sentence end in the lowest three bits."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        plain = text.strip(_OUTER)
        lower = plain.lower()
        kind = _LITERAL
        if not plain.isalpha() and any(c.isdigit() for c in plain):
            kind = _NUMBER
        elif lower in UNITS or plain in ("%", "$", "€", "£"):
            kind = _UNIT
        elif plain[:1].isupper() and plain[1:2].islower():
            kind = _NAME
        value = xxh64_intdigest(lower.encode()) & ~7 | kind | _ENDS_SENTENCE * text.rstrip("\"')”").endswith((".", "!", "?"))
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value
        return value


class _Words:
    """Plain hashes and kinds of a text's words; a capital at the start of a sentence makes no name."""

    def __init__(self, words: list[bytes], lexicon: _Lexicon) -> None:
        values = np.fromiter(map(lexicon.__getitem__, words), np.uint64, len(words))
        self.words = words
        self.plain = values & ~np.uint64(7)
        kinds = (values & np.uint64(3)).astype(np.int8)
        starts = np.concatenate([[True], (values & np.uint64(_ENDS_SENTENCE)) > 0])[:-1]
        self.first_kinds = np.where(kinds == _NAME, _LITERAL, kinds)
        self.kinds = np.where(starts, self.first_kinds, kinds)
        self.kinds[1:][(self.plain[1:] == _IN) & (self.kinds[:-1] == _NUMBER) & ~starts[1:]] = _UNIT
        self.literals = np.concatenate([[0], np.cumsum(self.kinds == _LITERAL)])
        self.copies = Runs(self.plain)
        self.templates = Runs(self._template(self.kinds))

    def _template(self, kinds: np.ndarray) -> np.ndarray:
        return np.where(kinds == _LITERAL, self.plain, _PLACEHOLDERS[kinds])

    def windows(self, size: int, literals: int) -> tuple[np.ndarray, np.ndarray]:
        """Template hashes of all windows, and which of them hold enough plain words."""
        return self.templates.windows(size), self.literals[size:] - self.literals[:-size] >= literals

    def wholes(self, size: int, literals: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for whole items, whose first word starts a sentence whatever stands before it."""
        count = max(len(self.words) - size + 1, 0)
        hashes = mixed(self._template(self.first_kinds)[:count] + self.templates.windows(size - 1)[1 : count + 1])
        plain = self.literals[size:] - self.literals[1 : count + 1] + (self.first_kinds[:count] == _LITERAL)
        return hashes, plain >= literals

    def slots(self, part: int, at: int, size: int) -> list[str]:
        """Values of the placeholders."""
        if part in (_COPY, _PASSAGE):
            return []
        kinds = self.kinds[at : at + size].copy()
        if part == _TEMPLATE:
            kinds[0] = self.first_kinds[at]
        return [self.words[at + i].decode().strip(_OUTER) for i in np.flatnonzero(kinds)]


def _windows(window: int, literals: int, passage: int, bitmap: bytes | None = None, sizes: tuple[int, ...] = ()):
    """Rows of the benchmark's items or, with a bitmap of their hashes and the sizes of whole items, of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon()
        kept = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                if not words or kept is not None and len(words) < min((window, passage, *sizes)):
                    continue
                found = _Words(words, lexicon)
                runs = [(_WINDOW, window, *found.windows(window, literals))]
                wholes = sizes
                # A window at the first word alone is missed where a document has no sentence end before the item.
                if kept is None and not runs[0][3][1:].any() and any(map(str.isalnum, text.as_py().decode())):
                    wholes = (len(words),)
                for size in wholes:
                    copies = found.copies.windows(size)
                    runs += [(_COPY, size, copies, np.ones(len(copies), bool)), (_TEMPLATE, size, *found.wholes(size, literals))]
                passages = found.copies.windows(passage)
                good = np.ones(len(passages), bool)
                if kept is None:  # rules and filler repeat few words
                    plain = found.plain.tolist()
                    good[:] = [len(set(plain[at : at + passage])) >= literals for at in range(len(passages))]
                runs.append((_PASSAGE, passage, passages, good))
                for part, size, hashes, good in runs:
                    if part in (_COPY, _TEMPLATE) and size < LEAST_WORDS and size != len(words):
                        continue
                    if kept is not None:
                        good = good & kept[hashes & np.uint64(len(kept) - 1)]
                    places = np.flatnonzero(good)
                    if part in (_COPY, _PASSAGE) and kept is not None:  # the first of equal copies tells all
                        places = places[np.unique(hashes[places], return_index=True)[1]]
                    for at in places.tolist():
                        out.append((key, part, size, int(hashes[at].view(np.int64)), at, found.slots(part, at, size)))
            if out:
                types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.string()))
                names = ["key", "part", "size", "hash", "at", "slots"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


_WINDOW_COLUMNS = "key long, part int, size int, hash long, at int, slots array<string>"


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    literals: int = LITERALS,
    share: float = SHARE,
    passage: int = PASSAGE,
) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  A match needs windows of ``window``
    template words, at least ``literals`` of them no placeholders, with
    consistent slots, that make up at least ``share`` of the item's windows, or
    ``passage`` words in a row that are the same apart from case and outer
    punctuation.  An item without such windows matches as a whole: word for word
    in the same sense, or with other values if it has ``literals`` plain words.
    Returns ``doc_id``, ``item_id``, ``matched`` (the share found), ``first_word``
    (where the earliest window starts) and ``new_values`` (true when a slot holds
    another value than the item's).  Equal values of the item must stand for equal
    values of the document over the whole match, and the other way round.

    Items with one text count as one, under the least id.  An item of fewer than four
    words is common in any text; it matches only documents that hold nothing else.  Null texts, texts without a
    letter or digit and rows without an id match nothing.  Rows that share an id
    count as one document.  Empty tables give an empty result.
    """
    as_text = lambda table, key: table.where(f"{key} IS NOT NULL AND text IS NOT NULL").select(
        F.col(key).cast("long").alias("key"), F.col("text").cast("binary").alias("text")
    )
    items = as_text(benchmark, "item_id").groupBy("text").agg(F.min("key").alias("key")).select("key", "text")
    items = stored(items.mapInArrow(_windows(window, literals, passage), _WINDOW_COLUMNS), "benchmark_windows")
    # At most FILTER_BITS values reach the driver, however large the benchmark is.
    places = items.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("place")).distinct().toArrow().column(0).to_numpy()
    bitmap = np.zeros(FILTER_BITS, bool)
    bitmap[places] = True
    sizes = tuple(items.where(F.col("part") == _COPY).select("size").distinct().toArrow().column(0).to_pylist())
    found = as_text(docs, "doc_id").mapInArrow(_windows(window, literals, passage, np.packbits(bitmap).tobytes(), sizes), _WINDOW_COLUMNS)

    pairs = F.arrays_zip(F.col("slots"), F.col("item_slots"))
    consistent = (F.size(F.array_distinct(pairs)) == F.size(F.array_distinct("slots"))) & (
        F.size(F.array_distinct(pairs)) == F.size(F.array_distinct("item_slots"))
    )
    windows = items.groupBy(F.col("key").alias("item_id")).agg(
        F.count_if(F.col("part") == _WINDOW).alias("windows"), F.count_if(F.col("part") == _PASSAGE).alias("passages")
    )
    wanted = items.select("part", "hash", F.col("key").alias("item_id"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    # Values must agree over the whole match, not only within a window.
    window_row = F.struct("item_at", "at", (F.col("slots") != F.col("item_slots")).alias("changed"))
    values = F.array_distinct(F.flatten(F.collect_set("pairs")))
    one_to_one = (F.size("values") == F.size(F.array_distinct("values.slots"))) & (
        F.size("values") == F.size(F.array_distinct("values.item_slots"))
    )
    return (
        found.join(wanted, ["part", "hash"])
        .withColumn("pairs", pairs)
        .where(consistent)
        .groupBy(F.col("key").alias("doc_id"), "item_id", "part", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_list(window_row).alias("windows"), values.alias("values"))  # one item's windows at most
        .where(one_to_one)
        .select("doc_id", "item_id", "part", F.inline("windows"))
        .groupBy("doc_id", "item_id", "part", "item_at")
        .agg(F.min("at").alias("at"), F.min("changed").alias("changed"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.count_if(F.col("part") == _WINDOW).alias("found"),
            F.count_if(F.col("part") == _PASSAGE).alias("copied"),
            F.bool_or(F.col("part").isin(_COPY, _TEMPLATE)).alias("whole"),
            F.min("at").alias("first_word"),
            (F.max("changed") & ~F.bool_or(F.col("part") == _COPY)).alias("new_values"),
        )
        .join(windows, "item_id")
        .withColumn("matched", F.greatest(F.when(F.col("whole"), 1.0), F.try_divide("found", "windows"), F.try_divide("copied", "passages")))
        .where((F.col("matched") >= share) | (F.col("copied") > 0))
        .select("doc_id", "item_id", "matched", "first_word", "new_values")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, one row per document and item."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


ship_by_value(__name__)
