"""Compare replicas of web archives by hash trees and locate damaged records.

Pages are written as WARC files, and a replica is indexed from its stored bytes.
A record's leaf is the hash of these bytes.  Leaves are combined by the range of
offsets they lie in, ranges by wider ranges, up to one root per archive.  The
audit compares roots and follows only ranges that differ, so that equal archives
cost one comparison each and damage is found in a few small joins.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.storage import stored
from recordsync.workspace import ship_by_value

RANGE_BYTES = 1 << 16
FANOUT = 16
PAGES_PER_ARCHIVE = 1000
PAGES_AT_ONCE = 100
MAGIC = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
HEAD = re.compile(rb"WARC/1\.1\r\n(?:[^\r\n]+\r\n)*?Content-Length: (\d+)\r\n(?:[^\r\n]+\r\n)*\r\n")


def warc_record(url: Column, payload: Column) -> Column:
    """A WARC resource record without the two line ends that close it; nulls count as empty."""
    url, payload = F.coalesce(url, F.lit("")), F.coalesce(payload, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, payload)


def _archive(pages_per_archive: int) -> Column:
    """The number of a page's archive."""
    nameless = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(pages_per_archive))
    return F.coalesce(F.floor(F.col("page_id") / pages_per_archive), nameless).alias("archive")


def _records(pages: DataFrame) -> DataFrame:
    """``archive, page_id, value, digest`` of pages with an ``archive``: their records and the hashes of the stored bytes."""
    rows = pages.select("archive", "page_id", warc_record(F.col("url"), F.col("html")).alias("value"))
    return rows.withColumn("digest", F.sha2(F.concat("value", F.lit(RECORD_END.decode())).cast("binary"), 256))


def _with_html(pages: DataFrame, change: Callable[[bytes], bytes]) -> DataFrame:
    """``pages`` with ``change`` made to each ``html``, the last column; few are held at once, as they can be long."""

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                *others, html = batch.slice(start, PAGES_AT_ONCE).columns
                html = pa.array([change(v.as_py()) for v in html], pa.binary())
                yield pa.RecordBatch.from_arrays([*others, html], batch.schema.names)

    return pages.mapInArrow(changed, pages.schema)


def packed_pages(pages: DataFrame, pages_per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """``archive, page_id, url, html`` of every page, where ``html`` is compressed for the way to its archive."""
    html = F.coalesce("html", F.lit("")).cast("binary").alias("html")
    return _with_html(pages.select(_archive(pages_per_archive), "page_id", "url", html), zlib.compress)


def write_archives(pages: DataFrame, folder: str, pages_per_archive: int = PAGES_PER_ARCHIVE) -> None:
    """Write ``pages`` to the new ``folder`` as WARC files, one in each sub-folder ``archive=<number>``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  An archive holds the pages of one
    range of ids in order, so its size is bounded.  Repeated rows are records of their
    own.  Pages with a null id are spread by their content over archives with negative numbers.
    Pages are shuffled compressed and stored plain, so that a damaged byte harms one only.
    """
    met = _with_html(packed_pages(pages, pages_per_archive).repartition("archive"), zlib.decompress)
    rows = _records(met.withColumn("html", F.col("html").cast("string"))).sortWithinPartitions("archive", "page_id", "digest")
    rows.select("archive", "value").write.partitionBy("archive").option("lineSep", RECORD_END.decode()).text(folder)


def archive_index(pages: DataFrame, pages_per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """``archive, offset, length, digest`` of the records that :func:`write_archives` writes for ``pages``.

    Kept from the time of writing, it tells later what the files should hold.  Only
    lengths and hashes are shuffled.
    """
    length = (F.octet_length("value") + len(RECORD_END)).cast("long").alias("length")
    rows = _records(pages.withColumn("archive", _archive(pages_per_archive))).select("archive", "page_id", length, "digest")
    before = "sum(length) OVER (PARTITION BY archive ORDER BY page_id, digest ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return rows.select("archive", F.coalesce(F.expr(before), F.lit(0)).alias("offset"), "length", "digest")


def read_records(content: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of every record in an archive's bytes.

    A record ends where its length says if it is closed there.  Otherwise its head is
    damaged, and it ends before the next head.
    """
    start = 0
    while start < len(content):
        head = HEAD.match(content, start)
        end = head.end() + int(head[1]) + len(RECORD_END) if head else 0
        if not head or end > len(content) or content[end - len(RECORD_END) : end] != RECORD_END:
            found = content.find(RECORD_END + MAGIC, start + 1)
            end = len(content) if found < 0 else found + len(RECORD_END)
        yield start, end
        start = end


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, content in zip(batch.column(0), batch.column(1)):
            stored_bytes = content.as_py()
            spans = list(read_records(stored_bytes))
            yield pa.RecordBatch.from_pydict({
                "archive": pa.array([archive.as_py()] * len(spans), pa.int64()),
                "offset": pa.array([a for a, _ in spans], pa.int64()),
                "length": pa.array([b - a for a, b in spans], pa.int64()),
                "digest": pa.array([sha256(stored_bytes[a:b]).hexdigest() for a, b in spans], pa.string()),
            })


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``archive, offset, length, digest`` of every record, read from the stored bytes of the files in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").option("recursiveFileLookup", "true").load(folder)
    archive = F.regexp_extract("path", r"/archive=(-?\d+)/", 1).cast("long")
    return files.select(archive.alias("archive"), "content").mapInArrow(_index, "archive long, offset long, length long, digest string")


def hash_tree(index: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """``level, archive, place, digest`` of every range; level ``levels`` holds the roots."""
    leaf = F.struct("offset", "length", "digest")
    level = index.groupBy("archive", F.floor(F.col("offset") / range_bytes).alias("place")).agg(F.collect_set(leaf).alias("parts"))
    tree = None
    for number in range(levels + 1):
        if number:
            parts = F.collect_list(F.struct("place", "digest")).alias("parts")
            level = level.groupBy("archive", F.floor(F.col("place") / fanout).alias("up")).agg(parts).withColumnRenamed("up", "place")
        digest = F.sha2(F.to_json(F.struct(F.array_sort("parts").alias("parts"))), 256)
        level = stored(level.select("archive", "place", digest.alias("digest")), "archive_tree")
        rows = level.select(F.lit(number).alias("level"), "archive", "place", "digest")
        tree = rows if tree is None else tree.union(rows)
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, on: list[str]) -> DataFrame:
    """Keys whose digest differs or is on one side only; nulls are equal to each other."""
    both = ours.select(*on, "digest", F.lit(1).alias("side")).union(theirs.select(*on, "digest", F.lit(2).alias("side")))
    same = (F.min("digest") == F.max("digest")) & (F.min("side") < F.max("side"))
    return both.groupBy(*on).agg(same.alias("same")).where("NOT same").select(*on)


def audit_replicas(ours: DataFrame, theirs: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Records in which two replicas differ.

    Both need ``archive``, ``offset``, ``length`` and ``digest``; other columns are
    ignored.  Returns ``archive``, ``offset``, ``status`` (``changed``, ``missing``
    from ``theirs`` or ``unexpected`` there), ``our_digest`` and ``their_digest``.

    Rows repeated in full are one record.  Where several records claim one offset,
    all of them must agree, and the least differing digest is shown.  Records
    without an offset are compared as if at one place before all others.  Two
    empty tables, like equal replicas, give an empty result.
    """
    plain = lambda index: index.select("archive", F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"), "length", "digest")
    ours, theirs = plain(ours), plain(theirs)
    sides = stored(ours.withColumn("side", F.lit(1)).union(theirs.withColumn("side", F.lit(2))), "archive_records")
    ours, theirs = (sides.where(F.col("side") == s).drop("side") for s in (1, 2))
    last = (sides.agg(F.max("offset")).first()[0] or 0) // range_bytes
    levels = 1
    while last >= fanout**levels:
        levels += 1
    trees = [hash_tree(index, levels, range_bytes, fanout) for index in (ours, theirs)]
    at = lambda number: [t.where(F.col("level") == number) for t in trees]

    suspects = _differing(*at(levels), ["archive", "place"])
    for number in range(levels - 1, -1, -1):
        suspects = stored(suspects, "archive_suspects").withColumnsRenamed({"archive": "a", "place": "p"})
        below = (F.col("archive").eqNullSafe(F.col("a"))) & (F.floor(F.col("place") / fanout) == F.col("p"))
        suspects = _differing(*(t.join(suspects, below, "left_semi") for t in at(number)), ["archive", "place"])
    suspects = stored(suspects, "archive_suspects").withColumnsRenamed({"archive": "a", "place": "p"})
    inside = F.col("archive").eqNullSafe(F.col("a")) & (F.floor(F.col("offset") / range_bytes) == F.col("p"))
    records = sides.join(suspects, inside, "left_semi").groupBy("archive", "offset", "length", "digest")
    single = records.agg(F.min("side").alias("side"), F.max("side").alias("other")).where("side = other")
    found = single.groupBy("archive", "offset").agg(
        F.min(F.when(F.col("side") == 1, F.col("digest"))).alias("our_digest"),
        F.min(F.when(F.col("side") == 2, F.col("digest"))).alias("their_digest"),
        F.min("side").alias("first"),
        F.max("side").alias("last"),
    )
    status = F.when(F.col("first") < F.col("last"), "changed").when(F.col("last") == 1, "missing").otherwise("unexpected")
    return found.select("archive", "offset", status.alias("status"), "our_digest", "their_digest")


ship_by_value(__name__)
