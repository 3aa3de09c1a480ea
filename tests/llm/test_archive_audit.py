"""Damage that the test makes is located, and nothing else."""

from __future__ import annotations

import os
import zlib
from glob import glob

from recordsync.llm.archive_audit import archive_index, audit_replicas, index_archives, packed_pages, read_records, write_archives


def test_locates_damage(spark):
    rows = [(a, o * 100, 100, f"{a}-{o}") for a in (0, 1, 2, None) for o in range(400)]
    other = [r for r in rows if r[:2] != (1, 700)] + [(2, 50_000, 100, "new"), (None, 300, 100, "new"), rows[0]]
    other = [(*r[:3], "bad") if r[:2] in ((0, 0), (1, 39_900)) else r for r in other]
    make = lambda r: spark.createDataFrame([(*x, 1) for x in r], "archive long, offset long, length long, digest string, side int")
    got = {(r.archive, r.offset): r.status for r in audit_replicas(make(rows), make(other), 1000, 4).collect()}
    assert got == {(1, 700): "missing", (2, 50_000): "unexpected", (None, 300): "unexpected", (0, 0): "changed", (1, 39_900): "changed"}
    assert audit_replicas(make(rows), make(rows[::-1] + rows[:9]), 1000, 4).collect() == []
    assert audit_replicas(make(rows).limit(0), make(rows).limit(0)).collect() == []
    assert {r.status for r in audit_replicas(make(rows[:3]), make(rows).limit(0)).collect()} == {"missing"}


def test_a_flipped_byte_in_a_stored_file_is_located(spark, scratch):
    rows = [(i, f"http://x/{i}", None if i == 5 else f"<p>é {i}\r\n\r\n" + "x" * (i % 90)) for i in range(250)] + [(None, "u", "WARC/1.1")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("ours", "theirs"):
        write_archives(pages, f"{scratch}/{name}", 100)
    files = sorted(glob(f"{scratch}/theirs/archive=*/*.txt"))
    assert len(files) == 4
    index = index_archives(spark, f"{scratch}/ours")
    assert sorted(index.collect()) == sorted(archive_index(pages, 100).collect()) and index.count() == len(rows)
    assert audit_replicas(index, index_archives(spark, f"{scratch}/theirs")).collect() == []
    path = next(f for f in files if "archive=1/" in f)
    content = bytearray(open(path, "rb").read())
    spans = list(read_records(bytes(content)))
    assert len(spans) == 100 and b"Target-URI: http://x/142\r\n" in content[slice(*spans[42])]
    content[spans[42][1] - 6] ^= 1  # in the page's text
    content[spans[60][0] + 2] ^= 1  # in a record's first line
    open(path, "wb").write(content)
    checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
    os.rename(checksum, checksum + ".old")  # the file system's own check would refuse the file
    got = audit_replicas(index, index_archives(spark, f"{scratch}/theirs")).collect()
    assert sorted((r.archive, r.offset, r.status) for r in got) == [(1, spans[42][0], "changed"), (1, spans[60][0], "changed")]


def test_pages_are_shuffled_compressed(spark):
    """Every page travels once, in less than half of its size."""
    html = "".join(f"<p>paragraph {i} of a made-up page</p>" for i in range(100))
    pages = spark.createDataFrame([(i, f"http://x/{i}", html) for i in range(250)], "page_id long, url string, html string")
    packed = packed_pages(pages, 100).collect()
    assert sorted((r.archive, r.page_id) for r in packed) == [(i // 100, i) for i in range(250)]
    assert all(2 * len(r.html) < len(html) and zlib.decompress(r.html) == html.encode() for r in packed)


def test_records_are_found_whatever_their_heads():
    """Made-up bytes: a record whose length is wrong, and one cut off."""
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    wrong = record.replace(b"3", b"9")
    assert list(read_records(record + wrong + record[:-6])) == [(0, 38), (38, 76), (76, 108)]
    assert list(read_records(b"")) == []
