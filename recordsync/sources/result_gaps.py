"""Landed query results that lack records the service announced.

A result too large for one page comes as several; each page but the last names the
next one by a link that ends in the result's cursor and the number of records before it.
A page so covers a known stretch of its result, and the total the service gives says how
far the result reaches.  Borders where one page ends and the next begins cancel out, so
only the borders of gaps are left to sort, however many pages a result has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RESULT = ["object_name", "query_text", "total", "cursor"]
_QUERY = _RESULT[:3]


def _page_extents(pages: DataFrame) -> DataFrame:
    """One row a page: its result's total and cursor, and the records it covers (null where damaged)."""
    body = F.try_parse_json("body")
    records = F.size(F.try_variant_get(body, "$.records", "array<variant>"))
    link = F.try_variant_get(body, "$.nextRecordsUrl", "string")
    # The total stands before the records, so a body that was cut off still has it.
    total = F.regexp_extract("body", r'"totalSize"\s*:\s*(\d+)', 1).try_cast("bigint")
    read = pages.dropDuplicates(["page_id"]).select(
        "object_name", "query_text", "fetched_at", total.alias("total"), link.alias("link"), records.alias("records")
    )
    end = F.when(F.col("link").isNull(), F.col("total")).otherwise(F.regexp_extract("link", r"-(\d+)$", 1).try_cast("bigint"))
    return read.withColumns({
        "cursor": F.regexp_substr("link", F.lit(r"^.*(?=-\d+$)")),
        "start": end - F.col("records"),
        "end": F.when(F.col("records").isNotNull(), end),
    })


def result_gaps(pages: DataFrame) -> DataFrame:
    """The stretches of landed results that must be fetched again.

    Returns ``object_name, query_text, first_record, record_count, fetch_link``: records are
    counted from 0 within their result.  ``fetch_link`` is the link of the first missing page,
    null where only running the query again gives the records.

    A last page has no link and counts for the latest result of the same query and total that
    was landing before it.  A damaged page covers nothing; where no page of its result
    names a cursor, the whole result is missing, and ``record_count`` is null if the total
    is lost too.  Repeated pages count once.  Pages with links of another form cover nothing.
    """
    extents = _page_extents(pages)
    linked = extents.where(F.col("cursor").isNotNull())
    results = linked.groupBy(*_RESULT).agg(F.min("fetched_at").alias("fetched_at"))

    # Last pages and the beginnings of results in landing order: one row a result, not a page.
    last = extents.where("cursor IS NULL AND start > 0")
    landed = results.select(*_RESULT, "fetched_at").unionByName(last, allowMissingColumns=True)
    before = Window.partitionBy(*_QUERY).orderBy("fetched_at", F.col("cursor").asc_nulls_last())
    last = landed.withColumn("found", F.last("cursor", ignorenulls=True).over(before)).where("cursor IS NULL")
    last = last.select(*_QUERY, F.col("found").alias("cursor"), "start", "end")

    covered = linked.select(*_RESULT, "start", "end").unionByName(last).distinct()
    expected = results.select(*_RESULT).unionByName(last.where("cursor IS NULL").select(*_RESULT)).distinct()

    def borders(stretches: DataFrame, start: str, end: str, sign: int) -> DataFrame:
        pair = F.array(*(F.struct(F.expr(at).alias("at"), F.lit(step).alias("step")) for at, step in ((start, sign), (end, -sign))))
        return stretches.select(*_RESULT, F.inline(pair))

    left = borders(covered, "start", "end", 1).unionByName(borders(expected, "0L", "total", -1))
    left = left.groupBy(*_RESULT, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    along = Window.partitionBy(*_RESULT).orderBy("at")
    gaps = left.select(*_RESULT, "at", F.sum("step").over(along).alias("depth"), F.lead("at").over(along).alias("until"))
    link = F.when(F.col("at") > 0, F.concat("cursor", F.lit("-"), "at"))
    gaps = gaps.where("depth < 0").select(
        "object_name", "query_text", F.col("at").alias("first_record"), (F.col("until") - F.col("at")).alias("record_count"), link.alias("fetch_link")
    )

    known = expected.select(*_QUERY).distinct()
    lost = extents.where("records IS NULL").select(*_QUERY).distinct().join(known, _QUERY, "left_anti")
    return gaps.unionByName(lost.select(
        "object_name", "query_text", F.lit(0).cast("bigint").alias("first_record"), F.col("total").alias("record_count"),
        F.lit(None).cast("string").alias("fetch_link"),
    ))
