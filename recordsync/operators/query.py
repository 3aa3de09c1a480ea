"""Extracts by a caller's full query text, cut into ranges of one source's field.

Spark parses and plans the text; parameters are bound as values, never spliced into
it.  For a partitioned extract the text runs once per range over that slice of the
source, with the range's bounds as filters that reach the scan, so the field need not
be selected.  That gives the rows of the whole text, each once, if every result row
comes from one row of the source.  Texts of which that is not certain are refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.operators import ranges as R

#: Plan nodes that treat every row of their input by itself.
ROW_BY_ROW = ("Project", "Filter", "SubqueryAlias", "View", "Generate", "UnresolvedHint", "ResolvedHint", "Sort")
#: By the side that holds the source, the joins that give it no row of its own accord.
JOINS = (("Inner", "Cross", "LeftOuter", "LeftSemi", "LeftAnti"), ("Inner", "Cross", "RightOuter"))


@contextmanager
def _named(spark: SparkSession, sources: dict[str, DataFrame]) -> Iterator[None]:
    """The sources as views for the time in which a text is analysed; views of the caller come back."""
    views = {t.name.lower() for t in spark.catalog.listTables() if t.isTemporary}
    earlier = {name: spark.table(name) for name in sources if name.lower() in views}
    try:
        for name, df in sources.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in sources:
            if name in earlier:
                earlier[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def query(text: str, sources: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """The result of ``text`` over the named ``sources``, in select order and with the source types.

    ``args`` gives the values of ``:name`` parameters.  No match gives no rows, with
    the same columns.
    """
    if not sources:
        raise ValueError("a query needs at least one source")
    spark = next(iter(sources.values())).sparkSession
    with _named(spark, sources):
        return spark.sql(text, args or {})


def _holds(plan, name: str) -> int:
    """How often the plan, subqueries in expressions included, reads the source."""
    return plan.toString().lower().count(f"subqueryalias {name.lower()}\n")


def _row_by_row(plan, name: str) -> bool:
    """Whether each result row of the analysed plan comes from exactly one row of the source."""
    if _holds(plan, name) != 1:
        return False
    while plan.nodeName() != "SubqueryAlias" or plan.identifier().name().lower() != name.lower():
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        within = [i for i, child in enumerate(children) if _holds(child, name)]
        if not within:  # in a subquery of an expression
            return False
        if plan.nodeName() == "Join":
            if plan.joinType().toString() not in JOINS[within[0]]:
                return False
        elif plan.nodeName() not in ROW_BY_ROW:
            return False
        plan = children[within[0]]
    return True


def query_partitioned(
    text: str, sources: dict[str, DataFrame], source: str, partition_field: str, n: int = 10, args: dict | None = None
) -> tuple[DataFrame, R.RangePlan]:
    """The result of ``text`` with ``range_id``, and the ranges of ``source``'s field it was cut by.

    The ranges span the whole source, whatever the text filters; rows without a value
    are in range 0.  Each range reads its own part of a source that is laid out by the
    field.  Raises ``ValueError`` for a text that groups, limits or ranks rows of the
    source, reads it more than once, in a ``WITH`` clause or in a condition's subquery, or
    may return rows without it.
    """
    whole = query(text, sources, args)
    if not _row_by_row(whole._jdf.queryExecution().analyzed(), source):
        raise ValueError(f"the text does not treat the rows of {source!r} one by one, so it cannot be cut into ranges")
    if "range_id" in whole.columns:
        raise ValueError("the text selects a column named range_id")
    plan = R.plan_ranges(sources[source], partition_field, n)
    slices = []
    for k in range(plan.num_ranges):
        part = sources[source].where(R.range_filter(plan, k, include_nulls=True)) if plan.num_ranges > 1 else sources[source]
        slices.append(query(text, {**sources, source: part}, args).withColumn("range_id", F.lit(k)))
    return reduce(DataFrame.unionAll, slices), plan
