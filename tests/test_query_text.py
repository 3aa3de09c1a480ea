"""Extracts by query text: parameters are data, ranges lose no row, and unsafe texts are refused."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from recordsync.operators.query import query, query_partitioned
from recordsync.plans import queries
from recordsync.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.fixture()
def sources(spark):
    deals = [(i, f"d{i}", i % 4 if i % 5 else None, dt.date(2024, 1, 1) + dt.timedelta(i) if i % 7 else None) for i in range(40)]
    owners = [(0, "Zoe"), (1, "O'Neil"), (1, "O'Neil again"), (9, "nobody's")]
    return {
        "deals": spark.createDataFrame(deals, "id int, name string, owner int, day date"),
        "owners": spark.createDataFrame(owners, "id int, name string"),
    }


def test_job_matches_sql(spark, small):
    assert_same(queries.extract_query_text(spark, small), duck(small), queries.EXTRACT_QUERY_TEXT_SQL)


@pytest.mark.parametrize("n", [1, 3, 17])
@pytest.mark.parametrize(
    "text",
    [
        "SELECT d.name, o.name AS owner FROM deals d LEFT JOIN owners o ON o.id = d.owner",
        "SELECT d.id FROM owners o JOIN (SELECT * FROM deals WHERE id > 3) d ON o.id = d.owner",
        "SELECT id, name FROM deals WHERE owner IN (SELECT id FROM owners) OR name = :name",
        "SELECT upper(name) AS n, id * 2 AS twice FROM (SELECT * FROM deals) d",
    ],
)
def test_any_number_of_ranges_gives_the_same_rows(sources, text, n):
    args = {"name": "d5"} if ":name" in text else None
    whole = query(text, sources, args)
    cut, plan = query_partitioned(text, sources, "deals", "day", n, args)
    assert cut.columns == [*whole.columns, "range_id"] and cut.drop("range_id").dtypes == whole.dtypes
    assert Counter(map(tuple, cut.drop("range_id").collect())) == Counter(map(tuple, whole.collect()))
    assert plan.num_ranges == n


@pytest.mark.parametrize(
    "text",
    [
        "SELECT owner, count(*) AS n FROM deals GROUP BY owner",
        "SELECT DISTINCT owner FROM deals",
        "SELECT id FROM deals ORDER BY id LIMIT 3",
        "SELECT o.id FROM owners o LEFT JOIN deals d ON o.id = d.owner",
        "SELECT a.id FROM deals a JOIN deals b ON a.owner = b.owner",
        "SELECT id FROM deals WHERE id > (SELECT avg(id) FROM deals)",
        "SELECT id, row_number() OVER (ORDER BY id) AS n FROM deals",
        "SELECT id FROM owners WHERE id IN (SELECT owner FROM deals)",
        "SELECT id FROM owners",
        "WITH d AS (SELECT * FROM deals) SELECT id FROM d",
        "SELECT id, 1 AS range_id FROM deals",
    ],
)
def test_texts_that_ranges_would_change_are_refused(sources, text):
    query(text, sources).collect()
    with pytest.raises(ValueError):
        query_partitioned(text, sources, "deals", "day", 3)


def test_parameters_are_data_and_views_come_back(spark, sources):
    spark.range(2).createOrReplaceTempView("owners")
    text = "SELECT id FROM owners WHERE name = :who"
    assert [r[0] for r in query(text, sources, {"who": "O'Neil"}).collect()] == [1]
    assert query(text, sources, {"who": "x' OR '1'='1"}).collect() == []
    assert spark.table("owners").count() == 2 and not spark.catalog.tableExists("deals")
    spark.catalog.dropTempView("owners")


def test_bounds_reach_the_scan(spark, small):
    opportunities = read_table(spark, small, "opportunities")
    cut, _ = query_partitioned("SELECT id FROM o", {"o": opportunities}, "o", "created_date", 4)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(created_date") == 3 and "stage_name" not in plan
