"""Properties that hold on any input, checked on the odd table set (NULLs, repeats)."""

from __future__ import annotations

import duckdb

from pyspark.sql import functions as F

from tablelens.operators.cleaning import purge_repeated_keys, rows_with_repeated_key
from tablelens.plans import apps, sales
from tablelens.sources.tables import load_known
from tests.conftest import data_dir, rows_equal


def test_purge_and_repeated_rows_split_app_data(spark):
    a = load_known(spark, data_dir("odd"), "app_data")
    kept = purge_repeated_keys(a, "id")
    removed = rows_with_repeated_key(a, "id")
    assert kept.count() + removed.count() == a.count()
    assert kept.unionAll(removed).exceptAll(a).isEmpty()


def test_cleaning_is_idempotent(spark):
    raw = apps.raw_tables(spark, data_dir("odd"))
    once = apps.clean_tables(raw)
    twice = apps.clean_tables(once)
    for name in apps.APP_TABLES:
        assert once[name].exceptAll(twice[name]).isEmpty()
        assert twice[name].exceptAll(once[name]).isEmpty()


def test_keep_first_rows_come_from_the_input(spark):
    a = load_known(spark, data_dir("odd"), "app_data")
    kept = apps.keep_first_per_key(a, "id")
    assert kept.exceptAll(a).isEmpty()
    assert kept.where(F.col("id").isNotNull()).groupBy("id").count().where("count > 1").isEmpty()
    assert kept.where(F.col("id").isNull()).count() == a.where(F.col("id").isNull()).count()
    assert apps.keep_first_per_key(kept, "id").exceptAll(kept).isEmpty()


def test_results_do_not_depend_on_partitioning(spark):
    o = load_known(spark, data_dir("odd"), "order_lines")
    a = [tuple(r) for r in sales.yearly_trend(o).collect()]
    b = [tuple(r) for r in sales.yearly_trend(o.repartition(13, "customer_id")).collect()]
    rows_equal(a, b, rel=0.0)
    c = [tuple(r) for r in sales.top_profit(o.repartition(7)).collect()]
    d = [tuple(r) for r in sales.top_profit(o).collect()]
    rows_equal(c, d, rel=0.0, ordered=True)


def test_returned_never_exceeds_total(spark):
    loc = data_dir("odd")
    rates = sales.return_rate_by_region(
        load_known(spark, loc, "order_lines"), load_known(spark, loc, "order_returns")
    )
    assert rates.where(F.col("returned_orders") > F.col("total_orders")).isEmpty()


def _duck(location, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{location}/order_lines.parquet')")
    return con.execute(sql).fetchall()


def test_approximate_counts_within_five_percent(spark):
    loc = data_dir("sf0.01")
    got = {r.order_year: r for r in sales.sales_approx_cardinalities(spark, loc).collect()}
    exact = _duck(
        loc,
        "SELECT year(order_date), count(DISTINCT customer_id), count(DISTINCT order_id), "
        "count(DISTINCT product_id), count(DISTINCT state), count(DISTINCT category) "
        "FROM order_lines GROUP BY 1",
    )
    assert len(exact) == len(got)
    for year, *counts in exact:
        row = got[year]
        for estimate, truth in zip(row[1:], counts):
            assert abs(estimate - truth) <= 0.05 * truth


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_order_value_quantiles_within_one_percent_rank(spark):
    loc = data_dir("sf0.01")
    got = {r.order_year: r for r in sales.sales_order_value_quantiles(spark, loc).collect()}
    rows = _duck(
        loc,
        "WITH d AS (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL), "
        "o AS (SELECT order_id, sum(sales) AS v, min(order_date) AS f FROM d GROUP BY 1 "
        "HAVING sum(sales) IS NOT NULL) SELECT year(f), CAST(v AS DOUBLE) FROM o",
    )
    by_year: dict = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(v)
    assert set(by_year) == set(got)
    for y, values in by_year.items():
        assert got[y].orders == len(values)
        assert _rank_ok(values, 0.5, got[y].median_value)
        assert _rank_ok(values, 0.9, got[y].p90_value)


def test_rating_quantiles_within_one_percent_rank(spark):
    loc = data_dir("sf0.01")
    t = apps.cleaned_tables(spark, loc)
    got = {r.genre_code: r for r in apps.rating_quantiles_by_genre(t["app_data"], t["app_genre"]).collect()}
    joined = t["app_data"].join(t["app_genre"], F.col("id") == F.col("app_table_id"))
    values: dict = {}
    for r in joined.select("genre_code", "user_rating_value").collect():
        if r.user_rating_value is not None:
            values.setdefault(r.genre_code, []).append(r.user_rating_value)
    for g, row in got.items():
        vs = values.get(g, [])
        assert row.rated_apps == len(vs)
        if vs:
            assert _rank_ok(vs, 0.25, row.p25_rating)
            assert _rank_ok(vs, 0.5, row.median_rating)
        else:
            assert row.median_rating is None
