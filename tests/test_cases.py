"""Hand-sized cases with expected values worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.expressions import exact_ratio, percent_label, round_double, round_money
from tablelens.operators.cleaning import (
    dedup,
    duplicate_rows,
    keep_first_per_key,
    purge_repeated_keys,
    rows_with_repeated_key,
)
from tablelens.operators.aggregates import approx_cardinalities
from tablelens.operators.windows import number_rows
from tablelens.plans import apps, sales
from tablelens.sources.tables import conform
from tests.conftest import rows_equal

ORDER_COLS = (
    "row_id bigint, order_id string, order_date date, customer_id string, segment string, "
    "country string, state string, region string, product_id string, category string, "
    "sub_category string, sales decimal(18,4), quantity int, discount decimal(4,2), "
    "profit decimal(18,4)"
)


def orders(spark, rows):
    """Order lines from dicts; unnamed columns are NULL."""
    names = [c.split()[0] for c in ORDER_COLS.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ORDER_COLS)


def keys(spark, values, name="k"):
    return spark.createDataFrame([(v,) for v in values], f"{name} bigint")


def test_purge_removes_every_copy_and_keeps_null_keys(spark):
    df = keys(spark, [1, 1, 2, None, None])
    assert sorted(purge_repeated_keys(df, "k").collect(), key=str) == sorted(
        [(2,), (None,), (None,)], key=str
    )


def test_purge_and_repeated_rows_split_the_input(spark):
    df = keys(spark, [1, 1, 2, None, None, 3, 3, 3])
    kept = purge_repeated_keys(df, "k").count()
    removed = rows_with_repeated_key(df, "k").count()
    assert (kept, removed) == (3, 5)


def test_keep_first_per_key(spark):
    df = keys(spark, [1, 1, 2, None, None])
    got = sorted([r.k for r in keep_first_per_key(df, "k").collect()], key=lambda v: (v is None, v))
    assert got == [1, 2, None, None]


def test_keep_first_by_order_column(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 1, "c")], "k bigint, o int, v string")
    got = sorted(keep_first_per_key(df, "k", order_by="o").collect())
    assert [tuple(r) for r in got] == [(1, 3, "a"), (2, 1, "c")]


def test_dedup_dispatches_on_keep(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 3, "a"), (2, 1, "c"), (None, 0, "n"), (None, 0, "n")],
        "k bigint, o int, v string",
    )
    none = sorted((tuple(r) for r in dedup(df, "k").collect()), key=str)
    assert none == sorted([(2, 1, "c"), (None, 0, "n"), (None, 0, "n")], key=str)
    first = sorted((tuple(r) for r in dedup(df, "k", keep="first", order_by="o").collect()), key=str)
    assert first == sorted([(1, 3, "a"), (2, 1, "c"), (None, 0, "n"), (None, 0, "n")], key=str)
    with pytest.raises(ValueError):
        dedup(df, "k", keep="last")


def test_conform_picks_renames_and_casts_quoted_columns(spark):
    df = spark.createDataFrame([("7", "x", 1.5)], "`Country Code` string, `Entity.Name` string, v double")
    schema = T.StructType([T.StructField("code", T.IntegerType())])
    out = conform(df, {"Country Code": "code", "Entity.Name": "entity"}, schema)
    assert out.columns == ["code", "entity"]
    assert out.schema["code"].dataType == T.IntegerType()
    assert tuple(out.first()) == (7, "x")
    assert conform(df).columns == df.columns


def test_sentinel_keys_leave_tables_unchanged(spark):
    data = spark.createDataFrame([(7,), (None,)], "app_id bigint")
    got = apps.null_keys_as_sentinel({"app_data": data}).collect()
    assert [tuple(r) for r in got] == [("app_data", 7), ("app_data", -1)]
    assert data.where(F.col("app_id").isNull()).count() == 1


def test_fill_price_and_upper_country(spark):
    df = spark.createDataFrame(
        [(None, "us"), (Decimal("1.99"), None), (Decimal("2.00"), " fr")],
        "price decimal(10,2), country_code string",
    )
    got = [tuple(r) for r in apps.upper_country(apps.fill_price(df)).collect()]
    assert got == [(Decimal("0.00"), "US"), (Decimal("1.99"), None), (Decimal("2.00"), " FR")]


def _apps(spark, ids, ratings=None):
    ratings = ratings or [4.0] * len(ids)
    return spark.createDataFrame(
        [(i, i + 100, f"app {i}", Decimal("0.00"), 1, r) for i, r in zip(ids, ratings)],
        "id bigint, app_id bigint, title string, price decimal(10,2), "
        "has_in_app_purchases int, user_rating_value double",
    )


def test_privacy_status_treats_unknown_as_not_friendly(spark):
    a = _apps(spark, [1, 2, 3, 4], [5.0, 3.0, 3.0, 3.0])
    labels = spark.createDataFrame(
        [(1, 0, 0), (2, 0, 1), (3, None, 0)],
        "app_table_id bigint, privacy_type_track int, privacy_type_linked int",
    )
    got = {r.privacy_status: r.avg_rating for r in apps.rating_by_privacy(a, labels).collect()}
    assert got == {"Privacy-Friendly": 5.0, "Non-Privacy-Friendly": 3.0}


def test_policy_coverage_counts_empty_urls_as_present(spark):
    a = _apps(spark, [1, 2, 3, 4])
    genres = spark.createDataFrame([(i, "g") for i in [1, 2, 3, 4]], "app_table_id bigint, genre_code string")
    policies = spark.createDataFrame(
        [(1, "x"), (2, ""), (3, None)], "app_table_id bigint, privacy_policy_url string"
    )
    row = apps.policy_coverage(a, genres, policies).collect()[0]
    assert (row.total_apps, row.apps_with_policies, row.percentage_with_policies) == (4, 2, 50.0)


def test_data_collected_skips_rows_with_a_null_flag(spark):
    a = _apps(spark, [1, 2])
    genres = spark.createDataFrame([(1, "g"), (2, "g")], "app_table_id bigint, genre_code string")
    labels = spark.createDataFrame(
        [(1, 1, 1), (2, 1, None)],
        "app_table_id bigint, privacy_type_track int, privacy_type_linked int",
    )
    assert apps.data_collection(a, genres, labels).collect()[0].data_collected == 2


def test_apps_without_policy_treats_blank_as_missing(spark):
    a = _apps(spark, [1, 2, 3, 4])
    policies = spark.createDataFrame(
        [(1, "https://x"), (2, " \t\n"), (3, None), (3, "")],
        "app_table_id bigint, privacy_policy_url string",
    )
    got = sorted(r.id for r in apps.apps_without_policy(a, policies).collect())
    assert got == [2, 3, 4]


def test_percent_labels(spark):
    df = spark.createDataFrame([(0.25,), (0.0,), (10.0,), (None,), (0.001,)], "x double")
    got = [r[0] for r in df.select(percent_label("x")).collect()]
    assert got == ["0.25%", "0%", "10%", "%", "0.001%"]


def test_rounded_ratios_keep_exact_ties(spark):
    df = spark.createDataFrame([(Decimal("1.0050"), 1), (Decimal("5.5"), 1000), (Decimal("-5.5"), 1000), (Decimal("1"), 0)], "a decimal(18,4), b bigint")
    got = df.select(round_money(exact_ratio("a", "b"), 2), round_money(exact_ratio("a", "b", 100), 1)).collect()
    assert [tuple(r) for r in got] == [(1.01, 100.5), (0.01, 0.6), (-0.01, -0.6), (None, None)]


def test_measures_that_are_double_round_their_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (2.5,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_double("x", 2)).collect()]
    assert got == [1.0, 0.13, -0.13, 2.5, -2.5]
    got0 = [r[0] for r in df.select(round_double("x", 0)).collect()]
    assert got0 == [1.0, 0.0, -0.0, 3.0, -3.0]


def test_missing_values_counts_rows_once(spark):
    df = orders(
        spark,
        [
            {"row_id": 1, "order_id": None, "segment": None, "customer_id": "c", "state": "s",
             "country": "x", "product_id": "p"},
            {"row_id": 2, "order_id": "o", "order_date": None, "segment": "s", "customer_id": "c",
             "state": "s", "country": "x", "product_id": "p"},
            {"row_id": 3, "order_id": "o", "order_date": datetime.date(2020, 1, 1),
             "segment": "s", "customer_id": "c", "state": "s", "country": "x", "product_id": "p"},
        ],
    )
    assert sales.missing_values(df).collect()[0].missing_values == 2
    assert sales.missing_values(df.limit(0)).collect()[0].missing_values == 0


def test_fingerprint_collisions_are_kept_unless_exact(spark):
    df = spark.createDataFrame(
        [(1, "ab", "c"), (2, "a", "bc"), (3, "abc", None)], "row_id bigint, x string, y string"
    )
    loose = duplicate_rows(df, ["x", "y"], "row_id").collect()
    assert sorted((r.unique_id, r.row_id, r.row_rank) for r in loose) == [("abc", 2, 2), ("abc", 3, 3)]
    assert duplicate_rows(df, ["x", "y"], "row_id", exact=True).count() == 0


def test_growth_uses_the_signed_previous_value(spark):
    rows = [
        {"row_id": i, "order_id": f"o{i}", "order_date": datetime.date(2015 + i, 1, 1),
         "profit": Decimal(p), "sales": Decimal(1), "quantity": 1}
        for i, p in enumerate(["100", "-50", "25", "0", "10"])
    ]
    got = [r.profit_growth_percentage for r in sales.yearly_trend(orders(spark, rows)).orderBy("order_year").collect()]
    assert got == [None, -150.0, -150.0, -100.0, None]


def test_return_rate_counts_distinct_orders(spark):
    day = datetime.date(2020, 5, 1)
    lines = orders(
        spark,
        [{"row_id": 1, "order_id": "A", "order_date": day}, {"row_id": 2, "order_id": "A", "order_date": day},
         {"row_id": 4, "order_id": "B", "order_date": day}, {"row_id": 5, "order_id": "C", "order_date": day}],
    )
    returns = spark.createDataFrame([("Yes", "A"), ("Yes", "A"), ("Yes", "B"), ("Yes", "Z")],
                                    "returned string, order_id string")
    row = sales.return_rate(lines, returns).collect()[0]
    assert (row.total_orders, row.returned_orders, row.return_percentage) == (3, 2, 66.66667)


def test_dense_rank_uses_unrounded_margin(spark):
    rows = []
    for i, (p, s) in enumerate([("2004", "10000"), ("2001", "10000"), ("4002", "20000"), ("1", "10")]):
        rows.append({"row_id": i, "category": "c", "sub_category": f"s{i}",
                     "profit": Decimal(p), "sales": Decimal(s)})
    got = sorted((r.sub_category, r.profit_margin, r.margin_rank) for r in sales.margin_rank(orders(spark, rows)).collect())
    assert got == [("s0", 20.0, 1), ("s1", 20.0, 2), ("s2", 20.0, 2), ("s3", 10.0, 3)]


@pytest.mark.parametrize("rank, group, column", [(sales.margin_rank, "sub_category", "margin_rank"), (sales.state_profit_rank, "state", "region_rank")])
def test_equal_margins_share_a_rank(spark, rank, group, column):
    rows = [{"row_id": i, "region": "East", group: f"s{i}", "profit": Decimal(p), "sales": Decimal(s)}
            for i, (p, s) in enumerate([("0.1", "0.3"), ("1.1", "3.3"), ("0.3", "0.9"), ("0.3333", "1"), ("1", "0")])]
    got = {r[group]: r[column] for r in rank(orders(spark, rows)).collect()}
    assert got == {"s0": 1, "s1": 1, "s2": 1, "s3": 2, "s4": 3}


def test_discount_measures(spark):
    day = datetime.date(2021, 2, 3)
    rows = [
        {"row_id": 1, "order_id": "A", "order_date": day, "region": "East", "sub_category": "Tables",
         "sales": Decimal("80"), "profit": Decimal("20"), "discount": Decimal("0.20"), "quantity": 1},
        {"row_id": 2, "order_id": "B", "order_date": day, "region": "East", "sub_category": "Tables",
         "sales": Decimal("300"), "profit": Decimal("30"), "discount": Decimal("0.00"), "quantity": 2},
    ]
    r = sales.top_profit(orders(spark, rows)).collect()[0]
    assert (r.cost, r.discount_value, r.undiscounted_revenue) == (345.0, 20.0, 400.0)
    assert (r.discount_percentage, r.average_discount, r.orders) == (5.0, 10.0, 2)


def test_full_discount_drops_out_of_quotient_sums(spark):
    day = datetime.date(2021, 2, 3)
    rows = [
        {"row_id": 1, "order_id": "A", "order_date": day, "region": "East", "sub_category": "Tables",
         "sales": Decimal("0"), "profit": Decimal("-5"), "discount": Decimal("1.00"), "quantity": 1},
        {"row_id": 2, "order_id": "B", "order_date": day, "region": "East", "sub_category": "Tables",
         "sales": Decimal("50"), "profit": Decimal("10"), "discount": Decimal("0.50"), "quantity": 1},
    ]
    r = sales.subcategory_analysis(orders(spark, rows), "Tables").collect()[0]
    assert (r.cost, r.undiscounted_revenue, r.discount_value, r.discount_percentage) == (80.0, 100.0, 50.0, 50.0)


def test_empty_input_gives_zero_counts_and_no_groups(spark):
    empty = orders(spark, [])
    assert tuple(sales.store_cardinalities(empty).collect()[0]) == (0, 0, 0, 0, 0)
    assert sales.yearly_trend(empty).count() == 0


def test_numbering_spreads_a_hot_group_and_matches_brute_force(spark):
    # A made-up table where one group holds half of all rows, with repeated ids.
    rows = [("hot", i // 2) for i in range(4000)] + [(f"g{i % 37}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    got = sorted(tuple(r) for r in number_rows(df, ["g"], ["id"], name="n", partitions=16).collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        ids = sorted(r[1] for r in rows if r[0] == g)
        expected += [(g, i, n + 1) for n, i in enumerate(ids)]
    rows_equal(got, sorted(expected), ordered=True)


def test_ship_mode_profit_counts_replays_once(spark):
    cols = (
        "row_id bigint, order_id string, ship_mode string, segment string, "
        "sales decimal(18,4), profit decimal(18,4), discount decimal(4,2)"
    )
    rows = [
        (1, "A", "First Class", "Consumer", Decimal("100"), Decimal("20"), Decimal("0.10")),
        (1, "A", "First Class", "Consumer", Decimal("100"), Decimal("20"), Decimal("0.10")),
        (2, "A", "First Class", "Consumer", Decimal("50"), Decimal("-5"), Decimal("0.30")),
        (3, "B", "Same Day", "Corporate", Decimal("0"), Decimal("0"), None),
    ]
    got = {r.ship_mode: r for r in sales.ship_mode_profit(spark.createDataFrame(rows, cols)).collect()}
    first = got["First Class"]
    assert (first.lines, first.orders, first.revenue, first.profit) == (2, 1, 150.0, 15.0)
    assert (first.profit_margin, first.average_discount) == (10.0, 20.0)
    same = got["Same Day"]
    assert same.profit_margin is None and same.average_discount is None


def test_retention_counts_each_customer_once_per_year(spark):
    d = datetime.date
    rows = [
        dict(row_id=1, customer_id="a", order_date=d(2020, 1, 5)),
        dict(row_id=2, customer_id="a", order_date=d(2020, 6, 1)),
        dict(row_id=3, customer_id="a", order_date=d(2022, 2, 2)),
        dict(row_id=4, customer_id="b", order_date=d(2020, 3, 3)),
        # the feed's placeholder date means "unknown" and starts no cohort
        dict(row_id=5, customer_id="b", order_date=d(1900, 1, 1)),
        dict(row_id=6, customer_id="c", order_date=d(2021, 7, 7)),
        dict(row_id=7, customer_id="c", order_date=d(2022, 1, 1)),
        dict(row_id=8, customer_id=None, order_date=d(2019, 1, 1)),
        dict(row_id=9, customer_id="d", order_date=None),
    ]
    got = {(r.cohort_year, r.order_year): tuple(r)[2:] for r in sales.customer_retention(orders(spark, rows)).collect()}
    assert got == {
        (2020, 2020): (0, 2, 2, 100.0),
        (2020, 2022): (2, 2, 1, 50.0),
        (2021, 2021): (0, 1, 1, 100.0),
        (2021, 2022): (1, 1, 1, 100.0),
    }


def test_developer_portfolio_counts_unlabelled_listings(spark):
    a = spark.createDataFrame(
        [(1, "dev", Decimal("0.00"), 4.0), (2, "dev", Decimal("1.99"), None),
         (3, None, Decimal("0.00"), 3.0), (4, "solo", Decimal("2.00"), 5.0)],
        "id bigint, developer string, price decimal(10,2), user_rating_value double",
    )
    labels = spark.createDataFrame(
        [(1, 0, 0), (2, 1, None), (3, 0, 1)],
        "app_table_id bigint, privacy_type_track int, privacy_type_linked int",
    )
    got = {r.developer: tuple(r)[1:] for r in apps.developer_portfolio(a, labels).collect()}
    assert got == {
        "dev": (2, 1, 4.0, 0.5, 2, 0.5),
        None: (1, 1, 3.0, 0.0, 1, 0.0),
        "solo": (1, 1, 5.0, 1.0, 0, None),
    }


def test_discount_break_even_is_the_lowest_losing_level(spark):
    D = Decimal
    rows = [
        dict(row_id=1, sub_category="Tables", discount=D("0.00"), sales=D("100"), profit=D("20")),
        # a replayed line counts once
        dict(row_id=1, sub_category="Tables", discount=D("0.00"), sales=D("100"), profit=D("20")),
        dict(row_id=2, sub_category="Tables", discount=D("0.20"), sales=D("50"), profit=D("-5")),
        dict(row_id=3, sub_category="Tables", discount=D("0.40"), sales=D("50"), profit=D("10")),
        dict(row_id=4, sub_category="Paper", discount=D("0.10"), sales=D("10"), profit=D("1")),
        dict(row_id=5, sub_category="Paper", discount=None, sales=D("99"), profit=D("-99")),
    ]
    got = {r.sub_category: tuple(r)[1:] for r in sales.discount_break_even(orders(spark, rows)).collect()}
    assert got == {"Tables": (3, 20.0, 0.2, 50.0), "Paper": (1, None, None, None)}


def test_sketches_count_empty_strings(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,), ("",)], "x string")
    assert approx_cardinalities(df, {"n": "x"}).first()["n"] == 3


def test_a_fully_discounted_level_can_lose_money(spark):
    rows = [(1, "S", Decimal("0.00"), 100, 20), (2, "S", Decimal("1.00"), 0, -30)]
    df = spark.createDataFrame(rows, "row_id bigint, sub_category string, discount decimal(4,2), sales int, profit int")
    df = df.withColumns({c: F.col(c).cast("decimal(18,4)") for c in ("sales", "profit")})
    assert sales.discount_break_even(df).first()["break_even_discount"] == 1.0
