"""Fits with a constant per group equal dense fits with a column for every constant."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from tablelens.plans import effects
from tablelens.plans.apps import cleaned_tables
from tablelens.sources.tables import load_known
from tests.conftest import data_dir


def dense_fit(x, y, *constants):
    """Coefficients of ``x``, None where undetermined, and classical standard errors."""
    dummies = [np.asarray(c)[:, None] == np.unique(c) for c in constants]
    design = np.column_stack([x, *dummies]).astype(float)
    rank = np.linalg.matrix_rank(design)
    fitted = np.linalg.lstsq(design, y, rcond=None)[0]
    free = len(y) - rank
    variance = ((y - design @ fitted) ** 2).sum() / free if free else None
    errors = np.sqrt(np.diag(np.linalg.pinv(design.T @ design)) * (variance or 0))
    out = []
    for k in range(x.shape[1]):
        if np.linalg.matrix_rank(np.delete(design, k, axis=1)) == rank:
            out.append((None, None))
        else:
            out.append((fitted[k], errors[k] if free else None))
    return out


def rating_tables(spark, rows):
    """App tables from (id, purchases, price, rating, genre, track, linked)."""
    apps = [(r[0], r[1], None if r[2] is None else Decimal(r[2]), r[3]) for r in rows]
    return (
        spark.createDataFrame(apps, "id long, has_in_app_purchases int, price decimal(10,2), user_rating_value double"),
        spark.createDataFrame([(r[0], r[4]) for r in rows], "app_table_id long, genre_code string"),
        spark.createDataFrame([(r[0], r[5], r[6]) for r in rows], "app_table_id long, privacy_type_track int, privacy_type_linked int"),
    )


def compare(found, expected):
    for (_, _, effect, error), (e, s) in zip(found, expected):
        assert (effect is None, error is None) == (e is None, s is None)
        assert effect is None or abs(effect - e) < 1e-9
        assert error is None or abs(error - s) < 1e-9


@pytest.mark.parametrize("case", ["plain", "constant", "same", "by_genre"])
def test_rating_drivers_equal_a_dense_fit(spark, case):
    draw = np.random.default_rng(4)
    factors, genre = draw.integers(0, 2, (300, 4)), draw.integers(0, 5, 300)
    if case == "constant":
        factors[:, 1] = 1
    if case == "same":
        factors[:, 3] = 1 - factors[:, 2]
    if case == "by_genre":
        factors[:, 0] = genre % 2
    rating = np.round(3 + factors @ [0.4, -0.3, 0.2, 0.1] + genre / 9 + draw.normal(size=300) / 3, 1)
    rows = [(i, int(f[0]), int(f[1]), float(r), f"g{g}" if g else None, int(f[2]), int(f[3])) for i, (f, r, g) in enumerate(zip(factors, rating, genre))]
    rows += [(900, 1, 1, None, "g1", 1, 1), (901, 1, 1, 2.0, "g1", None, 1), (None, 1, 1, 1.0, "g1", 0, 1)]
    found = effects.rating_drivers(*rating_tables(spark, rows)).collect()
    assert [r["factor"] for r in found] == list(effects.RATING_FACTORS) and {r["apps"] for r in found} == {300}
    expected = dense_fit(factors, rating, genre)
    assert sum(e is None for e, _ in expected) == {"plain": 0, "constant": 1, "same": 2, "by_genre": 1}[case]
    compare(found, expected)


def test_rating_drivers_of_few_apps(spark):
    two = [(1, 0, 0, 4.0, "g", 0, 0), (2, 1, 0, 3.0, "g", 0, 0)]
    found = [tuple(r) for r in effects.rating_drivers(*rating_tables(spark, two)).collect()]
    assert found[0][1:] == (2, pytest.approx(-1.0), None)
    assert [f[1:] for f in found[1:]] == [(2, None, None)] * 3
    empty = effects.rating_drivers(*rating_tables(spark, two[:0])).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, None, None)] * 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_drivers_of_whole_tables(spark, scale):
    found = effects.app_rating_drivers(spark, data_dir(scale)).collect()
    t = cleaned_tables(spark, data_dir(scale))
    apps, genres, labels = (t[n].toPandas() for n in ("app_data", "app_genre", "app_privacy_labels"))
    rows = apps.dropna(subset=["id"]).merge(genres.dropna(subset=["app_table_id"]), left_on="id", right_on="app_table_id")
    rows = rows.merge(labels.dropna(subset=["app_table_id"]), left_on="id", right_on="app_table_id")
    rows["paid"] = (rows["price"] > 0).astype(int)
    rows = rows.dropna(subset=["user_rating_value", *effects.RATING_FACTORS])
    assert {r["apps"] for r in found} == {len(rows)}
    genre = rows["genre_code"].fillna("none").to_numpy(str)
    compare(found, dense_fit(rows[list(effects.RATING_FACTORS)].to_numpy(float), rows["user_rating_value"].to_numpy(), genre))


@pytest.mark.parametrize("factor", [1, 7])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_elasticity_equals_a_dense_fit(spark, scale, factor):
    orders = load_known(spark, data_dir(scale), "order_lines")
    orders = orders.withColumn("sales", (orders["sales"] * factor).cast("decimal(18,4)"))
    found = {r["sub_category"]: r for r in effects.price_elasticity(orders).collect()}
    lines = orders.select("sub_category", "product_id", "order_date", "sales", "quantity").toPandas().dropna()
    lines["year"] = [d.year for d in lines["order_date"]]
    lines["sales"] = lines["sales"].astype(float)
    points = lines.groupby(["sub_category", "product_id", "year"], as_index=False)[["sales", "quantity"]].sum()
    points = points[(points["sales"] > 0) & (points["quantity"] > 0)]
    assert set(found) == set(points["sub_category"])
    for name, own in list(points.groupby("sub_category"))[:6]:
        price = np.log(own["sales"] / own["quantity"]).to_numpy()[:, None]
        ((expected, _),) = dense_fit(price, np.log(own["quantity"]).to_numpy(), own["product_id"].to_numpy(str), own["year"])
        row = found[name]
        assert (row["products"], row["points"]) == (own["product_id"].nunique(), len(own))
        assert row["elasticity"] == (None if expected is None else pytest.approx(expected, rel=1e-7))


def test_elasticity_needs_prices_that_move_by_themselves(spark):
    made = []
    for kind, prices in {"still": [[10, 10], [3, 3]], "together": [[10, 20], [3, 6]], "apart": [[10, 20], [3, 3]]}.items():
        for product, yearly in enumerate(prices):
            for year, price in enumerate(yearly):
                units = 8 // (1 + year) if yearly == [10, 20] else 8
                made.append((kind, f"p{product}", f"20{20 + year}-05-01", Decimal(price * units), units))
    made += [("once", "p", "2020-01-01", Decimal(5), 1), ("free", "p", "2020-01-01", Decimal(0), 1)]
    orders = spark.createDataFrame(made, "sub_category string, product_id string, order_date string, sales decimal(18,4), quantity int")
    found = {r["sub_category"]: r["elasticity"] for r in effects.price_elasticity(orders.withColumn("order_date", orders["order_date"].cast("date"))).collect()}
    assert found == {"still": None, "together": None, "apart": pytest.approx(-1.0), "once": None}
