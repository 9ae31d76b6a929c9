"""What one factor does by itself: least-squares fits that compare like with like.

Both fits give every group a constant of its own, so only differences within groups count.
Spark removes the group means while it sums squares and products; what is left to solve has
one row per factor or calendar year, whatever the size of the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.plans.apps import cleaned_tables
from tablelens.sources.tables import load_known

RATING_FACTORS = ("has_in_app_purchases", "paid", "privacy_type_track", "privacy_type_linked")
# Smallest share of a factor's variation, relative to all of it, that counts as variation of its own.
OWN_SHARE = 1e-10


def within_group_products(rows: DataFrame, target: str, factors: list[str], group: str) -> tuple[int, int, np.ndarray]:
    """Return the number of rows and groups, and sums of products of deviations from group means.

    The matrix has the factors in order and the target last.
    """
    names = [*factors, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    values = [F.col(n).cast("double") for n in names]
    sums = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        *(F.sum(v).alias(f"s{i}") for i, v in enumerate(values)),
        *(F.sum(values[i] * values[j]).alias(f"p{i}_{j}") for i, j in pairs),
    )
    about_means = [F.sum(F.col(f"p{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")).alias(f"p{i}_{j}") for i, j in pairs]
    total = sums.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), *about_means).first()
    matrix = np.zeros((len(names), len(names)))
    for i, j in pairs:
        matrix[i, j] = matrix[j, i] = total[f"p{i}_{j}"] or 0.0
    return total["rows"] or 0, total["groups"], matrix


def solve_effects(rows: int, groups: int, products: np.ndarray) -> list[tuple[float | None, float | None]]:
    """Return each factor's effect and standard error, None where the data don't determine them.

    A factor is undetermined if it never varies within a group, or if other factors together
    always vary with it.
    """
    inner, with_target, target = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    scale = np.sqrt(np.maximum(np.diag(inner), 0))
    varies = scale > 1e-9 * np.sqrt(max(rows, 1))
    scale = np.where(varies, scale, 1)
    sizes, axes = np.linalg.eigh(np.where(np.outer(varies, varies), inner / np.outer(scale, scale), 0))
    used = sizes > OWN_SHARE
    unknown = ~varies | (np.abs(axes[:, ~used]) > 1e-5).any(axis=1)
    inverse = axes[:, used] / sizes[used] @ axes[:, used].T / np.outer(scale, scale)
    effects = inverse @ with_target
    free = rows - groups - int(used.sum())
    variance = max(target - effects @ with_target, 0) / free if free > 0 else None
    errors = [None if variance is None else float(np.sqrt(variance * v)) for v in np.diag(inverse)]
    return [(None, None) if u else (float(e), s) for u, e, s in zip(unknown, effects, errors)]


def rating_drivers(apps: DataFrame, genres: DataFrame, privacy: DataFrame) -> DataFrame:
    """Effect of purchases, price, tracking and data linking on ratings of apps in the same genre.

    One row per factor: ``factor, apps, effect, std_error``. Apps without a rating, a genre row or
    one of the factors are left out.
    """
    spark = apps.sparkSession
    genre = genres.select(F.col("app_table_id").alias("_genre_of"), "genre_code")
    label = privacy.select(F.col("app_table_id").alias("_label_of"), "privacy_type_track", "privacy_type_linked")
    # Ratings lie about 3, which keeps the sums of squares small.
    rows = (
        apps.select("id", "has_in_app_purchases", (F.col("price") > 0).cast("int").alias("paid"), (F.col("user_rating_value") - 3).alias("_rating"))
        .join(genre, F.col("id") == F.col("_genre_of"))
        .join(label, F.col("id") == F.col("_label_of"))
        .dropna(subset=["_rating", *RATING_FACTORS])
    )
    count, groups, products = within_group_products(rows, "_rating", list(RATING_FACTORS), "genre_code")
    found = [(name, count, *effect) for name, effect in zip(RATING_FACTORS, solve_effects(count, groups, products))]
    return spark.createDataFrame(found, "factor string, apps bigint, effect double, std_error double")


def _elasticity(years: pd.DataFrame) -> pd.DataFrame:
    """Fit one sub-category from sums per calendar year and set of years that a product was sold in."""
    names = sorted(years["order_year"].unique())
    place = {year: i for i, year in enumerate(names)}
    own, price, units = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for row in years.itertuples():
        here = place[row.order_year]
        own[here, here] += row.points
        own[here, [place[y] for y in row.sold_in]] -= row.points / len(row.sold_in)
        price[here] += row.price
        units[here] += row.units
    # Take out of both what the years explain beyond the products' means.
    explained = np.linalg.lstsq(own, np.stack([price, units], axis=1), rcond=1e-12)[0]
    varied = years["price_price"].sum()
    left = varied - price @ explained[:, 0]
    together = years["price_units"].sum() - price @ explained[:, 1]
    points = int(years["points"].sum())
    determined = left > max(OWN_SHARE * varied, 1e-20 * points)
    products = sum(n / len(s) for n, s in zip(years["points"], years["sold_in"]))
    return pd.DataFrame({
        "sub_category": years["sub_category"].iloc[:1], "products": [round(products)], "points": [points],
        "elasticity": [together / left if determined else None],
    })


def price_elasticity(orders: DataFrame) -> DataFrame:
    """Per sub-category, per cent more units sold for a price that is one per cent higher.

    A point is one product and calendar year. The fit gives each product and each year a constant,
    so it sees only how a product's own price moves against that year's general growth. Products
    sold in the same years are summed together, so one sub-category has a few rows per set of years.
    """
    known = orders.select("sub_category", "product_id", F.year("order_date").alias("order_year"), "sales", "quantity").dropna()
    points = (
        known.groupBy("sub_category", "product_id", "order_year")
        .agg(F.sum("quantity").alias("_units"), F.sum("sales").alias("_sales"))
        .where("_units > 0 AND _sales > 0")
    )
    points = points.withColumns({"_y": F.ln("_units"), "_x": F.ln(F.col("_sales").cast("double") / F.col("_units"))})
    product = Window.partitionBy("sub_category", "product_id")
    apart: dict[str, Column] = {c: F.col(c) - F.avg(c).over(product) for c in ("_x", "_y")}
    apart["sold_in"] = F.sort_array(F.collect_list("order_year").over(product))
    sums = points.withColumns(apart).groupBy("sub_category", "sold_in", "order_year").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("_x").alias("price"),
        F.sum("_y").alias("units"),
        F.sum(F.col("_x") * F.col("_x")).alias("price_price"),
        F.sum(F.col("_x") * F.col("_y")).alias("price_units"),
    )
    return sums.groupBy("sub_category").applyInPandas(
        _elasticity, "sub_category string, products bigint, points bigint, elasticity double"
    )


def app_rating_drivers(spark: SparkSession, location: str) -> DataFrame:
    t = cleaned_tables(spark, location, ["app_data", "app_genre", "app_privacy_labels"])
    return rating_drivers(t["app_data"], t["app_genre"], t["app_privacy_labels"])


def sales_price_elasticity(spark: SparkSession, location: str) -> DataFrame:
    return price_elasticity(load_known(spark, location, "order_lines"))
