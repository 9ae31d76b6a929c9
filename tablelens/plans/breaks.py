"""When a series moved to a lastingly different level."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans.sales import known_date
from tablelens.sources.tables import load_known

LEAST_MONTHS = 12
# Price of a cut in units of noise times the logarithm of the number of months.
CUT_PRICE = 3


def best_phases(values: list[int], least: int = LEAST_MONTHS, price: float = CUT_PRICE) -> list[int]:
    """Cut a series into phases of at least ``least`` values and return where each begins.

    The cost is the squared distance of all values from their phase's mean, plus for each cut
    ``price * ln(n) * v``, where v is half the mean squared step between neighbours. Dynamic
    programming finds the cheapest cutting for each number of cuts, in exact fractions, so ties are
    true ones: they go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    sums, squares = [0], [0]
    for value in values:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)
    apart = lambda i, j: squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)
    # For each start, the cheapest way to cut the rest, and where its later phases begin.
    rest = {i: (apart(i, n), ()) for i in range(n - least + 1)} if n >= 2 * least else {0: (apart(0, n), ())}
    best, cuts = [rest[0]], 1
    while (cuts + 1) * least <= n:
        last = n - (cuts + 1) * least
        rest = {i: min((apart(i, j) + rest[j][0], (j, *rest[j][1])) for j in range(i + least, n - cuts * least + 1)) for i in range(last + 1)}
        best.append(rest[0])
        cuts += 1
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    penalty = price * log(n) * steps / (2 * (n - 1)) if n > 1 else 0.0
    chosen = min(range(len(best)), key=lambda k: (float(best[k][0]) + k * penalty, k))
    return [0, *best[chosen][1]]


def revenue_breaks(orders: DataFrame) -> DataFrame:
    """Phases of each region's monthly revenue: ``region, first_month, last_month, months, mean_revenue``.

    Spark sums the lines to one row per region and month; a region's series is one small group.
    """
    monthly = (
        orders.select("region", F.trunc(known_date(), "month").alias("month"), "sales")
        .dropna(subset=["month", "sales"])
        .groupBy("region", "month")
        .agg(F.sum("sales").alias("revenue"))
    )

    def phases(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month").reset_index(drop=True)
        revenue = [int(v.scaleb(4)) for v in series["revenue"]]
        starts = best_phases(revenue)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "region": [series["region"][0]] * len(starts),
            "first_month": [series["month"][i] for i in starts],
            "last_month": [series["month"][j - 1] for j in ends],
            "months": [j - i for i, j in zip(starts, ends)],
            "mean_revenue": [float(Fraction(sum(revenue[i:j]), 10_000 * (j - i))) for i, j in zip(starts, ends)],
        })

    return monthly.groupBy("region").applyInPandas(phases, "region string, first_month date, last_month date, months int, mean_revenue double")


def sales_revenue_breaks(spark: SparkSession, location: str) -> DataFrame:
    return revenue_breaks(load_known(spark, location, "order_lines"))
