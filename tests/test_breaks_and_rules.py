"""Phases against all possible cuttings, rules against a plain count, and subtotals."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, permutations, product
from math import log

import pytest

from tablelens.plans import breaks, rules
from tablelens.plans.sales import distinct_lines
from tablelens.sources.tables import load_known
from tests.conftest import data_dir


def cheapest_cutting(values, least, price):
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    found = []
    for k in range(max(1, n // least)):
        for cuts in combinations(range(1, n), k):
            borders = [0, *cuts, n]
            parts = [values[i:j] for i, j in zip(borders, borders[1:])]
            if k == 0 or min(map(len, parts)) >= least:
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
                found.append((round(cost + price * log(n) * noise * k, 6), k, borders[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_phases_are_the_cheapest_cutting(seed):
    draw = random.Random(seed)
    level, values = 50, []
    for _ in range(draw.choice([1, 5, 6, 11, 14])):
        level = draw.choice([level, level, level, 20, 90])
        values.append(level + draw.randint(-9, 9) * (seed % 4 > 0))
    assert breaks.best_phases(values, least=3, price=0.5) == cheapest_cutting(values, 3, 0.5)
    assert breaks.best_phases([7 * v for v in values], least=3, price=0.5) == breaks.best_phases(values, least=3, price=0.5)


def test_revenue_phases_per_region(spark):
    month = lambda n: dt.date(2015 + n // 12, n % 12 + 1, 3)
    rows = [("East", month(n), Decimal(100 + n % 2 + 50 * (n >= 20))) for n in range(40)]
    rows += [(None, month(n), Decimal(5)) for n in range(0, 60, 2)] + [("West", month(3), Decimal(1)), ("West", dt.date(1900, 1, 1), Decimal(9)), ("East", None, Decimal(9)), ("East", month(1), None)]
    found = breaks.revenue_breaks(spark.createDataFrame(rows, "region string, order_date date, sales decimal(18,4)")).collect()
    first = lambda n: month(n).replace(day=1)
    assert sorted(map(tuple, found), key=str) == sorted([
        ("East", first(0), first(19), 20, 100.5), ("East", first(20), first(39), 20, 150.5), (None, first(0), first(58), 30, 5.0), ("West", first(3), first(3), 1, 1.0),
    ], key=str)


def plain_rules(lines, columns, most=0.01):
    """Rules and breaking rows by counting each pair of columns in Python."""
    found = []
    for a, b in permutations(columns, 2):
        known = [(str(r[a]), str(r[b]), r["row_id"]) for r in lines if r[a] is not None and r[b] is not None]
        often = Counter(x for x, _, _ in known)
        known = [k for k in known if often[k[0]] > 1]
        usual = {}
        for (x, y), n in Counter(k[:2] for k in known).items():
            usual[x] = min(usual.get(x, (0, y)), (-n, y))
        broken = [(a, b, i, x, y, usual[x][1]) for x, y, i in known if usual[x][1] != y]
        misfits = len(known) - max(Counter(y for _, y, _ in known).values(), default=0)
        if misfits and len(broken) <= most * misfits:
            found.append(((a, b), broken))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_broken_rules_match_a_plain_count(spark, scale):
    lines = distinct_lines(load_known(spark, data_dir(scale), "order_lines"), rules.RULE_COLUMNS)
    expected = plain_rules(lines.collect(), rules.RULE_COLUMNS)
    kept, _ = rules.find_rules(lines)
    found = rules.sales_broken_rules(spark, data_dir(scale)).collect()
    assert sorted((r["determinant"], r["dependent"]) for r in kept.collect()) == sorted(pair for pair, _ in expected)
    assert sorted(map(tuple, found)) == sorted(row for _, broken in expected for row in broken)
    assert ("product_id", "category") in {pair for pair, _ in expected}


def test_planted_break_and_columns_without_rules(spark):
    rows = [(i, f"p{i % 20}", "ab"[i % 20 % 2], f"u{i}", "same") for i in range(2000)] + [(2000, "p1", "a", "u", "same"), (2001, None, "a", "v", None)]
    table = spark.createDataFrame(rows, "row_id long, product string, kind string, code string, fixed string")
    kept, broken = rules.find_rules(table, ["product", "kind", "code", "fixed"])
    assert [(r["determinant"], r["dependent"], r["considered"], r["breaks"]) for r in kept.collect()] == [("product", "kind", 2001, 1)]
    assert [tuple(r) for r in broken.collect()] == [("product", "kind", 2000, "p1", "a", "b")]
    assert rules.find_rules(table.limit(0), ["product", "kind"])[1].count() == 0


def test_only_pairs_that_may_be_rules_are_counted_in_full(spark):
    rows = [(i, f"o{i // 2}", f"p{i * 7919 % 400}", "abcd"[i * 7919 % 400 % 4], f"c{i * 31 % 997}") for i in range(8000)]
    table = spark.createDataFrame(rows + rows[::9], "row_id long, basket string, product string, kind string, buyer string")
    columns = ["basket", "product", "kind", "buyer"]
    once = rules.lines_once(table, columns)
    assert sorted(map(tuple, once.collect())) == sorted(rows)
    assert rules.possible_rules(once, columns, "row_id", 0.01) == [columns.index("product") * 4 + columns.index("kind")]
