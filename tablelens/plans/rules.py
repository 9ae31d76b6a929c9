"""Columns that nearly always determine another column, and the rows that break such a rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.sources.storage import source_version, storage_root
from tablelens.sources.tables import load_known, stored_version

RULE_COLUMNS = (
    "order_id", "order_date", "ship_mode", "customer_id", "segment", "country", "state", "region",
    "product_id", "category", "sub_category", "product_name",
)
MOST_BREAKS = 0.01

# Columns with up to so many values have these counted before pairs are looked at.
MOST_COUNTED = 10_000

# One in so many groups of rows is looked at to rule out pairs of columns.
ONE_GROUP_IN = 16


def _usual(count: str, value: str):
    """The most frequent value of a group, the lowest of equally frequent ones, and its count."""
    return F.min(F.struct((-F.col(count)).alias("less"), F.col(value).alias("value")))


def _marked(rows: DataFrame, hashed: Column, wanted: DataFrame) -> DataFrame:
    """Add ``maybe``: false only if ``hashed`` of a row surely isn't among the hashes ``wanted``.

    Hashes become bits of a table of 2 MB at most, which is broadcast, so that a join with few
    matches shuffles few rows. The more hashes there are, the more rows are true without a match.
    """
    word = F.shiftright(hashed.bitwiseAND(F.lit(2**24 - 1)), 6)
    bit = lambda h: h.bitwiseAND(F.lit(63)).cast("int")
    wanted = wanted.toDF("_h").select(F.shiftright(F.col("_h").bitwiseAND(F.lit(2**24 - 1)), 6).alias("_word"), bit(F.col("_h")).alias("_bit"))
    bits = wanted.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")).checkpoint()
    found = rows.join(F.broadcast(bits), word == F.col("_word"), "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("_bits", bit(hashed)) == 1, F.lit(False)).alias("maybe"))


def lines_once(lines: DataFrame, columns: Sequence[str], key: str = "row_id") -> DataFrame:
    """One row per ``key`` with ``columns``, where rows that share a key are copies.

    Only keys are shuffled, and the rows whose key may repeat.
    """
    storage_root(lines.sparkSession)
    repeated = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.xxhash64(key))
    marked = _marked(lines.select(key, *columns), F.xxhash64(key), repeated)
    return marked.where("NOT maybe").drop("maybe").union(marked.where("maybe").drop("maybe").distinct().checkpoint())


def possible_rules(rows: DataFrame, columns: Sequence[str], key: str, most_breaks: float) -> list[int]:
    """The pairs of columns that aren't proven to be no rule, numbered as by ``determined_values``.

    Splitting the rows of a value into groups, or leaving groups out, never adds breaks, and a group
    with n different second values has n - 1 breaks or more. So a share of small groups is enough to
    rule out most pairs; all others have to be counted in full.
    """
    size, text = len(columns), [F.col(c).cast("string") for c in columns]
    total, *kinds = rows.agg(F.count(F.lit(1)), *(F.approx_count_distinct(c) for c in text)).first()
    entry = lambda i, *more: F.struct(F.lit(i).alias("first"), text[i].alias("value"), *more)
    # Rows without a column's most frequent value bound the misfits; a column of many values has no frequent one.
    few = [entry(i) for i in range(size) if kinds[i] <= MOST_COUNTED]
    misfits = [total] * size
    if few:
        counts = rows.select(F.inline(F.array(*few))).where("value IS NOT NULL").groupBy("first", "value").agg(F.count(F.lit(1)).alias("n"))
        for first, n in counts.groupBy("first").agg(F.sum("n") - F.max("n")).collect():
            misfits[first] = n
    # Groups of about eight rows; a group's second values are kept as 16 bits for each column.
    bit = lambda j: F.coalesce(F.call_function("shiftleft", F.lit(1).cast("long"), (F.pmod(F.xxhash64(text[j]), F.lit(16)) + j % 4 * 16).cast("int")), F.lit(0).cast("long"))
    words = [reduce(lambda x, y: x.bitwiseOR(y), map(bit, range(k, min(k + 4, size)))).alias(f"w{k // 4}") for k in range(0, size, 4)]
    part = lambda i: F.pmod(F.xxhash64(key), F.lit(max(1, total // (8 * max(1, kinds[i]))))).alias("part")
    groups = rows.select(*words, F.inline(F.array(*(entry(i, part(i)) for i in range(size)))))
    groups = groups.where("value IS NOT NULL").where(F.pmod(F.xxhash64("value", "part", "first"), F.lit(ONE_GROUP_IN)) == 0)
    groups = groups.groupBy("first", "value", "part").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(len(words))))
    different = lambda j: F.bit_count(F.shiftrightunsigned(f"w{j // 4}", j % 4 * 16).bitwiseAND(F.lit(65535)))
    least = groups.groupBy("first").agg(*(F.sum(F.greatest(different(j) - 1, F.lit(0))) for j in range(size))).collect()
    return sorted(i * size + j for i, *breaks in least for j in range(size) if i != j and misfits[j] and breaks[j] <= misfits[j] * most_breaks)


def determined_values(rows: DataFrame, columns: Sequence[str], pairs: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Measure for ordered ``pairs`` of columns how well the first determines the second.

    Returns the pairs as ``pair, considered, breaks, misfits`` and, for first values on rows that
    differ, the usual second value as ``pair, value, n, usual, usual_n``. A pair is numbered
    ``first * len(columns) + second``. Rows count where both are known and the first value is on
    at least two of them. Rows are counted by a first value with all its second values, which are
    mostly the same; only where they differ is each pair counted by itself.
    """
    size, text = len(columns), [F.col(c).cast("string") for c in columns]
    seconds = {i: [p for p in pairs if p // size == i] for i in sorted({p // size for p in pairs})}
    entries = [F.struct(F.lit(k).alias("first"), text[i].alias("value"), F.array(*(text[p % size] for p in own)).alias("found")) for k, (i, own) in enumerate(seconds.items())]
    rows_of = rows.select(F.inline(F.array(*entries))).where("value IS NOT NULL")
    together = rows_of.groupBy("first", "value", "found").agg(F.count(F.lit(1)).alias("n"))
    together = together.withColumn("differ", F.count(F.lit(1)).over(Window.partitionBy("first", "value")) > 1).where("differ OR n > 1")
    numbers = F.array(*(F.array(*map(F.lit, own)) for own in seconds.values()))
    each = together.select("first", F.when(F.col("differ"), F.col("value")).alias("value"), "n", F.posexplode("found").alias("at", "b")).where("b IS NOT NULL")
    counts = each.groupBy(numbers[F.col("first")][F.col("at")].alias("pair"), "value", "b").agg(F.sum("n").alias("n")).checkpoint()
    values = counts.where("value IS NOT NULL").groupBy("pair", "value").agg(F.sum("n").alias("n"), _usual("n", "b").alias("u"))
    values = values.select("pair", "value", "n", F.col("u.value").alias("usual"), (-F.col("u.less")).alias("usual_n")).checkpoint()
    # How often each second value occurs, without the rows of first values that occur once.
    single = values.where("n = 1").select("pair", F.col("usual").alias("b"), F.lit(-1).cast("long").alias("n"))
    common = counts.select("pair", "b", "n").union(single).groupBy("pair", "b").agg(F.sum("n").alias("n"))
    common = common.groupBy("pair").agg(F.max("n").alias("most"), F.sum("n").alias("considered"))
    broken = values.groupBy("pair").agg(F.sum(F.col("n") - F.col("usual_n")).alias("breaks"))
    breaks = F.coalesce("breaks", F.lit(0).cast("long")).alias("breaks")
    return common.join(broken, "pair", "left").select("pair", "considered", breaks, (F.col("considered") - F.col("most")).alias("misfits")), values


def find_rules(rows: DataFrame, columns: Sequence[str] = RULE_COLUMNS, key: str = "row_id", most_breaks: float = MOST_BREAKS) -> tuple[DataFrame, DataFrame]:
    """Return the rules that hold nearly always, and the rows of ``rows`` that break them.

    The first column determines the second if rows with another than the usual value are at most
    ``most_breaks`` of those that don't have the second column's most frequent value. There must be
    some of the latter, so columns of unique or nearly constant values make no rule. At most one
    row per pair of columns reaches the driver.
    """
    storage_root(rows.sparkSession)
    # Without any, one pair is measured all the same, so that the results have their columns.
    possible = possible_rules(rows, columns, key, most_breaks) or [1]
    measured, values = determined_values(rows, columns, possible)
    size = len(columns)
    rules = measured.where((F.col("misfits") > 0) & (F.col("breaks") <= F.col("misfits") * most_breaks))
    found = [r["pair"] for r in rules.orderBy("pair").select("pair").collect()]
    names = F.array(*map(F.lit, columns))
    first, second = names[F.floor(F.col("pair") / size).cast("int")], names[F.col("pair") % size]
    rules = rules.select(first.alias("determinant"), second.alias("dependent"), "considered", "breaks", "misfits")
    text = {c: F.col(c).cast("string") for c in columns}
    pair = "struct<pair:int,value:string,found:string>"
    checks = [F.struct(F.lit(p).alias("pair"), text[columns[p // size]].alias("value"), text[columns[p % size]].alias("found")).cast(pair) for p in found]
    checked = rows.select(key, F.explode(F.array(*checks).cast(f"array<{pair}>")).alias("c")).select(key, "c.*").dropna()
    broken = values.where((F.col("n") > F.col("usual_n")) & F.col("pair").isin(found)).select("pair", "value", "usual")
    same = F.xxhash64("pair", "value")
    checked = _marked(checked, same, broken.select(same)).where("maybe").drop("maybe")
    breaking = checked.join(broken, ["pair", "value"]).where("found != usual")
    return rules, breaking.select(first.alias("determinant"), second.alias("dependent"), key, "value", "found", "usual")


def sales_broken_rules(spark: SparkSession, location: str) -> DataFrame:
    """Store the rules that order lines follow, and return the lines that break them."""
    lines = load_known(spark, location, "order_lines")
    version = source_version(spark, lines, "rules-v1")
    rules, breaking = find_rules(lines_once(lines, RULE_COLUMNS))
    stored_version(spark, rules, "order_line_rules", "rules-v1", version=version)
    return breaking
