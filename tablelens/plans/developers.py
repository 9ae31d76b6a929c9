"""Developers listed under several spellings, found without comparing all names with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.components import connected_components
from tablelens.sources.tables import load_known

# Shortest core in which a single changed letter still means the same name.
LEAST_LETTERS = 5


def name_core(name: str) -> Column:
    """The letters and digits of a name in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _edit_keys(core: str) -> Column:
    """Keys that two cores share if one becomes the other by one edit of letters.

    A core with a letter left out is marked ``-``. One with a letter replaced by a blank, or with two
    neighbouring letters in order behind a blank, is marked with the edit and equal for both cores.
    """
    text = F.col(core)
    before, after = lambda i: F.substring(text, F.lit(1), i - 1), lambda i, n: F.substring(text, i + n, F.length(text))
    letter = lambda i: F.substring(text, i, F.lit(1))
    places = F.sequence(F.lit(1), F.length(text))
    is_letter = lambda i: letter(i).rlike(r"^\p{L}")
    left_out = F.transform(F.filter(places, is_letter), lambda i: F.concat(F.lit("-"), before(i), after(i, 1)))
    replaced = F.transform(F.filter(places, is_letter), lambda i: F.concat(F.lit("="), before(i), F.lit(" "), after(i, 1)))
    pairs = F.filter(places, lambda i: is_letter(i) & is_letter(i + 1) & (letter(i) != letter(i + 1)))
    swapped = F.transform(
        pairs, lambda i: F.concat(F.lit("x"), before(i), F.lit(" "), F.least(letter(i), letter(i + 1)), F.greatest(letter(i), letter(i + 1)), after(i, 2))
    )
    return F.array_distinct(F.concat(left_out, replaced, swapped))


def similar_cores(cores: DataFrame) -> DataFrame:
    """Link cores that differ by one letter: ``a, b``.

    Cores meet in groups by key. Each group is linked to its first core, so it never lists pairs.
    A key with a letter left out only counts where the shorter core exists too.
    """
    long = cores.where(F.length("core") >= LEAST_LETTERS)
    keys = long.select("core", F.explode(_edit_keys("core")).alias("key"))
    whole = long.select(F.concat(F.lit("-"), "core").alias("key"), F.col("core").alias("first"))
    shared = keys.where("key NOT LIKE '-%'").groupBy("key").agg(F.min("core").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(whole.union(shared.select("key", "first")), "key").select(F.col("core").alias("a"), F.col("first").alias("b")).where("a != b")


def developer_names(apps: DataFrame) -> DataFrame:
    """Give each developer name the most used spelling among all names linked to it.

    Names are linked if their letters and digits are equal in any case, or differ by one letter left
    out, added or replaced or by two neighbours swapped. Digits never differ, and shorter names than
    five characters must be equal. Returns ``developer, main_name, spellings, listings``.
    """
    names = apps.where("developer IS NOT NULL").groupBy("developer").agg(F.count(F.lit(1)).alias("n"))
    names = names.withColumn("core", name_core("developer"))
    groups = connected_components(similar_cores(names.select("core").where("core != ''").distinct()))
    # A name without a letter or digit stays by itself.
    own = F.when(F.col("core") == "", F.concat(F.lit(" "), "developer")).otherwise(F.coalesce("component", "core"))
    grouped = names.join(groups, F.col("core") == F.col("node"), "left").select("developer", "n", own.alias("group"))
    mains = grouped.groupBy("group").agg(
        F.min(F.struct(-F.col("n"), "developer"))["developer"].alias("main_name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("listings"),
    )
    return grouped.join(mains, "group").select("developer", "main_name", "spellings", "listings")


def app_developer_names(spark: SparkSession, location: str) -> DataFrame:
    return developer_names(load_known(spark, location, "app_data"))
