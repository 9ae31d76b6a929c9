"""Groups of linked values (connected components) of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component``: each linked value and the smallest value it is linked to by any chain.

    Every step links each node's larger neighbours to the smallest node nearby, then each node to
    the smallest of its smaller neighbours. That keeps the number of links bounded and settles in a
    few steps even for long chains. Rows with a NULL are ignored; values without a link don't appear.
    """
    storage_root(links.sparkSession)
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(nearest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct().checkpoint()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        smaller = larger.join(smallest, F.col("a") == F.col("node"))
        after = smaller.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        after = after.where("a != b").distinct().checkpoint()
        state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state(after) == state(links):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(after.select("b", "b").distinct())
        links = after
