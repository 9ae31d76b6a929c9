"""Loading tables, storing new versions and laying tables out for joins and filters.

A table named ``name`` under a location is read from ``<location>/<name>.parquet``, which
may be one Parquet file or a folder of them. Nothing here changes a table in place:
cleaning produces a new version at a new path, and layouts are extra copies named for the
version they were made from, so skip-if-present never serves stale rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.sources.schemas import SCHEMAS
from tablelens.sources.storage import is_complete, list_dirs, source_version, storage_root


class SchemaMismatch(ValueError):
    """A file's columns cannot take the declared types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name}: found {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def load_declared(
    spark: SparkSession, path: str, schema: T.StructType, what: str = "table"
) -> DataFrame:
    """Read Parquet at ``path`` under a declared schema, failing on any type mismatch.

    The check reads only file footers. Declared columns come first in declared order;
    columns the declaration does not know pass through unchanged after them.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    declared = [f.name for f in schema.fields]
    extra = [c for c in df.columns if c not in declared]
    return df.select(*declared, *extra)


def conform(
    df: DataFrame, renames: dict[str, str] | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Pick, rename and type columns in one projection.

    ``renames`` maps source names (which may contain spaces or punctuation) to output
    names, and only those columns are kept, in that order; without it every column is
    kept. ``schema`` casts output columns to its types by name. Casting follows Spark's
    rules, so a value that does not fit becomes NULL under the default settings.
    """
    pairs = list(renames.items()) if renames else [(c, c) for c in df.columns]
    types = {f.name: f.dataType for f in schema.fields} if schema else {}
    cols = []
    for source, name in pairs:
        c = df["`" + source.replace("`", "``") + "`"]
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def load_known(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of the known raw tables under its declared schema."""
    return load_declared(spark, table_path(location, name), SCHEMAS[name], name)


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows for inspection. Without ``order_by`` which rows is not defined."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def stored_version(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    step: str,
    location: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Store ``df`` once per input version and return the stored table.

    The path is named for ``step`` and the version of the input files (or ``version``
    when the caller already knows it), so running again on unchanged inputs reads the
    stored copy instead of writing another; a changed input gives a new version next to
    the old one.
    """
    root = location or storage_root(spark) + "/versions"
    path = f"{root}/{name}/v-{version or source_version(spark, df, step)}"
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ensure_bucketed(
    df: DataFrame,
    layout: str,
    keys: Sequence[str],
    buckets: int | None = None,
    location: str | None = None,
) -> DataFrame:
    """Lay ``df`` out in buckets by ``keys``, sorted within buckets, unless that layout exists.

    Equally bucketed tables join on their keys without a shuffle. The layout is stored as
    an external table under the storage root and registered in the session catalog; an
    existing layout for the same input version is only registered again, never rewritten.
    Its folder is named for the number of buckets it was written with, which ``buckets``
    (by default the session's shuffle partitions) sets for a new layout.
    """
    spark = df.sparkSession
    version = source_version(spark, df, f"bucketed:{layout}:{','.join(keys)}:{buckets}")
    root = f"{location or storage_root(spark) + '/layouts'}/{layout}/v-{version}"
    stored = [d for d in list_dirs(spark, root) if is_complete(spark, f"{root}/{d}")]
    n = int(stored[0].removeprefix("buckets-")) if stored else buckets
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, name = f"{root}/buckets-{n}", f"{layout}_{version}"
    key_list = ", ".join(f"`{k}`" for k in keys)
    if not stored:
        # Hash partitioning on the keys into n partitions matches the bucket assignment, so
        # each task writes one bucket file instead of one per bucket it happens to hold. A
        # NULL doesn't change a hash: real keys keep their place, and rows without a key,
        # which could be many, are spread by a number of their own.
        without = reduce(and_, [F.col(k).isNull() for k in keys])
        (
            df.withColumn("_spread", F.when(without, F.monotonically_increasing_id()))
            .repartition(n, *keys, "_spread")
            .drop("_spread")
            .write.mode("overwrite")
            .format("parquet")
            .bucketBy(n, *keys)
            .sortBy(*keys)
            .option("path", path)
            .saveAsTable(name)
        )
    elif not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {n} BUCKETS "
            f"LOCATION '{path}'"
        )
    return spark.table(name)


def ensure_clustered(
    df: DataFrame,
    layout: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Lay ``df`` out sorted by ``sort_by`` (optionally in folders by ``partition_by``).

    Sorted files give tight Parquet min/max statistics, so filters on the sort columns
    skip row groups; partition folders let filters skip whole files. Partition columns
    lead the sort so each file stays sorted. The data is range partitioned first on the
    layout columns followed by a row id, so rows sharing a hot value are spread over
    several tasks (and files) instead of all landing in one. Skipped when the layout
    exists for the same input version.
    """
    spark = df.sparkSession
    version = source_version(
        spark, df, f"clustered:{layout}:{','.join(sort_by)}:{','.join(partition_by)}"
    )
    root = location or storage_root(spark) + "/layouts"
    path = f"{root}/{layout}/v-{version}"
    if not is_complete(spark, path):
        order = [*partition_by, *sort_by]
        writer = (
            df.withColumn("_spread", F.monotonically_increasing_id())
            .repartitionByRange(*order, "_spread")
            .drop("_spread")
            .sortWithinPartitions(*order)
            .write.mode("overwrite")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)
