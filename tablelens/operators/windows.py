"""Row numbering, running totals, period growth, ranks and top-k.

Windows that would put one whole key into one task are avoided where a key can be hot:
numbering spreads a large group over range partitions, running totals are computed over
per-period aggregates, and per-group top-k lets Spark cut each group to k rows on the
map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.expressions import growth_pct, round_money
from tablelens.sources.storage import storage_root


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``by`` in ascending ``order_by`` order.

    Rows equal in ``by`` and ``order_by`` get consecutive numbers in no fixed order. The
    plan does not send a group to a single task: rows are range partitioned on
    ``(by, order_by, sequence)``, so a group holding a third of the table is spread over
    many partitions. Each partition numbers its slice of each group, and a small table of
    per-slice counts (at most one row per group and partition) gives every slice its
    offset within the group.

    Range bounds come from sampling, so the numbered slices are checkpointed (to the
    session's checkpoint folder) before the counts are taken: both uses then read one
    and the same assignment of rows to slices, also if executors are lost and recompute.
    """
    spark = df.sparkSession
    storage_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *order_by, "_seq"]
    ranged = (
        df.withColumn("_seq", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .withColumn("_slice", F.spark_partition_id())
    )
    in_slice = Window.partitionBy("_slice", *by)
    local = ranged.withColumn(
        "_local", F.row_number().over(in_slice.orderBy(*order_by, "_seq"))
    ).checkpoint(eager=True)
    counts = local.groupBy("_slice", *by).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*by).orderBy("_slice")
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_count").over(before.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(by)],
        "_offset",
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(by)]
    joined = local.join(offsets, on=[*cond, F.col("_slice") == F.col("_o_slice")])
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local")).cast("int").alias(name),
    )


def running_total(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order_by: str,
    name: str = "running_total",
) -> DataFrame:
    """Add the sum of ``value`` over rows of the same ``by`` with ``order_by`` up to this row's.

    Rows with equal ``order_by`` share a total (a RANGE frame, not ROWS). All rows of a group
    meet in one task, so ``by`` must be a key with few rows each.
    """
    w = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(w))


def period_growth(
    agg: DataFrame,
    period: str,
    measures: dict[str, str],
    by: Sequence[str] = (),
    digits: int = 2,
) -> DataFrame:
    """Add ``<name>`` = rounded percent change of each measure from the previous period present.

    ``agg`` must already be aggregated to one row per ``by`` and period, so the window
    holds one row per period. The previous row is the preceding period in ascending
    order with NULL first, not necessarily the previous calendar period.
    """
    w = Window.partitionBy(*by).orderBy(F.col(period).asc_nulls_first())
    out = agg
    for name, measure in measures.items():
        out = out.withColumn(
            name, round_money(growth_pct(F.col(measure), F.lag(measure).over(w)), digits)
        )
    return out


def rank_by(df: DataFrame, score: Column, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Dense rank by ``score`` descending (1 is highest), NULL scores ranked last together.

    Meant for aggregated rows; without ``by`` the rank is global and runs in one task.
    """
    w = Window.partitionBy(*by).orderBy(score.desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order; Spark keeps a k-row heap per task."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    order_by: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k in ``name``.

    Spark plans this as a window group limit applied on each map task before the
    shuffle, so a hot group sends at most k rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
