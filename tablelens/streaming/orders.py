"""Structured Streaming jobs over order lines as they land in a folder.

Order-line files land in a folder; the file source picks them up oldest first, so
micro-batches follow arrival order. Every job keeps its progress in a checkpoint
folder: stopped and started again (or restarted after a lost executor) it resumes from
the last committed batch, and its sink never holds a batch twice.

Replays of a line carry the same ``row_id``, so each job drops repeated row ids with
streaming de-duplication. Its state holds one key per row id; for large streams the
session should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local disk and
checkpoints it incrementally. Jobs here set it when the session leaves it at the default.
Where replays are known to arrive within some time of the original, ``ingest``,
``route_late_lines`` and ``daily_revenue`` take a ``replay_window`` that lets the state
forget older keys, so it stops growing.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.sources.schemas import ORDER_LINES, SCHEMAS
from tablelens.sources.storage import is_complete, is_folder, list_dirs, storage_root
from tablelens.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

DAY_KEYS = ("order_date", "region")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a state store already."""
    current = spark.conf.get(STATE_STORE, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB)


def order_line_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the order-line files landing in ``folder`` (matching ``pattern``) under the
    declared schema, oldest file first."""
    reader = spark.readStream.schema(ORDER_LINES).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def drop_replays(
    lines: DataFrame, replay_window: str | None = None, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first arrival of each ``keys`` value (by default each row id).

    Without ``replay_window`` a replay is dropped however late it comes, and the state
    holds every key seen. With a window such as ``"7 days"`` the state forgets a key once
    arrivals (``loaded_at``) have moved on by more than the window, which bounds it; a
    replay arriving later than that passes again.
    """
    if replay_window is None:
        return lines.dropDuplicates(list(keys))
    return (
        lines.withColumn("_arrival", F.col("loaded_at").cast("timestamp"))
        .withWatermark("_arrival", replay_window)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_arrival")
    )


def ingest(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    replay_window: str | None = None,
) -> StreamingQuery:
    """Append arriving lines to the Parquet table at ``table``, dropping any line whose
    row id was appended before: however late it comes, or within ``replay_window`` of
    arrival time when one is given (see ``drop_replays``).

    The file sink records each committed batch in the table's metadata log, so readers
    of ``table`` never see a batch twice, even after a restart mid-batch.
    """
    writer = (
        drop_replays(lines, replay_window)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def route_late_lines(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    allowed_delay_days: int = 30,
    available_now: bool = True,
    replay_window: str | None = None,
) -> StreamingQuery:
    """Append lines loaded more than ``allowed_delay_days`` after their order date to the
    side table at ``table``, once per row id (see ``drop_replays`` for ``replay_window``).
    Lines without an order date are not late."""
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("order_date"))
    late = drop_replays(
        lines.where(delay > allowed_delay_days).select(
            "row_id", "order_id", "order_date", "loaded_at", delay.cast("int").alias("delay_days")
        ),
        replay_window,
    )
    writer = (
        late.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed ``v-<batch>`` version under ``root``, if any.

    Versions are named by zero-padded batch id, so the newest sorts last; folders are
    checked from the newest down and the first committed one is taken, so the cost does
    not grow with the number of batches the stream has run.
    """
    for version in reversed(list_dirs(spark, root)):
        if version.startswith("v-") and is_complete(spark, f"{root}/{version}"):
            return spark.read.parquet(f"{root}/{version}")
    return None


def _replace_groups(root: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that merges updated group rows into the table kept
    under ``root``: rows of updated groups are replaced, others kept, and the result is
    written as version ``v-<batch id>``. Replaying a batch rewrites the same version with
    the same rows, so the merge is idempotent."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        target = f"{root}/v-{batch_id:012d}"
        if is_complete(spark, target):
            return
        current = latest_table(spark, root)
        if current is None:
            merged = updates
        else:
            changed = updates.select(*[F.col(k).alias(f"_u{i}") for i, k in enumerate(keys)])
            cond = [F.col(k).eqNullSafe(F.col(f"_u{i}")) for i, k in enumerate(keys)]
            merged = current.join(changed, on=cond, how="left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(target)

    return merge


def daily_revenue(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    replay_window: str | None = None,
) -> list[StreamingQuery]:
    """Keep per (order date, region) line counts, revenue and profit, and distinct order
    counts, up to date as lines arrive; late lines update their own day.

    Two streaming aggregations run side by side, because lines and orders de-duplicate
    on different keys: line measures over distinct row ids, and order counts over
    distinct (day, region, order id). Each emits only the groups a batch changed
    (update mode) and merges them into its own small table under ``root``; the groups
    are days times regions, so the tables stay small however long the stream runs.
    With ``replay_window`` both de-duplications forget keys older than the window (see
    ``drop_replays``), so an order whose lines arrive further apart counts again.
    """
    keys = list(DAY_KEYS)
    line_measures = (
        drop_replays(lines, replay_window)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )
    order_counts = (
        drop_replays(
            lines.where(F.col("order_id").isNotNull()).select(*keys, "order_id", "loaded_at"),
            replay_window,
            [*keys, "order_id"],
        )
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    started = []
    for name, agg in (("lines", line_measures), ("orders", order_counts)):
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_replace_groups(f"{root}/{name}", keys))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(writer.start())
    return started


def read_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The current daily table: line measures joined with order counts per day and region."""
    keys = list(DAY_KEYS)
    measures = latest_table(spark, f"{root}/lines")
    orders = latest_table(spark, f"{root}/orders")
    empty_schema = (
        "order_date date, region string, lines bigint, orders bigint, "
        "revenue decimal(28,4), profit decimal(28,4)"
    )
    if measures is None:
        return spark.createDataFrame([], empty_schema)
    if orders is None:
        orders = spark.createDataFrame([], "order_date date, region string, orders bigint")
    o = orders.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)], "orders")
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    return measures.join(o, on=cond, how="left").select(
        *keys,
        "lines",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "revenue",
        "profit",
    )


# ---------------------------------------------------------------------------------------
# Jobs over a location holding the raw tables
# ---------------------------------------------------------------------------------------


class ChangedInput(ValueError):
    """A file that a stream has read already was replaced under its name."""


def landing_table(spark: SparkSession, job: str, location: str, name: str = "order_lines") -> tuple[str, DataFrame]:
    """Return the job's own folder and the stream of table ``name`` under ``location``.

    The table may be one file or a folder that gains files. A stream knows files by name,
    so one that was replaced would be skipped without a word; that raises
    ``ChangedInput`` instead.
    """
    use_rocksdb_state(spark)
    table = table_path(location, name)
    root = f"{storage_root(spark)}/streams/{job}/{xxhash.xxh64(table.encode()).hexdigest()}"
    state = F.struct("length", "modificationTime").alias("state")
    files = spark.read.format("binaryFile").load(table).select("path", state)
    known = latest_table(spark, f"{root}/files")
    if known is not None:
        changed = files.join(known.withColumnRenamed("state", "before"), "path").where("state != before")
        if not changed.isEmpty():
            raise ChangedInput(f"{changed.first()['path']} was replaced after it was read; give new data a new name")
    number = sum(v.startswith("v-") for v in list_dirs(spark, f"{root}/files"))
    files.write.mode("overwrite").parquet(f"{root}/files/v-{number:012d}")
    folder, pattern = (table, "*.parquet") if is_folder(spark, table) else (location, f"{name}.parquet")
    return root, spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", pattern).parquet(folder)


def sales_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream ``order_lines`` from ``location`` into a de-duplicated table; return it.

    Progress is kept per source folder, so running again resumes: only files that
    landed since the last run are read.
    """
    root, lines = landing_table(spark, "ingest", location)
    _run(ingest(lines, f"{root}/table", f"{root}/checkpoint"), True)
    return spark.read.schema(ORDER_LINES).parquet(f"{root}/table")


def sales_stream_late_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream ``order_lines`` and route lines loaded over 30 days late to a side table."""
    root, lines = landing_table(spark, "late_lines", location)
    query = route_late_lines(lines, f"{root}/table", f"{root}/checkpoint")
    _run(query, True)
    return spark.read.schema(
        "row_id bigint, order_id string, order_date date, loaded_at timestamp_ntz, delay_days int"
    ).parquet(f"{root}/table")


def sales_stream_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Stream ``order_lines`` into the daily revenue table per region; return it."""
    root, lines = landing_table(spark, "daily_revenue", location)
    for query in daily_revenue(lines, f"{root}/tables", f"{root}/checkpoint"):
        query.awaitTermination()
    return read_daily_revenue(spark, f"{root}/tables")
