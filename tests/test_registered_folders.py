"""Jobs over a location whose tables are folders that gain files."""

from __future__ import annotations

import glob
import shutil
import tempfile

import pytest
from tablelens.sources.tables import ensure_bucketed, load_known
from tablelens.streaming import orders as streams
from tests.conftest import data_dir

STREAMS = (streams.sales_stream_ingest, streams.sales_stream_late_lines, streams.sales_stream_daily_revenue)


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_a_folder_of_parts(spark, job):
    location = tempfile.mkdtemp(prefix="tablelens-test-")
    lines = load_known(spark, data_dir("sf0.001"), "order_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    first.repartition(3).write.parquet(f"{location}/order_lines.parquet")
    part = job(spark, location).count()
    second.write.mode("append").parquet(f"{location}/order_lines.parquet")
    whole = sorted(map(str, job(spark, location).collect()))
    assert 0 < part < len(whole)
    assert whole == sorted(map(str, job(spark, data_dir("sf0.001")).collect()))


def test_a_replaced_file_is_an_error(spark):
    location = tempfile.mkdtemp(prefix="tablelens-test-")
    lines = load_known(spark, data_dir("sf0.001"), "order_lines")
    for rows in (50, 90):
        lines.limit(rows).coalesce(1).write.parquet(f"{location}/made-{rows}")
        (part,) = glob.glob(f"{location}/made-{rows}/*.parquet")
        shutil.copyfile(part, f"{location}/order_lines.parquet")
        if rows == 50:
            streams.sales_stream_ingest(spark, location)
    with pytest.raises(streams.ChangedInput):
        streams.sales_stream_ingest(spark, location)


def test_layout_keeps_its_buckets_under_another_setting(spark):
    root = tempfile.mkdtemp(prefix="tablelens-test-")
    path = f"{root}/table"
    spark.range(1000).selectExpr("if(id % 4 = 0, null, id) AS k", "id").write.parquet(path)
    table = spark.read.parquet(path)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    laid = ensure_bucketed(table, "t_kept", ["k"], location=root)
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("t_kept")][0]
    spark.sql(f"DROP TABLE {name}")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = ensure_bucketed(table, "t_kept", ["k"], location=root)
        assert again.groupBy("k").count().count() == laid.sparkSession.read.parquet(path).select("k").distinct().count()
        assert again.join(table.where("k IS NOT NULL"), "k").count() == 750
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
