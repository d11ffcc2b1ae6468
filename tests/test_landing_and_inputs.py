"""Landing order, layer rewrites, damaged responses and raw extracts."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.functions import to_double
from ledgerline.retail.refresh import input_readiness
from ledgerline.session import scratch_path
from ledgerline.sources.layers import LayerStore
from ledgerline.sources.responses import validate
from ledgerline.sources.tables import read_extract

FEED = "ds date, fetched_at timestamp, user_id string"


def landing(spark, day, hour, *users):
    at = dt.datetime(2026, 7, 9, hour)
    return spark.createDataFrame([(dt.date(2026, 7, day), at, u) for u in users], FEED)


def test_partitioned_rewrite_leaves_nothing_old(spark):
    store = LayerStore(spark, scratch_path(spark, "layers"))
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "id long, reason string")
    assert store.write(rows, "quarantine", "t", partition_by=("reason",)) == 2
    assert store.write(rows.filter("id = 1"), "quarantine", "t", partition_by=("reason",)) == 1
    assert [tuple(r) for r in store.read("quarantine", "t").collect()] == [(1, "x")]
    # a table can be computed from its own version before
    before = store.read("quarantine", "t")
    assert store.write(before.withColumn("id", F.col("id") + 1), "quarantine", "t") == 1
    assert [r.id for r in store.read("quarantine", "t").collect()] == [2]
    assert [r.id for r in before.collect()] == [1]
    assert len(store.superseded("quarantine", "t")) == 2


class StoppedStore(LayerStore):
    """Stops a write before readers get its rows, after all or some of them are written."""

    stop = None

    def _save(self, df, folder, partition_by):
        super()._save(df.limit(1) if self.stop == "half" else df, folder, partition_by)
        if self.stop == "half":
            raise RuntimeError("stopped while writing")

    def _publish(self, *version):
        if self.stop == "whole":
            raise RuntimeError("stopped before the switch")
        super()._publish(*version)


def test_stopped_writes_leave_the_table_complete_and_nothing_behind(spark):
    store = StoppedStore(spark, scratch_path(spark, "stopped"))
    one, two = (spark.range(n).withColumn("part", F.concat(F.lit("p"), F.col("id") % 2)) for n in (5, 9))
    store.write(one, "gold", "t")
    store.write_parts(one, "gold", "cut", "part", ["p0", "p1"])
    for store.stop in ("half", "whole"):
        for write in (lambda: store.write(two, "gold", "t"), lambda: store.write_parts(two, "gold", "cut", "part", ["p0", "p1"])):
            with pytest.raises(RuntimeError):
                write()
        assert store.read("gold", "t").count() == store.read("gold", "cut").count() == 5
        assert store.superseded("gold", "t") == store.superseded("gold", "cut") == []
    store.stop = None
    assert store.write(two, "gold", "t") == 9
    assert len(store.superseded("gold", "t")) == 1


def test_layer_tables_are_stored_small(spark):
    store = LayerStore(spark, scratch_path(spark, "small-files"))
    df = spark.range(0, 50_000, 1, 1).select("id", (F.col("id") * 7).alias("n"))
    store.write(df, "silver", "orders")
    plain = scratch_path(spark, "plain-files")
    df.write.option("compression", "snappy").parquet(plain)
    size = lambda files: sum(os.path.getsize(f.removeprefix("file://")) for f in files)
    assert size(store.read("silver", "orders").inputFiles()) < 0.7 * size(spark.read.parquet(plain).inputFiles())


def test_parts_are_replaced_alone(spark):
    store = LayerStore(spark, scratch_path(spark, "parts"))
    rows = lambda *r: spark.createDataFrame(r, "id long, month string")
    ids = lambda: sorted(r.id for r in store.read("gold", "t").collect())
    store.write_parts(rows((1, "a"), (2, "b"), (3, "b")), "gold", "t", "month", ["a", "b"])
    store.write_parts(rows((4, "b"), (5, "c")), "gold", "t", "month", ["b", "c"])
    assert ids() == [1, 4, 5] and store.read("gold", "t").columns == ["id"]
    store.write_parts(rows(), "gold", "t", "month", ["a", "b", "c"])
    assert ids() == [] and store.read("gold", "t").columns == ["id"]


def test_csv_values_come_back_unchanged(spark):
    values = [" padded ", "\ttab", "a,b", 'say "hi"', '"', "back\\slash\\", "two\nlines", "dos\r\nlines", "007", "1e5", "名前", "#x", "NaN", "null",
              "'", '""', '\\"', " ", "a" * 5000, "ends\n", "\\", None]
    root = scratch_path(spark, "csv-values") + "/notes.csv"
    os.makedirs(root)
    for part in range(2):
        with open(f"{root}/{part}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_ALL if part else csv.QUOTE_MINIMAL, lineterminator="\n")
            out.writerow(["note_id", "value", "last"])
            out.writerows([i, v, "x"] for i, v in enumerate(values) if i % 2 == part)
    got = read_extract(spark, root)
    assert got.dtypes == [("note_id", "bigint"), ("value", "string"), ("last", "string")]
    assert [tuple(r) for r in got.orderBy("note_id").collect()] == [(i, v, "x") for i, v in enumerate(values)]
    with open(f"{root}/wrong.csv", "w") as f:
        f.write("note_id,value,last\nseven,x,x\n")
    with pytest.raises(Exception, match="note_id is not a whole number: seven"):
        read_extract(spark, root).collect()


def test_only_complete_json_is_usable(spark):
    # bodies made up for this test, some damaged on purpose
    bodies = ["[]", "[] xyz", '[{"user_id": "a"}][{"user_id"', '[{"user_id": "a", "user_id": "b"}]', "", None, '[],"end-of-body"]', "[1"]
    df = spark.createDataFrame([(i, "/loginUsers", 200, b) for i, b in enumerate(bodies)],
                               "response_id long, endpoint string, status_code int, body string")
    got = [r.outcome for r in validate(df).orderBy("response_id").collect()]
    assert got == ["ok", "malformed", "malformed", "ok", "malformed", "malformed", "malformed", "malformed"]


def test_number_followed_by_a_new_line_is_text(spark):
    df = spark.createDataFrame([("12.5",), ("12.5\n",)], "x string")
    assert [r[0] for r in df.select(to_double("x")).collect()] == [12.5, None]


def test_a_large_part_is_written_by_several_tasks(spark):
    store = LayerStore(spark, scratch_path(spark, "parts"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        store.write_parts(spark.range(0, 200_000, 1, 8).withColumn("batch", F.lit("a")), "bronze", "t", "batch", ["a"])
    finally:
        spark.conf.set(size, before)
    assert store.read("bronze", "t").count() == 200_000
    assert len(store.read("bronze", "t").inputFiles()) > 2
