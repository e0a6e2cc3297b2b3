"""Warehouse writes, keyed updates, landing round trips and the indexing job."""

from __future__ import annotations

import json
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from chainsmith.plans import  warehouse
from chainsmith.schemas import columns
from chainsmith.sources import warehouse as wh
from tests.conftest import data_root

SMALL = str(data_root() / "sf0.001")
MEDIUM = str(data_root() / "sf0.01")


ENTITIES = ("blocks", "transactions", "receipts")


def _new_database(spark) -> str:
    name = "wh_" + uuid.uuid4().hex[:8]
    wh.ensure_database(spark, name)
    return name


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_full_refresh_is_repeatable_and_sorted(spark):
    first = warehouse.full_refresh_blocks(spark, MEDIUM, "load-1")
    a = _rows(first, columns("blocks"))
    second = warehouse.full_refresh_blocks(spark, MEDIUM, "load-9")
    assert _rows(second, columns("blocks")) == a
    assert {r[0] for r in second.select("_invocation_id").distinct().collect()} == {"load-9"}
    # Within every stored file, rows are in (number, hash) order.
    stored = spark.table(wh.qualified(warehouse.WAREHOUSE_DATABASE, "blocks")).withColumn("f", F.input_file_name())
    for (f,) in stored.select("f").distinct().collect():
        keys = [(r.number, r.hash) for r in stored.where(F.col("f") == f).select("number", "hash").collect()]
        assert keys == sorted(keys)


def test_high_water_append_and_empty_target(spark):
    db = "hw_" + uuid.uuid4().hex[:8]
    wh.ensure_database(spark, db)
    table = wh.qualified(db, "blocks")
    source = warehouse.stamped(warehouse.current(spark, MEDIUM, "blocks"), "load-1")
    first = warehouse.load_after_high_water(spark, source, table)  # missing target: everything loads
    assert first.count() == source.count() == spark.table(table).count()
    again = warehouse.load_after_high_water(spark, source, table)  # nothing is newer than the stored maximum
    assert again.count() == 0
    assert spark.table(table).count() == source.count()


def test_upsert_rewrites_only_touched_ranges(spark):
    db = "up_" + uuid.uuid4().hex[:8]
    wh.ensure_database(spark, db)
    table = wh.qualified(db, "blocks")
    blocks = warehouse.stamped(warehouse.current(spark, MEDIUM, "blocks"), "load-1")
    wh.replace_table(blocks, "blocks", table)
    before = {r[0]: r[1] for r in spark.table(table).select(wh.RANGE_COLUMN, F.input_file_name()).distinct().collect()}
    top = blocks.agg(F.max("number")).first()[0]
    changed = blocks.where(F.col("number") == top).withColumn("hash", F.lit("0xnew")).withColumn("_invocation_id", F.lit("load-2"))
    wh.upsert_table(changed, "blocks", table, "number")
    wh.upsert_table(changed, "blocks", table, "number")  # the same merge twice gives the same table
    after = spark.table(table)
    assert after.count() == blocks.count()
    assert after.where(F.col("number") == top).select("hash").first()[0] == "0xnew"
    touched = int(top) // wh.BLOCK_RANGE_SIZE
    files = {r[0]: r[1] for r in after.select(wh.RANGE_COLUMN, F.input_file_name()).distinct().collect()}
    for r, f in before.items():
        if r != touched:
            assert files[r] == f, "an untouched range was rewritten"


def test_analytics_read_the_stored_warehouse_when_named(spark):
    from chainsmith.plans import activity

    computed = _rows(activity.daily_chain_activity(spark, MEDIUM))
    for entity in ("blocks", "transactions", "receipts"):
        warehouse.full_refresh(spark, MEDIUM, entity, "load-1", "stored_wh")
    spark.conf.set(warehouse.STORED_WAREHOUSE_CONF, "stored_wh")
    try:
        plan = activity.daily_chain_activity(spark, MEDIUM)._jdf.queryExecution().optimizedPlan().toString()
        assert "raw_blocks" in plan and "landed_blocks" not in plan
        assert _rows(activity.daily_chain_activity(spark, MEDIUM)) == computed
    finally:
        spark.conf.unset(warehouse.STORED_WAREHOUSE_CONF)


def test_a_record_moved_to_another_range_is_stored_once(spark):
    table = wh.qualified(_new_database(spark), "transactions")
    one = warehouse.stamped(warehouse.current(spark, SMALL, "transactions"), "load-1").limit(1).checkpoint()
    wh.replace_table(one.withColumn("block_number", F.lit(99_999).cast("decimal(20,0)")), "transactions", table)
    wh.upsert_table(one.withColumn("block_number", F.lit(100_000).cast("decimal(20,0)")), "transactions", table, "hash")
    assert [int(r.block_number) for r in spark.table(table).collect()] == [100_000]


def _files(folder) -> int:
    return sum(1 for _ in folder.rglob("part-*"))


def test_many_run_folders_are_listed_by_few_tasks(spark, tmp_path):
    folder, context = str(tmp_path / "by-run"), spark.sparkContext
    spark.range(150).withColumnRenamed("id", "run_id").withColumn("n", F.lit(1)).coalesce(1).write.partitionBy("run_id").parquet(folder)
    context.setJobGroup("list-run-folders", "reading the folders of 150 runs")
    try:
        assert spark.read.parquet(folder).count() == 150
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("list-run-folders") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 64
