"""The insert-if-absent store: an event is found on whatever date it was stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchflow.session import keep, new_work_path
from matchflow.sources.store import Store, together

SCHEMA = "match_event_id bigint, match_id bigint, snapshot_ts timestamp"


def test_event_first_stored_after_midnight_is_not_inserted_again(spark):
    store = Store(spark, new_work_path(spark, "store"))
    after_midnight = dt.datetime(2024, 3, 3, 0, 5)
    before_midnight = dt.datetime(2024, 3, 2, 23, 55)
    store.append_if_absent(spark.createDataFrame([(1, 9, after_midnight)], SCHEMA), "match_event")
    # a late-landed earlier poll carries the same event on the previous date
    store.append_if_absent(spark.createDataFrame([(1, 9, before_midnight), (2, 9, before_midnight)], SCHEMA),
                           "match_event")
    rows = store.read("match_event").collect()
    assert sorted(r["match_event_id"] for r in rows) == [1, 2]


def test_rows_with_null_keys_are_not_appended_twice(spark):
    store = Store(spark, new_work_path(spark, "store"))
    rows = spark.createDataFrame([("f", dt.datetime(2024, 3, 2, 15, 0), "error", None)],
                                 "file_name string, received_at timestamp, kind string, match_id bigint")
    store.append_if_absent(rows, "quarantine")
    store.append_if_absent(rows, "quarantine")
    assert store.read("quarantine").count() == 1


def test_event_of_a_match_resumed_days_later_is_not_inserted_again(spark):
    store = Store(spark, new_work_path(spark, "store"))
    for day in (2, 5):
        rows = spark.createDataFrame([(1, 9, dt.datetime(2024, 3, day, 15, 0)), (day, 9, dt.datetime(2024, 3, day, 15, 0))], SCHEMA)
        store.append_if_absent(rows.dropDuplicates(["match_event_id"]), "match_event")
    assert sorted(r["match_event_id"] for r in store.read("match_event").collect()) == [1, 2, 5]


def test_a_partitioned_table_without_rows_can_be_read_and_filled(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    goal = spark.sql("SELECT 7L AS match_event_id, timestamp '2025-03-01 15:20:00' AS snapshot_ts")
    store.append_if_absent(goal.limit(0), "goal_alerts")
    assert store.read("goal_alerts").count() == 0
    store.append_if_absent(goal, "goal_alerts")
    store.append_if_absent(goal, "goal_alerts")
    assert [(r.match_event_id, str(r.snapshot_date)) for r in store.read("goal_alerts").collect()] == [(7, "2025-03-01")]


def test_tasks_that_hold_rows_of_every_date_write_one_file_a_date(spark):
    store = Store(spark, new_work_path(spark, "store"))
    rows = spark.range(0, 400, 1, 16).selectExpr("id AS match_event_id", "timestampadd(DAY, id % 5, timestamp '2024-03-02 15:00:00') AS snapshot_ts")
    store.append_if_absent(rows, "goal_alerts")
    stored = store.read("goal_alerts")
    assert (stored.count(), len(stored.inputFiles())) == (400, 5)


STATE = "match_id long, finished_at int, id_range long"


def state(spark, *rows):
    return spark.createDataFrame([(m, at, m // 10_000) for m, at in rows], STATE)


def test_created_tables_keep_their_declared_columns(spark):
    store = Store(spark, new_work_path(spark, "store"))
    store.create("player")
    assert store.read("player").count() == 0
    store.append_if_absent(spark.createDataFrame([("A", 7, True)], "player_name string, player_id int, extra boolean"), "player")
    store.create("player")
    assert store.read("player").dtypes == [("player_id", "bigint"), ("player_name", "string")]
    assert [tuple(r) for r in store.read("player").collect()] == [(7, "A")]


def test_kept_rows_and_dates_take_few_tasks(spark):
    """A few rows must not cost a task for each shuffle partition in every later step."""
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * cores))
    try:
        days = spark.range(50).groupBy(F.date_add(F.lit("2025-03-01").cast("date"), F.col("id").cast("int")).alias("snapshot_date")).count()
        kept = keep(days)
        assert kept.count() == 50
        assert kept.rdd.getNumPartitions() <= cores
        kept.unpersist()
        assert together(days, "match_event", "snapshot_date").rdd.getNumPartitions() <= 4 * cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
