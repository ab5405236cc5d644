"""Plan checks: no Python evaluation, no cartesian or nested-loop joins, no unpartitioned windows."""

from __future__ import annotations

import pytest

from matchflow.plans import views
from matchflow.plans.warehouse import MatchData
from matchflow.sources.tables import Inputs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]
QUERIES = ["minute_stats",
           "match_catalog", "match_header", "match_timeline", "momentum", "radar_shares",
           "minute_comparison", "event_feed", "late_arrivals", "live_match_board"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_stays_in_the_jvm_and_partitioned(name, spark, sf0001):
    plan = physical_plan(getattr(views, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    assert "SinglePartition" not in plan, f"{name} moves all rows to one partition"


def test_snapshot_pick_combines_before_the_shuffle(spark, sf0001):
    plan = physical_plan(views.stamp_snapshots(spark, sf0001))
    # a partial aggregate below the exchange: copies of a snapshot collapse map-side
    assert plan.count("Aggregate") >= 2 and "Exchange hashpartitioning(" in plan


def test_statistics_are_neither_shuffled_nor_spread_over_rows(spark, sf0001):
    plan = physical_plan(views.stored_minute_stats(spark, sf0001))
    assert "Generate explode" not in plan and "statistics, statistics" not in plan


def test_snapshots_are_not_shuffled_again_for_few_seeded_matches(spark, sf0001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = physical_plan(MatchData(Inputs.load(spark, sf0001), seeded=spark.range(3).withColumnRenamed("id", "match_id")).outcomes)
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
