"""Snapshot operators on hand-built polls: classification, stamping, clock, flags, statistics, events."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchflow.operators import responses as rs
from matchflow.operators import snapshots as sn
from tests.builders import TYPES, event, frame, period, poll, stat


def _clock(spark, periods):
    polls = frame(spark, "match_polls", [poll(1, 10, periods=periods)])
    return sn.with_clock(rs.valid_snapshots(polls)).select("half_live", "half", "match_minute", "state").first()


def test_classification_of_responses(spark):
    rows = [
        {"file_name": "a", "received_at": poll(1, 0)["received_at"], "error": True, "status": 404,
         "reason": "Not Found"},
        {"file_name": "b", "received_at": poll(1, 0)["received_at"], "corrupt_record": "<html>"},
        {"file_name": "c", "received_at": poll(1, 0)["received_at"]},
        poll(1, 1),
        poll(1, 1),  # delivered twice: counted once
    ]
    out = {r["file_name"]: r for r in rs.classify_responses(frame(spark, "match_polls", rows)).collect()}
    assert len(out) == 4
    assert (out["a"]["kind"], out["a"]["status"], out["a"]["reason"]) == ("error", 404, "Not Found")
    assert out["b"]["kind"] == "corrupt" and out["b"]["status"] is None
    assert out["c"]["kind"] == "no_data"
    assert out["landing/1/1.json"]["kind"] == "ok"


def test_rows_that_differ_only_in_a_null_both_count(spark):
    with_value = poll(1, 10, statistics=[stat(1001, "home", None)])
    without = {**with_value, "statistics": [{"type_id": 1001, "location": "home", "data": {"value": None}}]}
    assert rs.classify_responses(frame(spark, "match_polls", [with_value, without, with_value])).count() == 2


def test_stamp_keeps_earliest_landed_copy(spark):
    late_copy = poll(1, 3, file_name="z-late", received_delay=3600, statistics=[stat(1001, "home", 1.0)])
    first = poll(1, 3, file_name="a-first")
    no_request_time = poll(1, 4, request_ts=False)
    polls = frame(spark, "match_polls", [late_copy, first, no_request_time])
    out = rs.stamp_snapshots(rs.valid_snapshots(polls)).orderBy("snapshot_ts").collect()
    assert [r["file_name"] for r in out] == ["a-first", "landing/1/4.json"]
    assert out[0]["n_statistics"] == 0
    assert out[1]["snapshot_ts"] == out[1]["received_at"]


def test_active_period_cases(spark):
    # first, second or third period ticking: that period
    assert _clock(spark, [period(1, 30, True), period(2, 0, False, started=False)])[:3] == (True, 1, 30)
    assert _clock(spark, [period(1, 45, False), period(2, 50, True)])[:3] == (True, 2, 50)
    # two started, neither ticking: the second
    assert _clock(spark, [period(1, 45, False), period(2, 46, False)])[:3] == (False, 2, 46)
    # two with neither key: the last
    assert _clock(spark, [period(1, 45, None, started=False), period(2, 47, None, started=False)])[:3] == (
        False, 2, 47)
    # a period listed ahead of its start is skipped
    assert _clock(spark, [period(1, 45, False), period(2, 0, False, started=False)])[:3] == (False, 1, 45)
    # no periods: not started, defaults
    assert tuple(_clock(spark, [])) == (False, -1, -1, "not_started")


def test_half_time_then_second_half(spark):
    # after three minutes of added time the second half runs, twelve minutes in
    assert _clock(spark, [period(1, 45, False), period(2, 57, True)])[:3] == (True, 2, 57)
    # listed the other way round, as the provider may do
    assert _clock(spark, [period(2, 71, True), period(1, 47, False)])[:3] == (True, 2, 71)


def test_started_key_with_null_value_counts(spark):
    p2 = {"id": "2", "type_id": "2", "minutes": "46", "started": None}
    assert _clock(spark, [period(1, 45, False), p2])[:3] == (False, 2, 46)


def test_flags(spark):
    rows = [
        poll(1, 10, periods=[period(1, 10, True)]),
        poll(1, 50, periods=[period(1, 45, False)]),
        poll(1, 100, periods=[period(2, 90, False)], result_info="Game ended in draw."),
    ]
    clocked = sn.with_clock(rs.valid_snapshots(frame(spark, "match_polls", rows)))
    out = [(r["half_live"], r["game_over"], r["state"]) for r in clocked.orderBy("snapshot_ts").collect()]
    assert out == [(True, False, "live"), (False, False, "paused"), (False, True, "finished")]


def test_minute_stats_names_renames_and_averages(spark):
    stats = [
        stat(1005, "away", 7.0), stat(1006, "home", 312.0), stat(1004, "home", 61.0), stat(1004, "away", 39.0),
        stat(1003, "home", 3.0), stat(1003, "home", 4.0),  # repeated: averaged
        stat(1002, "neutral", 9.0), stat(999, "home", 7.0), stat(1001, "home", None), stat(1001, "away", 6.0),
    ]
    polls = frame(spark, "match_polls", [poll(1, 10, periods=[period(1, 10, True)], statistics=stats)])
    clocked = sn.with_clock(rs.valid_snapshots(polls))
    types = sn.type_map(frame(spark, "type_catalog", TYPES))
    row = sn.minute_stats(clocked, types).first()
    assert (row["tackles_away"], row["passes_home"], row["possession_home"]) == (7.0, 312.0, 61.0)
    assert row["shots_home"] == 3.5
    assert row["attacks_home"] is None and row["attacks_away"] == 6.0
    assert row["danger_attacks_home"] is None and row["danger_attacks_away"] is None
    long_rows = sn.long_statistics(clocked, types).collect()
    names = {r["pos"]: r["statistic_name"] for r in long_rows}
    assert names[6] is None and names[7] is None and names[0] == "tackles_away"


def test_measures_travel_in_place_of_statistics(spark):
    types = frame(spark, "type_catalog", [*TYPES, {**TYPES[-1], "id": 1007, "code": "shots", "developer_name": "SHOTS"}])
    stats = [stat(1003, "home", 3.0), stat(1007, "home", 6.0), stat(1003, "away", None), stat(1003, "away", 5.0), stat(1001, "away", 2.0)]
    rows = [poll(1, 10, periods=[period(1, 10, True)], statistics=stats), poll(1, 11, periods=[period(1, 11, False)], statistics=stats)]
    polls = sn.with_measures(frame(spark, "match_polls", rows), sn.type_map(types))
    snapshots = rs.valid_snapshots(polls, lists=("measures",))
    assert "statistics" not in snapshots.columns
    assert [r["measures"] is None for r in snapshots.orderBy("snapshot_ts").collect()] == [False, True]
    row = sn.minute_stats(snapshots, sn.type_map(types)).first()
    assert (row["shots_home"], row["shots_away"], row["attacks_home"], row["attacks_away"]) == (4.5, 5.0, None, 2.0)


def test_empty_statistics_give_typed_empty_rows(spark):
    polls = frame(spark, "match_polls", [poll(1, 10, periods=[period(1, 10, True)])])
    clocked = sn.with_clock(rs.valid_snapshots(polls))
    types = sn.type_map(frame(spark, "type_catalog", TYPES))
    long_stats = sn.long_statistics(clocked, types)
    assert long_stats.count() == 0 and "match_id" in long_stats.columns
    assert sn.minute_stats(clocked, types).count() == 1


def test_typed_events_drop_unknown_types(spark):
    events = [event(1, 14, 3), event(2, 99, 4), event(3, 18, 5, related=101, related_name="Player B")]
    polls = frame(spark, "match_polls", [poll(1, 10, periods=[period(1, 10, True)], events=events)])
    clocked = sn.with_clock(rs.valid_snapshots(polls))
    out = sn.typed_events(clocked, sn.type_map(frame(spark, "type_catalog", TYPES))).orderBy("pos").collect()
    assert [(r["match_event_id"], r["type_name"], r["pos"]) for r in out] == [(1, "goal", 0), (3, "substitution", 2)]


def test_only_the_named_lists_are_carried_and_the_winner_stays(spark):
    versions = [{"statistics": [stat(1002, "home", 9.0)]}, {"statistics": [stat(1002, "home", 9.0)], "events": [event(1, 14, 3)]}]
    polls = frame(spark, "match_polls", [poll(1, 10, periods=[period(1, 10, True)], **version) for version in versions])
    for lists in ((), ("statistics",), ("events",), ("statistics", "events")):
        out = rs.valid_snapshots(polls, lists=lists)
        assert [c for c in out.columns if c in ("statistics", "events")] == list(lists)
        assert [(r["n_statistics"], r["n_events"]) for r in out.collect()] == [(1, 1)]


def test_late_arrivals_count_overtaking_snapshots(spark):
    rows = [poll(1, 1, received_delay=605), poll(1, 2), poll(1, 3), poll(1, 4)]
    out = rs.late_arrivals(rs.valid_snapshots(frame(spark, "match_polls", rows))).collect()
    assert len(out) == 1
    assert (out[0]["lag_seconds"], out[0]["overtaken"]) == (605, 3)


def test_type_map_lower_cases(spark):
    out = sn.type_map(frame(spark, "type_catalog", TYPES)).where(F.col("type_id") == 1002).first()
    assert out["statistic_name"] == "dangerous_attacks"
