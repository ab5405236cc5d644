"""Summaries and the raw response reader on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from matchflow.operators import summaries


def test_quality_report_has_one_row_per_reason(spark):
    report = summaries.ingest_quality_report(
        spark.createDataFrame([("ok",), ("error",), ("error",), ("corrupt",)], "kind string"),
        spark.createDataFrame([(1, None), (2, "invalid_kickoff"), (2, "invalid_kickoff")], "match_id long, error string"),
        spark.createDataFrame([("loaded",), ("paused",)], "outcome string"),
        spark.createDataFrame([], "rule string"))
    assert {(r.source, r.reason): r.n for r in report.collect()} == {
        ("responses", "error"): 2, ("responses", "corrupt"): 1, ("fixtures", "invalid_kickoff"): 2, ("snapshots", "paused"): 1}


def test_possession_swings_skip_missing_values(spark):
    minutes = spark.createDataFrame([(1, 1, 1, 50), (1, 2, 1, None), (1, 4, 1, 54), (1, 5, 1, 52), (1, 6, 1, 49), (2, 1, 1, 90)],
                                    "match_id long, match_minute int, half int, possession_home int")
    rows = summaries.possession_swings(minutes).collect()
    assert [(r.match_minute, r.previous_minute, r.change) for r in sorted(rows, key=lambda r: r.match_minute)] == [(4, 1, 4), (6, 5, -3)]


def test_late_goals_count_by_half(spark):
    goals = [(1, 1, 46, "goal"), (1, 2, 47, "goal"), (1, 2, 93, "goal"), (1, 3, 95, "goal"), (1, 1, 47, "var"), (9, 1, 47, "goal")]
    seen = spark.createDataFrame(goals, "match_id long, half int, match_minute int, type_name string")
    matches = spark.createDataFrame([(1, 5, 6, "Cup", "2024")], "match_id long, league_id long, season_id long, competition_name string, season_name string")
    row = summaries.late_goal_share(seen, matches).first()
    assert (row.goals, row.late_first_half, row.late_second_half, row.share_first_half) == (4, 1, 1, 0.25)


def test_withdrawn_and_changed_events(spark):
    seen = spark.createDataFrame(
        [(1, 7, 14, 3, None), (2, 7, 14, 3, 8), (3, 7, 19, 3, 8)],
        "match_event_id long, match_id long, event_type_id int, team_id long, player_id long").selectExpr("*", "match_id AS snapshot_match_id")
    shots = spark.createDataFrame(
        [(7, 1, [(1, 14, 3, None), (2, 14, 3, 8), (3, 19, 3, 8)]), (7, 2, [(1, 14, 3, None), (3, 20, 3, 8), (3, 19, 3, 8)])],
        "match_id long, snapshot_ts int, events array<struct<id long, type_id int, participant_id long, player_id long>>")
    rows = {r.match_event_id: (r.change, r.latest_type_id) for r in summaries.event_corrections(seen, shots).collect()}
    assert rows == {2: ("withdrawn", None), 3: ("changed", 20)}


def test_season_stats_take_the_closing_row_of_finished_matches(spark):
    matches = spark.createDataFrame(
        [(1, 5, 6, 10, 11, "A", "B"), (2, 5, 6, 11, 10, "B", "A"), (3, 5, 6, 10, 12, "A", "A"), (4, 5, 6, 10, 12, "A", "A")],
        "match_id long, league_id long, season_id long, home_team_id long, away_team_id long, home_team string, away_team string")
    finished = spark.createDataFrame([(1,), (2,), (4,)], "match_id long")
    totals = ", ".join(f"{c}_{side} int" for c in ("shots", "danger_attacks", "corners", "passes", "successful_passes") for side in ("home", "away"))
    stats = spark.createDataFrame(
        [(1, 44, 1, 1, 90, *[0] * 10), (1, 90, 2, 2, 60, 8, 4, 20, 10, 3, 1, 100, 50, 80, 25),
         (2, 90, 2, 2, None, 6, 2, None, 30, 5, 5, 0, 300, 0, None), (3, 90, 2, 2, 50, *[9] * 10)],
        f"match_id long, match_minute int, half int, snapshot_ts int, possession_home int, {totals}")
    rows = {r.team_id: r for r in summaries.team_season_stats(matches, finished, stats).collect()}
    assert set(rows) == {10, 11}
    a, b = rows[10], rows[11]
    assert (a.matches, a.possession, a.shots_for, a.shots_against, a.danger_attacks_for, a.danger_attacks_against) == (2, 60, 5, 5, 25, 10)
    assert (b.team_name, b.possession, b.corners_for, b.corners_against) == ("B", 40, 3, 4)
    assert (a.pass_accuracy, b.pass_accuracy) == (0.8, 0.5)
