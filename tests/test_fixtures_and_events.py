"""Fixture seeding rules and ingest decisions on hand-built rows (names are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchflow.functions.kickoff import parse_kickoff
from matchflow.operators import events as ev
from matchflow.operators import fixtures as fx
from matchflow.operators import responses as rs
from matchflow.operators import snapshots as sn
from matchflow.sources.schemas import STAT_COLUMNS
from tests.builders import TYPES, event, frame, period, poll

FETCHED = dt.datetime(2024, 3, 1, 22, 50, tzinfo=dt.timezone.utc)


def team(tid, name, location, code="ABC"):
    return {"id": tid, "name": name, "short_code": code, "image_path": f"https://img.test/{tid}.png",
            "meta": None if location == "no-meta" else {"location": location}}


def fixture(mid=101, participants=None, starting_at="2024-03-02 15:00:00", league=7, season=8, fetched=FETCHED):
    return {"id": mid, "fetched_at": fetched, "league_id": league, "season_id": season, "name": "Home FC vs Away FC",
            "starting_at": starting_at,
            "participants": participants if participants is not None else [team(1, "Home FC", "home"),
                                                                           team(2, "Away FC", "away")]}


def entities(spark, stored_rows, provider_rows):
    stored = frame(spark, "stored_entities", [dict(zip(["entity", "entity_id", "name"], r)) for r in stored_rows])
    provider = frame(spark, "provider_entities",
                     [dict(zip(["entity", "entity_id", "name"], r)) for r in provider_rows])
    return fx.name_lookup(stored, provider)


PROVIDER = [("league", 7, "Provider League"), ("season", 8, "2023/2024"), ("team", 1, "Home Provider"),
            ("team", 2, "Away Provider")]


def test_parse_kickoff_forms(spark):
    texts = ["2025-06-13 19:00:00", "2025-06-13T19:00:00Z", "2025-06-13T20:00:00+01:00", "20250613T190000",
             "2025-06-13T19:00:00.5", "2025-06-13", "TBD", "2025", "", " 2025-06-13 19:00:00", "2025-02-30 10:00:00",
             None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(parse_kickoff(F.col("t"))).collect()]
    expected = dt.datetime(2025, 6, 13, 19, 0)
    assert out[:4] == [expected] * 4
    assert out[4] == dt.datetime(2025, 6, 13, 19, 0, 0, 500000)
    assert out[5] == dt.datetime(2025, 6, 13)
    assert out[6:] == [None] * 6


def test_parse_kickoff_rejects_what_only_looks_like_a_time(spark):
    texts = ["2025-06-13 19:00:00\n", "2025-06-13Z", "2025-06-13+01:00", "20250613+01:00", "2025-06-13 19:00:60",
             "2025-06-13T19:00:60Z", "2025-06-13T19:00:00+01:99", "2025-06-13T19:00:00Z "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(parse_kickoff(F.col("t")).alias("k")).where("k IS NOT NULL").count() == 0


def test_flatten_picks_sides_by_location(spark):
    feed = frame(spark, "fixture_feed", [fixture(participants=[team(2, "Away FC", "away"), team(1, "Home FC", "home")])])
    row = fx.flatten_fixtures(feed).first()
    assert (row["home_team_id"], row["away_team_id"], row["n_teams"]) == (1, 2, 2)
    assert (row["home_code"], row["home_logo"]) == ("ABC", "https://img.test/1.png")


def test_validation_first_failure_wins(spark):
    rows = [
        {"id": 1, "fetched_at": FETCHED},
        fixture(mid=2, participants=[team(1, "Home FC", "home")]),
        fixture(mid=3, starting_at="TBD"),
        fixture(mid=4, participants=[team(1, "Home FC", "home"), team(2, "Away FC", "neutral")]),
        fixture(mid=5, participants=[team(1, "Home FC", "no-meta"), team(2, "Away FC", "away")]),
        fixture(mid=6),
    ]
    names = entities(spark, [], PROVIDER)
    out = {r["match_id"]: r["error"] for r in
           fx.validate_fixtures(fx.resolved_fixtures(frame(spark, "fixture_feed", rows), names)).collect()}
    assert out[1] == "Missing field: league_id."
    assert out[2] == "Team data must contain exactly two teams."
    assert out[3] == "Invalid 'start_time' format. Must be 'YYYY-MM-DD HH:MM:SS' or ISO 8601 UTC."
    assert out[4] == "No team found for location: away."
    assert out[5] == "No team found for location: home."
    assert out[6] is None


def test_resolution_prefers_stored_names(spark):
    names = entities(spark, [("season", 8, "Stored Season"), ("team", 1, "")], PROVIDER)
    resolved = fx.resolved_fixtures(frame(spark, "fixture_feed", [fixture()]), names)
    dims = {r["role"]: (r["name"], r["insert"]) for r in fx.resolve_dimensions(resolved).collect()}
    assert dims["competition"] == ("Provider League", True)
    assert dims["season"] == ("Stored Season", False)
    assert dims["home"] == ("Home Provider", True)  # empty stored name: provider's, never the fixture's
    assert dims["away"] == ("Away Provider", True)
    assert resolved.first()["ok"]


def test_lookup_failure_rejects_fixture(spark):
    names = entities(spark, [], PROVIDER[:3])
    resolved = fx.resolved_fixtures(frame(spark, "fixture_feed", [fixture()]), names)
    assert fx.seed_results(resolved).first()["error"] == "lookup_failed"


def _events(spark, snapshot_events):
    rows = [poll(1, i + 1, periods=[period(1, i + 1, True)], events=e) for i, e in enumerate(snapshot_events)]
    clocked = sn.with_clock(rs.valid_snapshots(frame(spark, "match_polls", rows)))
    return sn.typed_events(clocked, sn.type_map(frame(spark, "type_catalog", TYPES)))


def test_players_come_from_main_and_related_columns(spark):
    snapshots = [
        [event(71, 14, 9, player=610, name="Ada Quill", related=644, related_name="Bo Tarn")],
        [event(71, 14, 9, player=610, name="Ada Quill", related=644, related_name="Bo Tarn"),
         event(72, 10, 12, player=None, name=None),  # a video check names nobody
         event(73, 18, 30, player=644, name="B. Tarn", related=655, related_name=None)],  # an id without a name
    ]
    names = {r["player_id"]: r["player_name"] for r in ev.players(ev.player_candidates(_events(spark, snapshots))).collect()}
    assert names == {610: "Ada Quill", 644: "Bo Tarn"}


def test_player_name_first_write_wins_and_long_names_rejected(spark):
    long_name = "N" * 51
    evs = _events(spark, [[event(1, 19, 1, player=5, name=long_name)],
                          [event(1, 19, 1, player=5, name="  first  ")],
                          [event(1, 19, 1, player=5, name="Later")]])
    cands = ev.player_candidates(evs)
    assert ev.players(cands).first()["player_name"] == "  first  "
    rules = {r["rule"] for r in ev.constraint_violations(
        spark.createDataFrame([], "match_id bigint, snapshot_ts timestamp, unknown_match boolean, "
                                  "negative_minute boolean"),
        spark.createDataFrame([], "match_id bigint, snapshot_ts timestamp, half int"
                              + "".join(f", {c} double" for c in STAT_COLUMNS)),
        evs, cands).collect()}
    assert rules == {"name_too_long"}


def test_new_goals_are_case_insensitive_and_once(spark):
    evs = _events(spark, [[event(10, 14, 3)], [event(10, 14, 3), event(12, 18, 5)]])
    goals = ev.new_goals(evs).collect()
    assert [(g["match_event_id"], g["minute"]) for g in goals] == [(10, 3)]
    upper = evs.withColumn("type_name", F.when(F.col("match_event_id") == 12, F.lit("Goal"))
                           .otherwise(F.col("type_name")))
    assert sorted(r["match_event_id"] for r in ev.new_goals(upper).collect()) == [10, 12]
    assert ev.new_goals(_events(spark, [[event(12, 18, 5)]])).count() == 0


def test_goal_message_text(spark):
    goals = spark.createDataFrame([(1, 9, 1, "Salah", 12), (2, 9, None, None, None)],
                                  "match_event_id bigint, match_id bigint, team_id bigint, player_name string, "
                                  "minute int")
    out = {r["match_event_id"]: (r["subject"], r["message"]) for r in ev.goal_messages(goals).collect()}
    assert out[1] == ("Goal scored!", "GOAL! 12' Salah scores for 1.")
    assert out[2][1] == "GOAL! None' None scores for None."


def test_first_seen_keeps_first_write(spark):
    evs = _events(spark, [[event(1, 14, 3, player=7, name="First")],
                          [event(1, 19, 4, player=8, name="Changed")]])
    row = ev.first_seen_events(evs).first()
    assert (row["type_name"], row["player_id"], row["match_minute"]) == ("goal", 7, 1)
