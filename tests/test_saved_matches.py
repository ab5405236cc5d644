"""Matches loaded from saved JSON files and from landed polls: stored tables, state of each match, broken references."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from matchflow.operators import responses as rs
from matchflow.plans import jobs
from matchflow.plans.warehouse import MatchData
from matchflow.session import new_work_path
from matchflow.sources.schemas import INPUT_SCHEMAS, SAVED_RESPONSES, WAREHOUSE
from matchflow.sources.store import Store
from matchflow.sources.tables import Inputs
from tests.builders import KICKOFF, TYPES, event, frame, period, poll, stat

HOME, AWAY = 11, 12


def fixture(match_id: int) -> dict:
    side = {"name": "-", "short_code": None, "image_path": None}
    return {"id": match_id, "fetched_at": KICKOFF - dt.timedelta(days=1), "league_id": 5, "season_id": 6, "name": "Home vs Away",
            "starting_at": "2024-03-02 15:00:00",
            "participants": [{**side, "id": HOME, "meta": {"location": "home"}}, {**side, "id": AWAY, "meta": {"location": "away"}}]}


def inputs(spark, polls: list[dict]) -> Inputs:
    names = [("team", HOME, "Home FC"), ("team", AWAY, None), ("team", 13, ""), ("competition", 5, "Cup"), ("season", 6, "2023/24"), ("season", 7, "2022/23")]
    provided = [("team", AWAY, "Away FC")]
    rows = {"match_polls": polls, "fixture_feed": [fixture(1), fixture(2)], "type_catalog": TYPES, "report_replies": [],
            "stored_entities": [dict(zip(("entity", "entity_id", "name"), r)) for r in names],
            "provider_entities": [dict(zip(("entity", "entity_id", "name"), r)) for r in provided]}
    return Inputs(**{name: frame(spark, name, rows[name]) for name in INPUT_SCHEMAS})


def snapshot(match_id: int, minute: int, events: list | None = None, **members) -> dict:
    """A snapshot as its saved file holds it; times and names are made up."""
    at = (KICKOFF + dt.timedelta(minutes=minute)).timestamp()
    return {"id": match_id, "request_timestamp": at, "unused": {"a": [1]}, "result_info": None,
            "periods": [{"type_id": 1, "started": 1, "ticking": True, "minutes": minute}],
            "statistics": [{"type_id": 1003, "location": "home", "data": {"value": minute}}], "events": events, **members}


def files(spark, *bodies):
    rows = [(f"saved/{n}.json", KICKOFF, body if body is None or isinstance(body, str) else json.dumps(body)) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SAVED_RESPONSES)


@pytest.fixture(scope="module")
def saved(spark):
    goal = event(900, 14, 20, team=HOME)
    bodies = [
        {"data": snapshot(1, 10)},
        [{"data": snapshot(1, 21, [goal])}, {"data": snapshot(1, 21, statistics=[])}],  # the first one counts
        {"data": [snapshot(1, 30, [goal, event(901, 14, 29, team=AWAY), event(902, 14, 29, team=77)]), snapshot(3, 30)]},  # match 3 is not seeded
        {"error": True, "status": 500, "reason": "Down"}, {"data": []}, "{\"data\": {\"id\": 1", None,
    ]
    return inputs(spark, []), files(spark, *bodies)


def test_saved_responses_give_the_score_at_every_minute(spark, saved):
    given, saved_files = saved
    store = Store(spark, new_work_path(spark, "store"))
    jobs.seed_fixtures(given, store)
    want = [(1, 10, 1, "Home FC", "Away FC", 0, 10, 0, 0, 0), (1, 21, 1, "Home FC", "Away FC", 0, 21, 0, 1, 0),
            (1, 30, 1, "Home FC", "Away FC", 0, 30, 0, 1, 1)]
    assert sorted(map(tuple, jobs.backfill_responses(given, store, saved_files).collect())) == want
    tables = ("match_minute_stats", "match_event", "player", "player_match_event", "quarantine")
    counts = [store.read(t).count() for t in tables]
    assert counts == [3, 3, 1, 3, 4]
    assert sorted(r.kind for r in store.read("quarantine").collect()) == ["corrupt", "corrupt", "error", "no_data"]
    again = jobs.backfill_responses(given, store, saved_files.repartition(3).orderBy("file_name", ascending=False))
    assert sorted(map(tuple, again.collect())) == want and [store.read(t).count() for t in tables] == counts


def lifecycle(store: Store) -> dict:
    minute = lambda at: None if at is None else round((at.replace(tzinfo=dt.timezone.utc) - KICKOFF).total_seconds() / 60)
    return {r.match_id: (minute(r.finished_at), minute(r.last_snapshot_ts), r.late_snapshots) for r in jobs.stored_lifecycle(store).collect()}


def test_the_state_of_a_match_follows_each_batch(spark):
    live, over = [period(1, 5, True)], {"result_info": "Game ended in draw."}
    given = inputs(spark, [])
    root = new_work_path(spark, "store")
    jobs.seed_fixtures(given, Store(spark, root))

    def load(*polls: dict) -> dict:
        jobs.ingest_polls(given, Store(spark, root), frame(spark, "match_polls", list(polls)))
        return lifecycle(Store(spark, root))

    first = poll(1, 5, live), poll(1, 110, live, **over), poll(50_000, 5, live)
    assert load(*first) == {1: (110, 110, 0), 50_000: (None, 5, 0)}
    assert load(*first) == {1: (110, 110, 0), 50_000: (None, 5, 0)}
    # A day later the match goes on; a poll of its earlier end lands last.
    assert load(poll(1, 1500, live)) == {1: (110, 1500, 1), 50_000: (None, 5, 0)}
    assert load(poll(1, 100, live, **over), poll(2, 1, live)) == {1: (100, 1500, 2), 2: (None, 1, 0), 50_000: (None, 5, 0)}


def test_a_rebuilt_warehouse_reports_all_tables_and_broken_references(spark):
    events = [event(900, 14, 5, team=HOME), event(901, 18, 5, team=99, related=101, related_name="Player B"), event(902, 19, 5, team=None, player=None)]
    given = inputs(spark, [poll(1, 5, [period(1, 5, True)], [stat(1003, "home", 1.0)], events), poll(3, 5, [period(1, 5, True)])])
    store = Store(spark, new_work_path(spark, "store"))
    want = {"team": (2, 0), "competition": (1, 0), "season": (2, 0), "match": (2, 0), "match_assignment": (2, 0), "event_type": (8, 0),
            "match_minute_stats": (1, 0), "match_event": (3, 1), "player": (2, 0), "player_match_event": (2, 0)}
    for _ in range(2):
        assert {r.table_name: (r.n_rows, r.n_orphans) for r in jobs.rebuild_warehouse(given, store).collect()} == want
    for table, columns in WAREHOUSE.items():
        assert store.read(table).schema.names == [c.split()[0] for c in columns.split(", ")]


def test_a_warehouse_without_matches_has_all_tables(spark):
    empty = Inputs(**{name: frame(spark, name, []) for name in INPUT_SCHEMAS})
    rows = jobs.rebuild_warehouse(empty, Store(spark, new_work_path(spark, "store"))).collect()
    assert {r.table_name: r.n_rows for r in rows} == {name: 8 if name == "event_type" else 0 for name in WAREHOUSE}


def test_every_live_snapshot_is_checked_not_only_loaded_ones(spark):
    """A negative minute keeps a snapshot out, and its other faults are listed all the same."""
    polls = [poll(1, 5, [period(9, -3, True)], [stat(1003, "home", 40_000.0)]), poll(1, 6, [period(1, 6, True)], [stat(1003, "home", 40_000.0)])]
    rows = MatchData(inputs(spark, polls)).violations.collect()
    assert sorted((r.row_key[-12:-7], r.rule) for r in rows) == [
        ("05:00", "half_range"), ("05:00", "negative_minute"), ("05:00", "smallint_range"), ("06:00", "smallint_range")]


def test_refreshed_master_data_follows_the_provider(spark):
    given = inputs(spark, [])
    moved = {**fixture(1), "fetched_at": KICKOFF, "starting_at": "2024-03-03 18:30:00", "season_id": 7}
    broken = {**fixture(2), "fetched_at": KICKOFF, "starting_at": "soon"}
    names = [("team", HOME, "Home United"), ("team", AWAY, "Away FC"), ("team", 13, "New"), ("league", 5, "cup"), ("season", 6, "")]
    store = Store(spark, new_work_path(spark, "store"))
    jobs.seed_fixtures(given, store)
    later = Inputs(**{**given.__dict__, "fixture_feed": frame(spark, "fixture_feed", [fixture(1), fixture(2), moved, moved, broken]),
                      "provider_entities": frame(spark, "provider_entities", [dict(zip(("entity", "entity_id", "name"), r)) for r in names])})
    changes = {tuple(r) for r in jobs.refresh_master_data(later, store).collect()}
    assert changes == {
        ("match", 1, "match_date", "2024-03-02 15:00:00", "2024-03-03 18:30:00"), ("match_assignment", 1, "season_id", "6", "7"),
        ("team", HOME, "team_name", "Home FC", "Home United"), ("competition", 5, "competition_name", "Cup", "cup")}
    assert {(r.match_id, str(r.match_date)) for r in store.read("match").collect()} == {(1, "2024-03-03 18:30:00"), (2, "2024-03-02 15:00:00")}
    assert {(r.match_id, r.season_id) for r in store.read("match_assignment").collect()} == {(1, 7), (2, 6)}
    assert {(r.team_id, r.team_name) for r in store.read("team").collect()} == {(HOME, "Home United"), (AWAY, "Away FC")}
    assert jobs.refresh_master_data(later, store).count() == 0


def test_landed_rows_are_told_apart_by_fingerprint_and_landing_time(spark):
    rows = [poll(1, 3), poll(1, 3), poll(1, 3, periods=[period(1, 3, True)]), {**poll(1, 3), "received_at": KICKOFF}]
    found = rs.distinct_polls(frame(spark, "match_polls", rows))
    assert sorted(Counter((r.received_at, r.content) for r in found.collect()).values()) == [1, 1, 1]
