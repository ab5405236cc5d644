"""Match reports on hand-made facts and replies (all names and texts are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchflow.operators import reports as rp
from matchflow.sources.schemas import REPORT_REPLIES

DAY = dt.datetime(2024, 3, 2, 15, 0)
EVENT = {"minute": 9, "half": 1, "event_type": "goal", "team_name": "Reds", "player_name": "Ann <b>", "related_player_name": None, "commentary": "In off the post"}
REPLY = {
    "match_title": "Reds & Blues", "final_score": "7 - 7", "match_date": "2024-03-02", "competition": "Cup", "season": "2023",
    "match_summary": "<script>alert(1)</script>", "final_thoughts": "It's over",
    "period_summaries": [{"period": "First half", "key_stats": "3 shots", "commentary": "Slow"}], "key_events": [EVENT],
}


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(1, DAY, "Reds", "Blues", "Cup", "2023"), (2, DAY, "Greens", "Reds", "Cup", "2023"), (3, DAY, "Greens", "Blues", "Cup", "2023")]
    return spark.createDataFrame(rows, "match_id long, match_date timestamp_ntz, home_team string, away_team string, competition_name string, season_name string")


@pytest.fixture(scope="module")
def stats(spark):
    def row(minute: int, half: int, second: int, shots: int | None) -> tuple:
        return 1, DAY + dt.timedelta(seconds=second), half, minute, shots, 2, 55, 1, 1, 0, 0, 3, 4

    names = ["shots_home", "shots_away", "possession_home", "attacks_home", "attacks_away", "corners_home", "corners_away", "fouls_home", "fouls_away"]
    return spark.createDataFrame([row(46, 2, 10, None), row(46, 1, 20, 8), row(5, 1, 30, 1)],
                                 "match_id long, snapshot_ts timestamp, half int, match_minute int, " + ", ".join(f"{n} int" for n in names))


@pytest.fixture(scope="module")
def facts(spark, catalog, stats):
    goals = spark.createDataFrame([(1, 5, 1, 0), (1, 46, 2, 1), (9, 1, 5, 5)], "match_id long, match_minute int, goals_home long, goals_away long")
    score = rp.final_score(catalog, goals)
    lifecycle = spark.createDataFrame([(1, DAY), (2, DAY), (3, None)], "match_id long, finished_at timestamp")
    events = spark.createDataFrame([(1, 2, 46, 2, "redcard", "Blues", None), (1, 1, 5, 1, "goal", "Reds", "Ann")],
                                   "match_id long, seq int, match_minute int, half int, event_type string, team_name string, player_name string")
    return rp.report_facts(rp.match_results(catalog, lifecycle, score), rp.final_stats(catalog, stats), stats, events)


def test_closing_stats_come_from_the_last_row_or_defaults(catalog, stats):
    found = {r.match_id: tuple(r)[1:] for r in rp.final_stats(catalog, stats).collect()}
    assert found == {1: (None, 2, 55, 45), 2: (0, 0, 50, 50), 3: (0, 0, 50, 50)}


def test_facts_of_finished_matches(facts):
    found = {r.match_id: r for r in facts.collect()}
    assert sorted(found) == [1, 2]
    assert (found[1].score_home, found[1].score_away, found[1].n_stats, found[1].minutes, found[1].events) == (3, 1, 3, "5,46,46", "5 goal Ann; 46 redcard ")
    assert (found[2].score_home, found[2].n_stats, found[2].minutes, found[2].events, found[2].possession_home) == (0, 0, "", "", 50)


def test_asking_for_an_unknown_match_is_an_error(facts, catalog):
    assert [r.match_id for r in rp.facts_of(facts, catalog, [1, 3, 1]).collect()] == [1]
    with pytest.raises(ValueError, match="no such match: 8, 9"):
        rp.facts_of(facts, catalog, [9, 1, 8])


def test_prompts_hold_all_facts_but_not_the_score(facts):
    prompts = {r.match_id: r.prompt for r in rp.report_prompts(facts).collect()}
    for part in ("Reds vs Blues", "2024-03-02", "Cup", "2023", "Blues shots: 2, possession: 45%", "5' (half 1) goal by Ann for Reds", "46' (half 2) redcard"):
        assert part in prompts[1]
    lines = [line.split(":")[0] for line in prompts[1].split("\n") if line.startswith("Minute ") and "half" in line]
    assert lines == ["Minute 5 (half 1)", "Minute 46 (half 1)", "Minute 46 (half 2)"] and "3 - 1" not in prompts[1]
    assert "No detailed minute-by-minute statistics" in prompts[2]


def replies(spark, *contents):
    rows = [(n, 1, DAY + dt.timedelta(minutes=n), *(c if isinstance(c, tuple) else (c, None))) for n, c in enumerate(contents)]
    return rp.parse_reports(spark.createDataFrame(rows, REPORT_REPLIES))


def test_replies_are_checked_against_the_schema(spark):
    def changed(**members) -> str:
        return json.dumps({**REPLY, **members})

    good = json.dumps(REPLY)
    found = replies(
        spark, good, (None, good), ("no", good), None, f"```json\n{good}\n```", good[:-5], "[]", changed(season=None), changed(season=2023),
        changed(key_events=[{**EVENT, "minute": "45+2"}]), changed(key_events=[{k: v for k, v in EVENT.items() if "player" not in k}]),
        changed(key_events=[]), changed(period_summaries=[{"period": "First half"}]), changed(key_events={}))
    errors = [r.error for r in found.orderBy("reply_id").collect()]
    assert errors == [None, None, None, "invalid_json", "invalid_json", "invalid_json", "invalid_json", "schema", "schema", "schema", None, None, "schema", "schema"]
    first = found.where("reply_id = 0").first()
    assert (first.valid, first.match_title, first.n_key_events) == (True, "Reds & Blues", 1)


def test_documents_are_escaped_and_show_the_stored_score(spark, facts):
    parsed = replies(spark, json.dumps({**REPLY, "match_title": "Older"}), json.dumps(REPLY), "{}")
    documents = {r.match_id: r for r in rp.report_html(facts, rp.chosen_replies(parsed), "2024-03-03 <now>").collect()}
    html = documents[1].html
    assert (documents[1].report_key, documents[1].source, documents[2].source) == ("reports/match_1_report.html", "reply", "facts_only")
    for part in ("Reds &amp; Blues", "3 - 1", "9' H1", "Goal", "Ann &lt;b&gt;", "First half", "3 shots", "&lt;script&gt;", "2024-03-03 &lt;now&gt;"):
        assert part in html
    assert "<script" not in html and "7 - 7" not in html and "Older" not in html
    assert "Greens vs Reds" in documents[2].html and "0 - 0" in documents[2].html
