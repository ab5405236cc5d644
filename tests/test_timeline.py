"""The worked first-half timeline: score, momentum, radar shares and minute-on-minute changes.

One match, minute-7 poll missing; pairs are (home, away). Values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from matchflow.operators import timeline as tl
from matchflow.sources.schemas import STAT_COLUMNS

HOME, AWAY = 1, 2
ROWS = [  # minute, attacks, danger_attacks, shots
    (1, (0, 1), (0, 0), (0, 0)),
    (2, (2, 1), (1, 0), (0, 0)),
    (3, (3, 2), (1, 1), (1, 0)),
    (4, (5, 2), (2, 1), (1, 0)),
    (5, (6, 4), (3, 1), (2, 0)),
    (6, (6, 7), (3, 3), (2, 1)),
    (8, (7, 10), (3, 5), (2, 3)),
]
EVENTS = [(1, 3, "goal", HOME), (2, 5, "penalty", AWAY), (3, 8, "goal", AWAY)]


@pytest.fixture(scope="module")
def stats(spark):
    schema = "match_id bigint, snapshot_ts timestamp, half int, match_minute int, " + ", ".join(
        f"{c} int" for c in STAT_COLUMNS)
    start = dt.datetime(2024, 3, 2, 15, 0)
    rows = []
    for minute, att, dan, sho in ROWS:
        values = {c: None for c in STAT_COLUMNS}
        values.update(attacks_home=att[0], attacks_away=att[1], danger_attacks_home=dan[0],
                      danger_attacks_away=dan[1], shots_home=sho[0], shots_away=sho[1], possession_home=50)
        rows.append((1, start + dt.timedelta(minutes=minute), 1, minute, *[values[c] for c in STAT_COLUMNS]))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def timeline(spark, stats):
    stats_df = stats
    first_seen = spark.createDataFrame(
        [(eid, 1, minute, 1, name, team) for eid, minute, name, team in EVENTS],
        "match_event_id bigint, match_id bigint, match_minute int, half int, type_name string, team_id bigint")
    header = spark.createDataFrame([(1, HOME, AWAY)], "match_id bigint, home_team_id bigint, away_team_id bigint")
    counts = tl.event_counts(first_seen)
    goals = tl.goals_by_minute(first_seen, header)
    return tl.match_timeline(stats_df, counts, goals)


def by_minute(df, *cols):
    return {r["match_minute"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_running_score(timeline):
    score = by_minute(timeline, "score_home", "score_away")
    assert score == {1: (0, 0), 2: (0, 0), 3: (1, 0), 4: (1, 0), 5: (1, 0), 6: (1, 0), 8: (1, 1)}


def test_momentum(timeline):
    m = by_minute(tl.momentum(tl.with_deltas(timeline)), "activity_home", "activity_away", "momentum")
    assert [m[k] for k in (1, 2, 3, 4)] == [(None, None, None)] * 4
    assert m[5] == (17, 6, 11) and m[6] == (15, 17, -2) and m[8] == (11, 28, -17)
    sides = by_minute(tl.momentum_sides(tl.momentum(tl.with_deltas(timeline))), "home_bar", "away_bar")
    assert sides[1] == (0, 0) and sides[5] == (11, 0) and sides[8] == (0, -17)


def test_radar_shares(timeline):
    shares = tl.radar_shares(tl.rolling_rates(tl.with_deltas(timeline)))
    got = {(r["match_minute"], r["stat"]): (r["home_share"], r["away_share"]) for r in shares.collect()}
    expected_attacks = {1: (0, 0), 2: (100, 0), 3: (75, 25), 4: (83.33, 16.67), 5: (66.67, 33.33), 6: (50, 50)}
    expected_shots = {1: (0, 0), 2: (0, 0), 3: (33.33, 0), 4: (25, 0), 5: (40, 0), 6: (33.33, 16.67)}
    for minute in expected_attacks:
        assert tuple(round(x, 2) for x in got[(minute, "attacks")]) == pytest.approx(expected_attacks[minute])
        assert tuple(round(x, 2) for x in got[(minute, "shots")]) == pytest.approx(expected_shots[minute])
    assert got[(8, "attacks")] == (None, None)


def test_minute_comparison(timeline):
    comp = tl.minute_comparison(timeline).where("stat = 'attacks'")
    deltas = by_minute(comp, "delta_home", "delta_away")
    assert deltas[1] == (None, None) and deltas[2] == (2, 0) and deltas[3] == (1, 1) and deltas[6] == (0, 3)
    assert deltas[8] == (None, None)


def test_event_counts_include_every_type(timeline):
    counts = by_minute(timeline, "goal", "penalty", "redcard")
    assert counts[3] == (1, 0, 0) and counts[5] == (0, 1, 0) and counts[4] == (0, 0, 0)


def test_stat_series_rejects_unknown_names(timeline):
    assert tl.stat_series(timeline, " Shots ", 4).count() == 4
    with pytest.raises(ValueError):
        tl.stat_series(timeline, "xg", 4)


def test_match_gaps(stats):
    gaps = [(r["after_minute"], r["before_minute"], r["missing"]) for r in tl.match_gaps(stats).collect()]
    assert gaps == [(6, 8, 1)]


def test_team_form_counts_both_sides(spark):
    from matchflow.operators.reports import team_form

    results = spark.createDataFrame(
        [("S1", "League", "Reds", "Blues", 2, 1), ("S1", "League", "Blues", "Greens", 0, 0)],
        "season_name string, competition_name string, home_team string, away_team string, score_home bigint, "
        "score_away bigint")
    form = {r["team"]: (r["matches"], r["wins"], r["draws"], r["losses"], r["goals_for"], r["goals_against"])
            for r in team_form(results).collect()}
    assert form == {"Reds": (1, 1, 0, 0, 2, 1), "Blues": (2, 0, 1, 1, 1, 2), "Greens": (1, 0, 1, 0, 0, 0)}


def test_player_involvement(spark):
    from matchflow.operators.catalog import player_involvement

    events = spark.createDataFrame(
        [(1, 7, 9, "goal", "Made Up"), (2, 7, 9, "yellowcard", "Made Up"), (3, 8, 9, "substitution", None)],
        "match_event_id bigint, player_id bigint, match_id bigint, type_name string, player_name string")
    got = {r["player_id"]: (r["goals"], r["yellowcards"], r["substitutions"], r["events"])
           for r in player_involvement(events).collect()}
    assert got == {7: (1, 1, 0, 2), 8: (0, 0, 1, 1)}
