"""Match catalogue, stored rows and event listings on a few hand-made matches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchflow.operators import catalog as cat
from matchflow.operators import events as ev
from matchflow.operators import fixtures as fx
from matchflow.operators import timeline as tl
from matchflow.sources.schemas import STAT_COLUMNS
from tests.builders import frame

DAY = dt.datetime(2024, 3, 2, 15, 0)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def catalog(spark):
    matches = [(1, DAY, "Reds", "Blues", "Cup", "2023"), (2, DAY + dt.timedelta(days=7), "Reds", "Blues", "Cup", "2023"),
               (3, DAY - dt.timedelta(days=1), "Greens", "Reds", "League", "2023"), (4, DAY, "Blues", "Reds", "Cup", "2023")]
    return spark.createDataFrame(matches, "match_id long, match_date timestamp_ntz, home_team string, away_team string, competition_name string, season_name string")


@pytest.fixture(scope="module")
def header(spark):
    return spark.createDataFrame([(1, 11, "Reds", "r.png", 12, "Blues", None)],
                                 "match_id long, home_team_id long, home_name string, home_logo string, away_team_id long, away_name string, away_logo string")


@pytest.fixture(scope="module")
def stats(spark):
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    stored = [(1, at(46), 1, 46), (1, at(63), 2, 46), (1, at(5), 1, 5), (1, at(6), 1, 5), (1, at(7), 1, None), (9, at(1), 1, 1)]
    return spark.createDataFrame(stored, "match_id long, snapshot_ts timestamp, half int, match_minute int")


def test_fixtures_without_stats_come_in_date_order(catalog, stats):
    upcoming = cat.upcoming_fixtures(catalog, stats)
    assert rows(upcoming, "match_id") == [(3,), (4,), (2,)]
    assert sorted(rows(cat.fixtures_by_competition(upcoming), "competition_name", "n_fixtures", "fixtures")) == [
        ("Cup", 2, "Blues vs Reds | Reds vs Blues"), ("League", 1, "Greens vs Reds")]


def test_choices_and_labels(spark, catalog):
    assert sorted(rows(cat.selector_options(catalog), "competition_name", "label", "n_matches")) == [
        ("Cup", "Blues - Reds", 1), ("Cup", "Reds - Blues", 2), ("League", "Greens - Reds", 1)]
    assert rows(cat.display_labels(catalog.where("match_id = 2")), "matchup", "fixture_line", "kickoff_label") == [
        ("Reds - Blues", "Reds vs Blues", "2024-03-09 15:00 UTC")]
    names = "season_name string, competition_name string, home_team string, away_team string"
    asked = spark.createDataFrame([("2023", "Cup", "Reds", "Blues"), ("2023", "cup", "Blues", "Reds")], names)
    assert sorted(rows(cat.select_match(catalog, asked), "match_id")) == [(1,), (2,)]
    dated = spark.createDataFrame([("2023", "Cup", "Reds", "Blues", DAY)], names + ", match_date timestamp_ntz")
    assert rows(cat.select_match(catalog, dated), "match_id") == [(1,)]


def test_stored_rows_of_a_match(spark, stats):
    assert sorted(rows(cat.started_matches(stats), "match_id", "last_minute", "n_rows")) == [(1, 46, 5), (9, 1, 1)]
    ids = spark.createDataFrame([(9,), (9,), (5,)], "match_id long")
    assert rows(cat.selected_match_stats(stats, ids), "match_id", "match_minute") == [(9, 1)]
    minutes = rows(cat.match_order(stats.where("match_id = 1")).orderBy("seq"), "seq", "match_minute", "half", F.minute("snapshot_ts"))
    assert minutes == [(1, 5, 1, 5), (2, 5, 1, 6), (3, 46, 1, 46), (4, 46, 2, 3), (5, None, 1, 7)]
    # Minute 46 was reached in both halves: the first half's row stands for it, and of two rows the earlier one.
    assert sorted(rows(tl.one_row_per_minute(stats.where("match_minute > 0")), "match_id", "match_minute", "half", F.minute("snapshot_ts"))) == [
        (1, 5, 1, 5), (1, 46, 1, 46), (9, 1, 1, 1)]


def test_snapshots_from_kickoff_to_three_hours_later(spark, catalog):
    moments = [(1, -1), (1, 0), (1, 10_800), (1, 10_801), (77, 5)]
    taken = spark.createDataFrame([(m, DAY + dt.timedelta(seconds=s)) for m, s in moments], "match_id long, snapshot_ts timestamp")
    assert sorted(rows(cat.match_window(taken, catalog), "snapshot_ts")) == [(DAY,), (DAY + dt.timedelta(hours=3),)]


@pytest.fixture(scope="module")
def events(spark, catalog):
    first_seen = spark.createDataFrame(
        [(50, 1, 9, 1, "goal", 11), (51, 1, 3, 1, "substitution", 12), (52, 1, 3, 1, "var", 99), (53, 8, 1, 1, "goal", 11), (54, 1, 2, 1, "redcard", 12)],
        "match_event_id long, match_id long, match_minute int, half int, type_name string, team_id long")
    links = spark.createDataFrame([(50, 7, None), (51, 8, 7), (52, 7, None), (52, 8, None), (53, 7, None)], "match_event_id long, player_id long, related_player_id long")
    players = spark.createDataFrame([(7, "Ann")], "player_id long, player_name string")
    return cat.match_events(links, first_seen, players, catalog)


def test_events_with_a_player(events):
    assert sorted(rows(events, "match_event_id", "player_id", "match_minute", "type_name", "team_id", F.coalesce("player_name", F.lit("?")))) == [
        (50, 7, 9, "goal", 11, "Ann"), (51, 8, 3, "substitution", 12, "?"), (52, 7, 3, "var", 99, "Ann"), (52, 8, 3, "var", 99, "?")]


def test_event_feed_and_report_events(spark, events, header):
    feed = cat.event_feed(events, header)
    assert rows(feed.orderBy("seq"), "seq", "match_event_id", "team_name", "icon", "label") == [
        (1, 52, None, None, "3 | Var | Ann | None"), (2, 52, None, None, "3 | Var | None | None"), (3, 50, "Reds", "goal", "9 | Goal | Ann | Reds")]
    resolved = spark.createDataFrame([(True, 11, "Reds", 12, "Blues"), (False, 99, "Unknown", 12, "Blues")],
                                     "ok boolean, home_team_id long, home_team string, away_team_id long, away_team string")
    listed = cat.report_events(events, cat.stored_team_names(resolved))
    assert rows(listed.orderBy("seq"), "seq", "event_type", "team_name") == [(1, "substitution", "Blues"), (2, "goal", "Reds")]
    some = listed.union(spark.createDataFrame([(1, 3, 60, 9, 1, "penalty", "Reds", "Ann")], listed.schema))
    assert sorted(rows(cat.significant_events(some), "event_type")) == [("goal",), ("substitution",)]


def test_scores_at_a_minute_and_shares(spark, header):
    timeline = spark.createDataFrame([(1, 9, 1, 0), (1, 10, 1, 1), (2, 10, 0, 0)], "match_id long, match_minute int, score_home long, score_away long")
    assert rows(tl.scoreboard(timeline, header, 10), "match_id", "home_name", "home_logo", "away_name", "score_home", "score_away") == [(1, "Reds", "r.png", "Blues", 1, 1)]
    compared = spark.createDataFrame([(1, 9, "shots", 3, 1), (1, 9, "fouls", 0, 0), (1, 9, "attacks", -2, 1)], "match_id long, match_minute int, stat string, home int, away int")
    assert rows(tl.stat_share(compared), "stat", "home_share", "away_share") == [("shots", 0.75, 0.25), ("fouls", 0.0, 0.0), ("attacks", -2.0, 1.0)]


def test_series_of_one_measure(spark):
    timeline = spark.createDataFrame([(1, 9, 4, 2), (1, 10, 5, 2), (1, 11, 6, 2)], "match_id long, match_minute int, shots_home int, shots_away int")
    assert rows(tl.stat_series(timeline, " Shots ", 10), "match_minute", "stat", "home", "away") == [(9, "shots", 4, 2), (10, "shots", 5, 2)]
    with pytest.raises(ValueError):
        tl.stat_series(timeline, "tackles", 10)


def test_rates_leave_out_rows_before_the_last_n(spark):
    """A row without a minute comes first; its difference to minute 0 is not among the last ``minute`` rows."""
    values = [(None, 5), (0, 0), (1, 1), (2, 2), (3, 3)]
    columns = tl._measure_columns()
    timeline = spark.createDataFrame([(1, minute, *[value] * len(columns)) for minute, value in values], "match_id long, match_minute int, " + ", ".join(f"{c} int" for c in columns))
    rates = tl.rolling_rates(tl.with_deltas(timeline)).where("stat = 'shots'")
    assert rows(rates.orderBy("match_minute"), "match_minute", "mean_home", "mean_away") == [(None, None, None), (0, None, None), (1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0)]


def test_measures_are_rounded_half_to_even_for_storage(spark):
    wide = spark.createDataFrame([(1, DAY, 1, 5, 2.5, 3.5, float("nan"), 1e12)], "match_id long, snapshot_ts timestamp, half int, match_minute int, a double, b double, c double, d double")
    wide = wide.select("match_id", "snapshot_ts", "half", "match_minute", *[F.col("abcd"[n] if n < 4 else "a").alias(c) for n, c in enumerate(STAT_COLUMNS)])
    assert rows(ev.stored_minute_stats(wide), *STAT_COLUMNS[:5]) == [(2, 4, None, None, 2)]


def test_catalogue_and_header_keep_the_first_good_fetch(spark):
    schema = ("match_id long, fetched_at timestamp, start_time string, fixture_name string, ok boolean, kickoff timestamp_ntz, home_team_id long, home_team string, home_code string, "
              "home_logo string, away_team_id long, away_team string, away_code string, away_logo string, competition_name string, season_name string")

    def fetched(day: int, ok: bool, code: str, home: int = 11) -> tuple:
        return (1, DAY + dt.timedelta(days=day), "-", "-", ok, DAY + dt.timedelta(days=day), home, f"Team {home}", code, None, 12, "Team 12", "B", "b.png", "Cup", "2023")

    resolved = spark.createDataFrame([fetched(1, True, "R1"), fetched(0, False, "R0"), fetched(2, True, "R2", home=13)], schema)
    first = fx.first_ok_fixtures(resolved)
    assert rows(fx.match_catalog(first), "match_date", "home_team") == [(DAY + dt.timedelta(days=1), "Team 11")]
    header = fx.match_header(first, fx.team_appearances(resolved))
    assert rows(header, "home_team_id", "home_name", "home_code", "home_logo", "away_code", "away_logo") == [(11, "Team 11", "R1", None, "B", "b.png")]


def test_next_day_fixtures(spark):
    feed = frame(spark, "fixture_feed", [{"id": n, "fetched_at": DAY, "starting_at": at} for n, at in
                                         ((1, "2024-03-02 23:59:59"), (2, "2024-03-03 00:00:00"), (3, "2024-03-03T23:30:00Z"), (4, "2024-03-04 00:00:00"), (5, "TBD"))])
    as_of = spark.createDataFrame([(DAY.date(),), (DAY.date(),)], "as_of date")
    assert sorted(rows(fx.daily_fixtures(feed, as_of), "match_id")) == [(2,), (3,)]
