"""Catalogue views: match selection, fixtures, stored-row listings, event listings and match state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.text import capitalize_first, none_text

SIGNIFICANT_TYPES = ["goal", "redcard", "yellowcard", "substitution"]
ICON_TYPES = ["goal", "yellowcard", "redcard"]
OBSERVATION_WINDOW_HOURS = 3


def upcoming_fixtures(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Seeded matches with no stored stats row yet, in date order (no date filter: unpolled past matches count)."""
    return catalog.join(stats.select("match_id"), "match_id", "left_anti").orderBy("match_date", "match_id")


def fixtures_by_competition(upcoming: DataFrame) -> DataFrame:
    """Per competition: the number of upcoming fixtures and their date-ordered list."""
    item = F.struct("match_date", "match_id", F.concat_ws(" vs ", "home_team", "away_team").alias("line"))
    return upcoming.groupBy("competition_name").agg(
        F.count("*").alias("n_fixtures"),
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["line"]), " | ").alias("fixtures"),
    )


def started_matches(stats: DataFrame) -> DataFrame:
    return stats.groupBy("match_id").agg(F.max("match_minute").alias("last_minute"), F.count("*").alias("n_rows"))


def selector_options(catalog: DataFrame) -> DataFrame:
    """Distinct (season, competition, home, away) choices; more than one match means the date decides."""
    return catalog.groupBy("season_name", "competition_name", "home_team", "away_team").agg(
        F.count("*").alias("n_matches")
    ).select(
        "season_name", "competition_name", "home_team", "away_team",
        F.concat(F.col("home_team"), F.lit(" - "), F.col("away_team")).alias("label"), "n_matches",
    )


def select_match(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Catalogue rows equal on the four names (and on ``match_date`` when a request gives one).

    ``requests`` holds season_name, competition_name, home_team, away_team and an optional
    match_date column; many selections are answered by one join.
    """
    keys = ["season_name", "competition_name", "home_team", "away_team"]
    date = requests["match_date"] if "match_date" in requests.columns else F.lit(None).cast("timestamp_ntz")
    wanted = requests.select(*[F.col(k).alias(f"_r_{k}") for k in keys], date.alias("_r_date")).distinct()
    cond = [catalog[k] == wanted[f"_r_{k}"] for k in keys]
    cond.append(wanted["_r_date"].isNull() | (catalog["match_date"] == wanted["_r_date"]))
    return catalog.join(wanted, cond, "left_semi")


def display_labels(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "match_id",
        F.concat(F.col("home_team"), F.lit(" - "), F.col("away_team")).alias("matchup"),
        F.concat(F.col("home_team"), F.lit(" vs "), F.col("away_team")).alias("fixture_line"),
        F.concat(F.date_format("match_date", "yyyy-MM-dd HH:mm"), F.lit(" UTC")).alias("kickoff_label"),
    )


def selected_match_stats(stats: DataFrame, match_ids: DataFrame) -> DataFrame:
    """Every stored stats row of the matches in ``match_ids`` (one ``match_id`` column)."""
    return stats.join(match_ids.select("match_id").distinct(), "match_id", "left_semi")


def match_window(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid snapshots of seeded matches taken from kickoff to three hours later, both ends included.

    An interval join: equal match id plus a range condition, so it plans as an equi-join on the key.
    Kickoffs are UTC wall times; the session clock is UTC.
    """
    kickoffs = catalog.select("match_id", F.col("match_date").alias("kickoff"))
    start = F.col("kickoff").cast("timestamp")
    end = start + F.expr(f"INTERVAL {OBSERVATION_WINDOW_HOURS} HOURS")
    return snapshots.select("match_id", "snapshot_ts").join(kickoffs, "match_id").where(
        F.col("snapshot_ts").between(start, end)
    ).select("match_id", "snapshot_ts", "kickoff")


def match_order(stats: DataFrame) -> DataFrame:
    order = Window.partitionBy("match_id").orderBy(
        F.asc_nulls_last("match_minute"), F.asc_nulls_last("half"), F.asc_nulls_last("snapshot_ts")
    )
    return stats.select("match_id", "snapshot_ts", "match_minute", "half", F.row_number().over(order).alias("seq"))


def match_events(links: DataFrame, first_seen: DataFrame, stored_players: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per stored player link of an event of a seeded match, with the player's stored name."""
    events = first_seen.join(catalog.select("match_id"), "match_id", "left_semi").select(
        "match_event_id", "match_id", "match_minute", "half", "type_name", "team_id"
    )
    return links.join(events, "match_event_id").join(stored_players, "player_id", "left").select(
        "match_event_id", "player_id", "match_id", "match_minute", "half", "type_name", "team_id", "player_name"
    )


def event_feed(events: DataFrame, header: DataFrame) -> DataFrame:
    """Labelled events except substitutions, numbered by minute, with an icon for goals and cards."""
    sides = header.select("match_id", "home_team_id", "home_name", "away_team_id", "away_name")
    team_name = (
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("home_name"))
        .when(F.col("team_id") == F.col("away_team_id"), F.col("away_name"))
    )
    label = F.concat_ws(
        " | ", none_text(F.col("match_minute")), none_text(capitalize_first(F.col("type_name"))),
        none_text(F.col("player_name")), none_text(F.col("team_name")),
    )
    order = Window.partitionBy("match_id").orderBy("match_minute", "match_event_id", "player_id")
    return (
        events.where(F.col("type_name") != F.lit("substitution"))
        .join(sides, "match_id", "left")
        .withColumn("team_name", team_name)
        .select(
            "match_id",
            F.row_number().over(order).alias("seq"),
            "match_event_id",
            "match_minute",
            "team_name",
            F.when(F.col("type_name").isin(ICON_TYPES), F.col("type_name")).alias("icon"),
            label.alias("label"),
        )
    )


def stored_team_names(resolved: DataFrame) -> DataFrame:
    """Team id to the name resolved for it in seeded fixtures."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name")),
    )
    return resolved.where("ok").select(F.inline(sides)).groupBy("team_id").agg(F.min("team_name").alias("team_name"))


def report_events(events: DataFrame, team_names: DataFrame) -> DataFrame:
    """Events of stored teams with the team's stored name, in minute, half and id order."""
    order = Window.partitionBy("match_id").orderBy("match_minute", "half", "match_event_id", "player_id")
    return events.join(team_names, "team_id").select(
        "match_id",
        F.row_number().over(order).alias("seq"),
        "match_event_id", "match_minute", "half", F.col("type_name").alias("event_type"), "team_name", "player_name",
    )


def significant_events(report_rows: DataFrame) -> DataFrame:
    return report_rows.where(F.col("event_type").isin(SIGNIFICANT_TYPES))


def match_lifecycle(snapshots: DataFrame) -> DataFrame:
    """Per match: when it was first seen finished, its latest snapshot and how many came after the end.

    One window pass over each match's snapshots (already partitioned by match) finds the end; a
    second aggregate in the same partitions counts the snapshots after it.
    """
    whole = Window.partitionBy("match_id")
    finished_at = F.min(F.when(F.col("result_info").isNotNull(), F.col("snapshot_ts"))).over(whole)
    return (
        snapshots.select("match_id", "snapshot_ts", finished_at.alias("finished_at"))
        .groupBy("match_id")
        .agg(
            F.first("finished_at").alias("finished_at"),
            F.max("snapshot_ts").alias("last_snapshot_ts"),
            F.count_if(F.col("finished_at").isNotNull() & (F.col("snapshot_ts") > F.col("finished_at")))
            .alias("late_snapshots"),
        )
    )


def live_match_board(clocked: DataFrame, catalog: DataFrame, timeline: DataFrame) -> DataFrame:
    """One current line per followed match: state, clock and score as of its latest snapshot."""
    latest = clocked.join(catalog.select("match_id"), "match_id", "left_semi").groupBy("match_id").agg(
        F.max_by(F.struct("snapshot_ts", "state", "half", "match_minute"), "snapshot_ts").alias("s")
    )
    score = timeline.groupBy("match_id").agg(
        F.max_by(F.struct("score_home", "score_away"), "match_minute").alias("score")
    )
    return latest.join(score, "match_id", "left").select(
        "match_id",
        F.col("s.snapshot_ts").alias("as_of"),
        F.col("s.state").alias("state"),
        F.col("s.half").alias("half"),
        F.col("s.match_minute").alias("match_minute"),
        F.coalesce(F.col("score.score_home"), F.lit(0)).cast("bigint").alias("score_home"),
        F.coalesce(F.col("score.score_away"), F.lit(0)).cast("bigint").alias("score_away"),
    )


def player_involvement(events: DataFrame) -> DataFrame:
    """Per player and match: goals, yellow and red cards, substitutions and all events credited."""
    return events.groupBy("match_id", "player_id").agg(
        F.first("player_name", ignorenulls=True).alias("player_name"),
        F.count_if(F.col("type_name") == F.lit("goal")).alias("goals"),
        F.count_if(F.col("type_name") == F.lit("yellowcard")).alias("yellowcards"),
        F.count_if(F.col("type_name") == F.lit("redcard")).alias("redcards"),
        F.count_if(F.col("type_name") == F.lit("substitution")).alias("substitutions"),
        F.count("*").alias("events"),
    )
