"""Summaries over the stored tables: data quality, withdrawn events, possession swings, late goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ingest_quality_report(responses: DataFrame, fixtures: DataFrame, snapshots: DataFrame, violations: DataFrame) -> DataFrame:
    """How often each reason kept a row out: one row per (source, reason) that occurs.

    Counts rejected responses by kind, fixture rows by error, snapshots by outcome and stored rows by the
    rule they would break.
    """
    def reasons(rows: DataFrame, source: str, reason: str, good: str | None = None) -> DataFrame:
        kept_out = rows.where(F.col(reason).isNotNull() & ~F.col(reason).eqNullSafe(F.lit(good)))
        return kept_out.groupBy(F.lit(source).alias("source"), F.col(reason).alias("reason")).agg(F.count("*").alias("n"))

    return (reasons(responses, "responses", "kind", "ok").union(reasons(fixtures, "fixtures", "error"))
            .union(reasons(snapshots, "snapshots", "outcome", "loaded")).union(reasons(violations, "constraints", "rule")))


def possession_swings(minutes: DataFrame, points: int = 3) -> DataFrame:
    """The minutes in which home possession moved by at least ``points`` since the last minute that has it."""
    if points < 1:
        raise ValueError("points must be positive")
    order = Window.partitionBy("match_id").orderBy("match_minute")
    change = F.col("possession_home") - F.lag("possession_home").over(order)
    known = minutes.where(F.col("possession_home").isNotNull())
    return known.select(
        "match_id", "match_minute", "half", F.lag("match_minute").over(order).alias("previous_minute"),
        "possession_home", change.alias("change"),
    ).where(F.abs("change") >= points)


def late_goal_share(first_seen: DataFrame, first_ok: DataFrame) -> DataFrame:
    """Per competition and season, its goals and the share first seen in the stoppage time of each half."""
    matches = first_ok.select("match_id", F.col("league_id").alias("competition_id"), "season_id", "competition_name", "season_name")
    goals = first_seen.where(F.col("type_name") == "goal").join(matches, "match_id")
    late_first = F.count_if((F.col("half") == 1) & (F.col("match_minute") > 45))
    late_second = F.count_if((F.col("half") == 2) & (F.col("match_minute") > 90))
    counted = goals.groupBy("competition_id", "season_id").agg(
        F.min_by("competition_name", "match_id").alias("competition_name"), F.min_by("season_name", "match_id").alias("season_name"),
        F.count("*").alias("goals"), late_first.alias("late_first_half"), late_second.alias("late_second_half"))
    return counted.withColumns({
        "share_first_half": F.col("late_first_half") / F.col("goals"),
        "share_second_half": F.col("late_second_half") / F.col("goals"),
    })


def event_corrections(first_seen: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored events that the match's latest snapshot no longer has, or has with another type, team or player."""
    latest = snapshots.groupBy("match_id").agg(F.max_by(F.struct("events"), "snapshot_ts").alias("last"))
    elements = latest.select(F.col("match_id").alias("snapshot_match_id"), F.posexplode("last.events").alias("pos", "e"))
    now = elements.groupBy("snapshot_match_id", F.col("e.id").alias("match_event_id")).agg(
        F.min_by(F.struct("e.type_id", "e.participant_id", "e.player_id"), "pos").alias("now"))
    same = (F.col("event_type_id").eqNullSafe(F.col("now.type_id")) & F.col("team_id").eqNullSafe(F.col("now.participant_id"))
            & F.col("player_id").eqNullSafe(F.col("now.player_id")))
    change = F.when(F.col("now").isNull(), "withdrawn").when(~same, "changed")
    return first_seen.join(now, ["snapshot_match_id", "match_event_id"], "left").select(
        "match_event_id", "match_id", change.alias("change"),
        F.col("event_type_id").alias("stored_type_id"), F.col("now.type_id").alias("latest_type_id"),
        F.col("team_id").alias("stored_team_id"), F.col("now.participant_id").alias("latest_team_id"),
        F.col("player_id").alias("stored_player_id"), F.col("now.player_id").alias("latest_player_id"),
    ).where(F.col("change").isNotNull())


def team_season_stats(matches: DataFrame, finished: DataFrame, stats: DataFrame) -> DataFrame:
    """How each team played over a season, from the closing stats row of its finished matches.

    Columns ending in _for are means of the team's own totals, those in _against of its opponents'. A missing total is
    left out of its mean. Pass accuracy is that of all passes together, over matches that have both counts.
    """
    totals = ["shots", "danger_attacks", "corners"]
    closing = stats.join(finished, "match_id", "left_semi").groupBy("match_id").agg(F.max_by(
        F.struct("possession_home", *[f"{t}_{side}" for t in (*totals, "passes", "successful_passes") for side in ("home", "away")]),
        F.struct("match_minute", "half", "snapshot_ts")).alias("last"))

    def team(own: str, other: str) -> Column:
        possession = F.col("last.possession_home")
        both = F.col(f"last.passes_{own}").isNotNull() & F.col(f"last.successful_passes_{own}").isNotNull()
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_team").alias("team_name"),
            (possession if own == "home" else 100 - possession).alias("possession"),
            *[F.col(f"last.{t}_{side}").alias(f"{t}_{name}") for t in totals for side, name in ((own, "for"), (other, "against"))],
            F.when(both, F.col(f"last.passes_{own}")).alias("passes"), F.when(both, F.col(f"last.successful_passes_{own}")).alias("successful"))

    rows = matches.join(closing, "match_id").select(
        F.col("league_id").alias("competition_id"), "season_id", F.inline(F.array(team("home", "away"), team("away", "home"))))
    means = ["possession", *[f"{t}_{name}" for t in totals for name in ("for", "against")]]
    return rows.groupBy("competition_id", "season_id", "team_id").agg(
        F.min("team_name").alias("team_name"), F.count("*").alias("matches"), *[F.avg(c).alias(c) for c in means],
        F.try_divide(F.sum("successful"), F.sum("passes")).alias("pass_accuracy"))
