"""Ingest decisions: snapshot outcomes, first-seen events, players, links, goals and rule violations.

"First" always means earliest snapshot time, then list position, so results do not depend on how
the input is split or ordered. Per-key picks use ``min_by`` aggregates, which combine map-side
before the shuffle: a cumulative snapshot repeats every earlier event, and the partial aggregate
collapses those repeats inside each match partition before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import none_text
from matchflow.sources.schemas import STAT_COLUMNS, STORED_EVENT_TYPES

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
MAX_PLAYER_NAME = 50


def stored_type_name(type_id: Column) -> Column:
    """The stored name of one of the eight stored event types."""
    mapping = F.create_map(*[x for k, v in STORED_EVENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, type_id)


def snapshot_outcomes(clocked: DataFrame, seeded: DataFrame) -> DataFrame:
    """Outcome of every valid snapshot: rejected (with reason), not_started, paused, finished or loaded.

    ``seeded`` holds one ``match_id`` per seeded match. The snapshots are already partitioned by match,
    so only the (much smaller) seeded side moves for this join.
    """
    flagged = clocked.join(seeded.select("match_id", F.lit(True).alias("_seeded")), "match_id", "left")
    unknown = F.col("_seeded").isNull()
    negative = (F.col("state") == F.lit("live")) & (F.col("match_minute") < 0)
    reason = F.when(unknown, F.lit("unknown_match")).when(negative, F.lit("negative_minute"))
    outcome = (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(F.col("state") != F.lit("live"), F.col("state"))
        .otherwise(F.lit("loaded"))
    )
    return flagged.withColumns({"outcome": outcome, "reason": reason, "unknown_match": unknown,
                                "negative_minute": F.coalesce(negative, F.lit(False))}).drop("_seeded")


def _first(columns: list[str], order: list[str]) -> Column:
    return F.min_by(F.struct(*columns), F.struct(*order))


def first_seen_events(events: DataFrame) -> DataFrame:
    """Each stored event id once, from the loaded snapshot that first carried it (first write wins)."""
    candidates = events.where(
        F.col("match_event_id").isNotNull() & F.col("event_type_id").isin(list(STORED_EVENT_TYPES))
    )
    fields = ["match_id", "snapshot_ts", "match_minute", "half", "event_type_id", "team_id", "minute", "player_id",
              "player_name", "related_player_id", "related_player_name", "snapshot_match_id"]
    first = candidates.groupBy("match_event_id").agg(
        _first(fields, ["snapshot_ts", "pos", "snapshot_match_id"]).alias("f")
    )
    return first.select(
        "match_event_id",
        "f.match_id",
        "f.snapshot_ts",
        "f.match_minute",
        "f.half",
        "f.event_type_id",
        stored_type_name(F.col("f.event_type_id")).alias("type_name"),
        "f.team_id",
        "f.minute",
        "f.player_id",
        "f.player_name",
        "f.related_player_id",
        "f.related_player_name",
        "f.snapshot_match_id",
    )


def player_candidates(events: DataFrame) -> DataFrame:
    """Main and related players of loaded events, null ids dropped, with the name checks."""
    roles = F.array(
        F.struct(F.col("player_id").alias("player_id"), F.col("player_name").alias("player_name"),
                 F.lit(0).alias("role")),
        F.struct(F.col("related_player_id").alias("player_id"), F.col("related_player_name").alias("player_name"),
                 F.lit(1).alias("role")),
    )
    return (
        events.select("snapshot_match_id", "snapshot_ts", "pos", F.inline(roles))
        .where(F.col("player_id").isNotNull())
        .withColumns({
            "null_name": F.col("player_name").isNull(),
            "too_long": F.coalesce(F.char_length("player_name") > MAX_PLAYER_NAME, F.lit(False)),
        })
    )


def players(candidates: DataFrame) -> DataFrame:
    """One name per player id: earliest snapshot, main before related, lowest position."""
    usable = candidates.where(~F.col("null_name") & ~F.col("too_long"))
    return usable.groupBy("player_id").agg(
        F.min_by("player_name", F.struct("snapshot_ts", "role", "pos", "snapshot_match_id")).alias("player_name")
    )


def player_event_links(events: DataFrame, stored_events: DataFrame, stored_players: DataFrame) -> DataFrame:
    """Per (event, player): the related player of the earliest credit, null when that id is not stored."""
    known = stored_players.select("player_id")
    candidates = (
        events.where(F.col("player_id").isNotNull())
        .join(stored_events.select("match_event_id"), "match_event_id", "left_semi")
        .join(known, "player_id", "left_semi")
    )
    first = candidates.groupBy("match_event_id", "player_id").agg(
        F.min_by("related_player_id", F.struct("snapshot_ts", "pos", "snapshot_match_id")).alias("_related")
    )
    related = known.select(F.col("player_id").alias("_related"), F.lit(True).alias("_known"))
    # Most events have no related player; a key of their own spreads those rows over all tasks.
    spread = first.withColumn("_key", F.coalesce("_related", -F.col("match_event_id")))
    return spread.join(related.withColumnRenamed("_related", "_key"), "_key", "left").select(
        "match_event_id", "player_id", F.when(F.col("_known"), F.col("_related")).alias("related_player_id")
    )


def new_goals(events: DataFrame) -> DataFrame:
    """Each event id that appears typed as a goal in a loaded snapshot, from its first such appearance."""
    goals = events.where(F.col("match_event_id").isNotNull() & (F.lower("type_name") == F.lit("goal")))
    fields = ["match_id", "team_id", "player_name", "minute", "type_name", "snapshot_ts", "snapshot_match_id"]
    first = goals.groupBy("match_event_id").agg(_first(fields, ["snapshot_ts", "pos", "snapshot_match_id"]).alias("f"))
    return first.select("match_event_id", *[F.col(f"f.{c}").alias(c) for c in fields])


def with_messages(goals: DataFrame) -> DataFrame:
    """The new goals with the ``subject`` and ``message`` of their alerts; a null part reads ``None``."""
    message = F.concat(
        F.lit("GOAL! "), none_text(F.col("minute")), F.lit("' "), none_text(F.col("player_name")),
        F.lit(" scores for "), none_text(F.col("team_id")), F.lit("."),
    )
    return goals.withColumns({"subject": F.lit("Goal scored!"), "message": message})


def goal_messages(goals: DataFrame) -> DataFrame:
    """The alert text of each new goal."""
    return with_messages(goals).select("match_event_id", "match_id", "subject", "message")


def stats_row_key() -> Column:
    return F.concat(F.col("match_id").cast("string"), F.lit(":"),
                    F.date_format("snapshot_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def constraint_violations(outcomes: DataFrame, wide_stats: DataFrame, events: DataFrame,
                          candidates: DataFrame) -> DataFrame:
    """Rows the stored tables would refuse, one per (table, row key, rule)."""
    stats_rules = outcomes.select(
        F.lit("match_minute_stats").alias("table_name"),
        stats_row_key().alias("row_key"),
        F.explode(F.array(
            F.when(F.col("unknown_match"), F.lit("unknown_match")),
            F.when(F.col("negative_minute"), F.lit("negative_minute")),
        )).alias("rule"),
    )
    # Values are stored rounded half to even: from 32767.5 on they round to 32768, and -32768.5 still to -32768.
    out_of_range = F.coalesce((F.least(*STAT_COLUMNS) < SMALLINT_MIN - 0.5) | (F.greatest(*STAT_COLUMNS) >= SMALLINT_MAX + 0.5), F.lit(False))
    range_rules = wide_stats.select(
        F.lit("match_minute_stats").alias("table_name"),
        stats_row_key().alias("row_key"),
        F.explode(F.array(
            F.when(out_of_range, F.lit("smallint_range")),
            F.when(~F.col("half").between(1, 5), F.lit("half_range")),
        )).alias("rule"),
    )
    event_rules = events.where(
        F.col("match_event_id").isNotNull() & ~F.col("event_type_id").isin(list(STORED_EVENT_TYPES))
    ).select(
        F.lit("match_event").alias("table_name"), F.col("match_event_id").cast("string").alias("row_key"),
        F.lit("unseeded_type").alias("rule"),
    )
    player_rules = candidates.where(F.col("null_name") | F.col("too_long")).select(
        F.lit("player").alias("table_name"),
        F.col("player_id").cast("string").alias("row_key"),
        F.explode(F.array(
            F.when(F.col("null_name"), F.lit("null_player_name")),
            F.when(F.col("too_long"), F.lit("name_too_long")),
        )).alias("rule"),
    )
    return (
        stats_rules.unionByName(range_rules).unionByName(event_rules).unionByName(player_rules)
        .where(F.col("rule").isNotNull())
        .distinct()
    )


def stored_minute_stats(wide_loaded: DataFrame) -> DataFrame:
    """Stored stats rows: every measure rounded half to even and cast to int; null stays null."""
    return wide_loaded.selectExpr(
        "match_id", "snapshot_ts", "half", "match_minute",
        *[f"try_cast(rint(nanvl({c}, CAST(NULL AS DOUBLE))) AS INT) AS {c}" for c in STAT_COLUMNS],
    )


def ingest_outcomes(outcomes: DataFrame, first_seen: DataFrame, goals: DataFrame) -> DataFrame:
    """Per valid snapshot: outcome, reason and the events and goals it stored first."""
    events_here = first_seen.groupBy(F.col("snapshot_match_id").alias("match_id"), "snapshot_ts").agg(
        F.count("*").alias("new_events")
    )
    goals_here = goals.groupBy(F.col("snapshot_match_id").alias("match_id"), "snapshot_ts").agg(
        F.count("*").alias("new_goals")
    )
    return (
        outcomes.select("match_id", "snapshot_ts", "outcome", "reason")
        .join(events_here, ["match_id", "snapshot_ts"], "left")
        .join(goals_here, ["match_id", "snapshot_ts"], "left")
        .select(
            "match_id", "snapshot_ts", "outcome", "reason",
            F.coalesce("new_events", F.lit(0)).cast("bigint").alias("new_events"),
            F.coalesce("new_goals", F.lit(0)).cast("bigint").alias("new_goals"),
        )
    )
