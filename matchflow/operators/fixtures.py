"""Fetched fixtures: flattening, validation, kickoff parsing, name resolution and the match catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.kickoff import parse_kickoff as parse_kickoff_text

INVALID_KICKOFF = "Invalid 'start_time' format. Must be 'YYYY-MM-DD HH:MM:SS' or ISO 8601 UTC."

# role -> (key column of the fixture, stored entity, provider entity, resolved name column)
ROLES = {
    "competition": ("league_id", "competition", "league", "competition_name"),
    "season": ("season_id", "season", "season", "season_name"),
    "home": ("home_team_id", "team", "team", "home_team"),
    "away": ("away_team_id", "team", "team", "away_team"),
}


def distinct_feed(feed: DataFrame) -> DataFrame:
    """The fetched fixture rows, identical rows once."""
    return feed.distinct()


def _side(participants: Column, location: str) -> Column:
    return F.get(F.filter(F.slice(participants, 1, 2), lambda p: p["meta"]["location"] == F.lit(location)), 0)


def _has_side(participants: Column, location: str) -> Column:
    return F.coalesce(F.exists(participants, lambda p: p["meta"]["location"] == F.lit(location)), F.lit(False))


def flatten_fixtures(feed: DataFrame) -> DataFrame:
    """One seeding record per fixture row, home and away chosen by location among the first two teams."""
    home, away = _side(F.col("participants"), "home"), _side(F.col("participants"), "away")
    return feed.select(
        F.col("id").alias("match_id"),
        "fetched_at",
        "league_id",
        "season_id",
        F.col("name").alias("fixture_name"),
        F.col("starting_at").alias("start_time"),
        F.size("participants").alias("n_teams"),
        home["id"].alias("home_team_id"),
        home["name"].alias("home_name"),
        home["short_code"].alias("home_code"),
        home["image_path"].alias("home_logo"),
        away["id"].alias("away_team_id"),
        away["name"].alias("away_name"),
        away["short_code"].alias("away_code"),
        away["image_path"].alias("away_logo"),
        F.col("participants"),
    )


def validation_error(flat: DataFrame) -> Column:
    """The first failing check of a flattened fixture, or null."""
    missing = [
        ("match_id", "match_id"), ("league_id", "league_id"), ("season_id", "season_id"),
        ("start_time", "start_time"), ("participants", "team_data"),
    ]
    error = None
    for column, key in missing:
        cond, text = F.col(column).isNull(), F.lit(f"Missing field: {key}.")
        error = F.when(cond, text) if error is None else error.when(cond, text)
    return (
        error.when(parse_kickoff_text(F.col("start_time")).isNull(), F.lit(INVALID_KICKOFF))
        .when(F.size("participants") != 2, F.lit("Team data must contain exactly two teams."))
        .when(~_has_side(F.col("participants"), "home"), F.lit("No team found for location: home."))
        .when(~_has_side(F.col("participants"), "away"), F.lit("No team found for location: away."))
    )


def parse_kickoff(feed: DataFrame) -> DataFrame:
    kickoff = parse_kickoff_text(F.col("starting_at"))
    return feed.select(
        F.col("id").alias("match_id"), "fetched_at", "starting_at", kickoff.alias("kickoff"),
        kickoff.isNotNull().alias("valid"),
    )


# Stored and provider names of the same kind of dimension (the warehouse calls leagues competitions).
NAME_KINDS = {"competition": "competition", "league": "competition", "season": "season", "team": "team"}


def name_lookup(stored: DataFrame, provider: DataFrame) -> DataFrame:
    """One row per (kind, entity_id) with the stored and the provider name, from both name tables."""
    kinds = F.create_map(*[x for k, v in NAME_KINDS.items() for x in (F.lit(k), F.lit(v))])
    both = stored.select(
        kinds[F.col("entity")].alias("kind"), "entity_id", F.col("name").alias("stored_name"),
        F.lit(None).cast("string").alias("provider_name"),
    ).unionByName(provider.select(
        kinds[F.col("entity")].alias("kind"), "entity_id", F.lit(None).cast("string").alias("stored_name"),
        F.col("name").alias("provider_name"),
    ))
    # Rows equal in (entity, entity_id) are copies, so any one name of each side is the name.
    return both.where(F.col("kind").isNotNull()).groupBy("kind", "entity_id").agg(
        F.max("stored_name").alias("stored_name"), F.max("provider_name").alias("provider_name"),
        F.max(F.col("stored_name").isNotNull().cast("int")).alias("has_stored"),
    ).select("kind", "entity_id",
             F.when(F.col("has_stored") == 1, F.col("stored_name")).alias("stored_name"), "provider_name")


def resolved_fixtures(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct fixture row, flattened and validated, with the four resolved names.

    Names come from the warehouse's stored names when present and non-empty, else from the provider
    lookup (flagged for insert). ``error`` is the validation error, else ``lookup_failed`` when a name is
    missing; ``ok`` means the fixture is seeded. ``names`` is ``name_lookup`` (a small dimension the
    caller passes size-checked for broadcast); the four role joins use the same plan, so its broadcast
    is built once.
    """
    flat = flatten_fixtures(distinct_feed(feed))
    flat = flat.withColumns({"kickoff": parse_kickoff_text(F.col("start_time")), "validation": validation_error(flat)})
    for role, (key, stored_entity, _, name_col) in ROLES.items():
        looked = names.select(
            F.col("kind").alias(f"_{role}_kind"), F.col("entity_id").alias(f"_{role}_id"),
            F.col("stored_name").alias(f"_{role}_stored"), F.col("provider_name").alias(f"_{role}_provided"),
        )
        kind = NAME_KINDS[stored_entity]
        cond = (flat[key] == looked[f"_{role}_id"]) & (looked[f"_{role}_kind"] == F.lit(kind))
        flat = flat.join(looked, cond, "left")
        has_stored = F.col(f"_{role}_stored").isNotNull() & (F.col(f"_{role}_stored") != F.lit(""))
        flat = flat.withColumns({
            name_col: F.when(has_stored, F.col(f"_{role}_stored")).otherwise(F.col(f"_{role}_provided")),
            f"{role}_insert": ~has_stored,
        }).drop(f"_{role}_kind", f"_{role}_id", f"_{role}_stored", f"_{role}_provided")
    lookup_failed = F.lit(False)
    for _, _, _, name_col in ROLES.values():
        lookup_failed = lookup_failed | F.col(name_col).isNull()
    error = F.when(F.col("validation").isNotNull(), F.col("validation")).when(lookup_failed, F.lit("lookup_failed"))
    return flat.withColumn("error", error).withColumn("ok", F.col("error").isNull()).drop("validation")


def validate_fixtures(resolved: DataFrame) -> DataFrame:
    error = F.when(F.col("error") != F.lit("lookup_failed"), F.col("error"))
    return resolved.select("match_id", "fetched_at", error.alias("error"))


def resolve_dimensions(resolved: DataFrame) -> DataFrame:
    """One row per (valid fixture row, role) with the resolved name and the insert flag."""
    passing = resolved.where(F.col("error").isNull() | (F.col("error") == F.lit("lookup_failed")))
    rows = F.array(*[
        F.struct(
            F.lit(role).alias("role"),
            F.col(key).alias("entity_id"),
            F.col(name_col).alias("name"),
            F.col(f"{role}_insert").alias("insert"),
        )
        for role, (key, _, _, name_col) in ROLES.items()
    ])
    return passing.select("match_id", "fetched_at", F.inline(rows))


def seed_results(resolved: DataFrame) -> DataFrame:
    return resolved.select("match_id", "fetched_at", "ok", "error")


def first_ok_fixtures(resolved: DataFrame) -> DataFrame:
    """The first ok fixture row of each seeded match by fetch time; later fetches never change it."""
    order = Window.partitionBy("match_id").orderBy("fetched_at", "start_time", "fixture_name")
    return resolved.where("ok").withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def latest_ok_fixtures(resolved: DataFrame) -> DataFrame:
    """What the last fetched ok fixture row says of each match; of two fetched at once, the one with the later kickoff."""
    said = ["kickoff", "home_team_id", "away_team_id", "league_id", "season_id"]
    return resolved.where("ok").groupBy("match_id").agg(F.max(F.struct("fetched_at", *said)).alias("latest")).select(
        "match_id", F.col("latest.kickoff").alias("match_date"), "latest.home_team_id", "latest.away_team_id",
        F.col("latest.league_id").alias("competition_id"), "latest.season_id")


def changed_values(stored: DataFrame, latest: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """One row per value of the stored table that differs from the latest one; times as UTC text, to the second."""
    def text(side: str, column: str) -> Column:
        value = F.col(f"{side}.{column}")
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if column == "match_date" else value.cast("string")

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), text("s", c).alias("old_value"), text("l", c).alias("new_value")) for c in columns])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return stored.alias("s").join(latest.alias("l"), key).select(F.lit(table).alias("table_name"), F.col(key).alias("id"), F.inline(changed))


def match_catalog(first_ok: DataFrame) -> DataFrame:
    """Every seeded match with kickoff date, team, competition and season names."""
    return first_ok.select(
        "match_id", F.col("kickoff").alias("match_date"), "home_team", "away_team", "competition_name", "season_name"
    )


def team_appearances(resolved: DataFrame) -> DataFrame:
    """Per team, the code and logo of its participant entry in its earliest ok fixture row."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(0).alias("side"),
                 F.col("home_code").alias("code"), F.col("home_logo").alias("logo")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(1).alias("side"),
                 F.col("away_code").alias("code"), F.col("away_logo").alias("logo")),
    )
    teams = resolved.where("ok").select("fetched_at", "match_id", F.inline(sides))
    first = F.min_by(F.struct("code", "logo"), F.struct("fetched_at", "match_id", "side"))
    return teams.groupBy("team_id").agg(first.alias("_first")).select(
        "team_id", F.col("_first.code").alias("code"), F.col("_first.logo").alias("logo")
    )


def match_header(first_ok: DataFrame, appearances: DataFrame) -> DataFrame:
    """Per seeded match: date plus id, name, code and logo of both sides."""
    home = appearances.select(
        F.col("team_id").alias("home_team_id"), F.col("code").alias("home_code"), F.col("logo").alias("home_logo")
    )
    away = appearances.select(
        F.col("team_id").alias("away_team_id"), F.col("code").alias("away_code"), F.col("logo").alias("away_logo")
    )
    return (
        first_ok.select(
            "match_id", F.col("kickoff").alias("match_date"), "home_team_id",
            F.col("home_team").alias("home_name"), "away_team_id", F.col("away_team").alias("away_name"),
        )
        .join(home, "home_team_id", "left")
        .join(away, "away_team_id", "left")
        .select(
            "match_id", "match_date", "home_team_id", "home_name", "home_code", "home_logo",
            "away_team_id", "away_name", "away_code", "away_logo",
        )
    )


def daily_fixtures(feed: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Fixture rows whose UTC kickoff falls on the day after one of the ``as_of`` dates.

    ``as_of_dates`` has one ``as_of`` date column; a single date is a one-row frame.
    """
    parsed = distinct_feed(feed).select(
        F.col("id").alias("match_id"), "fetched_at", parse_kickoff_text(F.col("starting_at")).alias("kickoff"),
        F.size("participants").alias("n_participants"),
    ).where(F.col("kickoff").isNotNull())
    days = as_of_dates.select(F.date_add(F.col("as_of"), 1).alias("_day")).distinct()
    return parsed.join(F.broadcast(days), F.to_date("kickoff") == F.col("_day"), "left_semi")
