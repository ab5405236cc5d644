"""Snapshot transforms: clock, state flags, long and wide statistics, typed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.periods import state_columns
from matchflow.sources.schemas import STAT_COLUMNS, STAT_RENAMES


def type_map(type_catalog: DataFrame) -> DataFrame:
    """Type id to lower-cased developer name, the name statistics and events are known by."""
    return type_catalog.select(
        F.col("id").alias("type_id"), F.lower(F.col("developer_name")).alias("statistic_name")
    )


def with_clock(snapshots: DataFrame) -> DataFrame:
    """Valid snapshots with ``half_live``, ``half``, ``match_minute`` and the state flags.

    ``valid_snapshots`` already computes these before its shuffle; raw rows get them here.
    """
    if "state" in snapshots.columns:
        return snapshots
    return snapshots.withColumns(state_columns(F.col("periods"), F.col("result_info")))


def period_clock(clocked: DataFrame) -> DataFrame:
    return clocked.select("match_id", "snapshot_ts", "half_live", "half", "match_minute")


def match_flags(clocked: DataFrame) -> DataFrame:
    return clocked.select("match_id", "snapshot_ts", "started", "half_live", "game_over", "state")


def live_snapshots(clocked: DataFrame) -> DataFrame:
    """Snapshots that may be loaded: started, ticking and not over."""
    return clocked.where(F.col("state") == F.lit("live")).select("match_id", "snapshot_ts", "half", "match_minute")


def _side_name(name: Column, location: Column) -> Column:
    suffix = F.when(location == F.lit("home"), F.lit("_home")).when(location == F.lit("away"), F.lit("_away"))
    return F.concat(name, suffix)


def long_statistics(clocked: DataFrame, types: DataFrame) -> DataFrame:
    """One row per statistic entry, named ``<type>_<side>``; unknown types or sides get a null name.

    ``types`` is the (small, size-checked) type map; the join keeps every entry.
    """
    exploded = clocked.select(
        "match_id", "snapshot_ts", "half_live", "half", "match_minute",
        F.posexplode("statistics").alias("pos", "stat"),
    )
    named = exploded.join(types, exploded["stat.type_id"] == types["type_id"], "left")
    return named.select(
        "match_id",
        "snapshot_ts",
        "pos",
        F.col("stat.type_id").alias("type_id"),
        F.col("stat.location").alias("location"),
        F.col("stat.data.value").alias("value"),
        _side_name(F.col("statistic_name"), F.col("stat.location")).alias("statistic_name"),
        "half_live",
        "half",
        "match_minute",
    )


def _stored_name(name: Column) -> Column:
    """Rename provider statistic names to stored column names (both sides)."""
    renamed = name
    for provider, stored in STAT_RENAMES.items():
        for side in ("_home", "_away"):
            renamed = F.when(name == F.lit(provider + side), F.lit(stored + side)).otherwise(renamed)
    return renamed


def measure_types(types: DataFrame) -> dict[str, list[int]]:
    """The type ids whose values each stored measure takes, usually one; the provider's other types are left out.

    Names are told apart here, once per type, and not for every entry of every snapshot.
    """
    sides = types.withColumn("location", F.explode(F.array(F.lit("home"), F.lit("away"))))
    named = sides.select("type_id", _stored_name(_side_name(F.col("statistic_name"), F.col("location"))).alias("measure"))
    found: dict[str, list[int]] = {c: [] for c in STAT_COLUMNS}
    for row in named.where(F.col("measure").isin(STAT_COLUMNS) & F.col("type_id").isNotNull()).distinct().sort("type_id").collect():
        found[row.measure].append(row.type_id)
    return found


def with_measures(rows: DataFrame, types: DataFrame) -> DataFrame:
    """Rows with their ``statistics`` also as ``measures``: an array in the order of STAT_COLUMNS, repeats averaged, absent ones null.

    A value is looked up at the place of its type. The array takes a small part of the room of the statistics, so
    it can travel in their place.
    """
    wanted = measure_types(types)
    # Where several types give one measure, their values count as those of the first.
    others = {(name.rsplit("_", 1)[1], other): ids[0] for name, ids in wanted.items() for other in ids[1:]}

    def type_ids(side: str) -> Column:
        ids = F.col(f"_{side}")["type_id"]
        same = {other: first for (of, other), first in others.items() if of == side}
        if not same:
            return ids
        first = F.create_map(*[F.lit(x) for pair in same.items() for x in pair])
        return F.transform(ids, lambda t: F.coalesce(F.try_element_at(first, t), t))

    def mean(side: str, type_id: Column) -> Column:
        pairs = F.filter(F.arrays_zip(F.col(f"_{side}_ids").alias("t"), F.col(f"_{side}")["data"]["value"].alias("v")),
                         lambda x: (x["t"] == type_id) & x["v"].isNotNull())
        return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["v"]) / F.nullif(F.size(pairs), F.lit(0))

    def of_side(side: str) -> Column:
        return F.filter("statistics", lambda x: x["location"] == F.lit(side))

    def values(side: str) -> Column:
        """One value for each different type."""
        repeated = F.size(F.array_distinct(f"_{side}_ids")) < F.size(f"_{side}_ids")
        means = F.transform(F.array_distinct(f"_{side}_ids"), lambda t: mean(side, t))
        return F.when(repeated, means).otherwise(F.col(f"_{side}")["data"]["value"])

    sides = ("home", "away")
    rows = rows.withColumns({f"_{side}": of_side(side) for side in sides})
    rows = rows.withColumns({f"_{side}_ids": type_ids(side) for side in sides})
    rows = rows.withColumns({f"_{side}_types": F.array_distinct(f"_{side}_ids") for side in sides} | {f"_{side}_values": values(side) for side in sides})

    def measure(name: str) -> str:
        side, ids = name.rsplit("_", 1)[1], wanted[name]
        if not ids:
            return "CAST(NULL AS DOUBLE)"
        return f"get(_{side}_values, CAST(array_position(_{side}_types, {ids[0]}) AS INT) - 1) + 0.0D"

    found = rows.withColumn("measures", F.expr(f"array({', '.join(measure(name) for name in STAT_COLUMNS)})"))
    return found.drop(*[f"_{s}{part}" for s in sides for part in ("", "_ids", "_types", "_values")])


def minute_stats(clocked: DataFrame, types: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide row per live snapshot with the 51 stored measures, repeats averaged, absent ones null.

    Snapshots that already have their ``measures``, computed before a shuffle, keep them; others get them here from
    their statistics. Columns of the snapshot named in ``keep`` stay.
    """
    live = clocked.where(F.col("state") == F.lit("live"))
    if "measures" not in live.columns:
        live = with_measures(live, types)
    return live.selectExpr("match_id", "snapshot_ts", "half", "match_minute", *keep,
                           *[f"get(measures, {i}) AS {c}" for i, c in enumerate(STAT_COLUMNS)])


TYPED_EVENT_COLUMNS = [
    "snapshot_match_id", "snapshot_ts", "pos", "match_event_id", "match_id", "team_id", "event_type_id", "type_name",
    "minute", "extra_minute", "player_id", "player_name", "related_player_id", "related_player_name",
]


def typed_events(clocked: DataFrame, types: DataFrame) -> DataFrame:
    """One row per event element whose type is in the type map, under stored column names.

    The snapshot's ``half`` and ``match_minute`` ride along so that later steps need no join back.
    """
    exploded = clocked.select(
        F.col("match_id").alias("snapshot_match_id"), "snapshot_ts", "half", "match_minute",
        F.posexplode("events").alias("pos", "e"),
    )
    typed = exploded.join(types, exploded["e.type_id"] == types["type_id"], "inner")
    return typed.select(
        "snapshot_match_id",
        "snapshot_ts",
        "pos",
        F.col("e.id").alias("match_event_id"),
        F.col("e.fixture_id").alias("match_id"),
        F.col("e.participant_id").alias("team_id"),
        F.col("e.type_id").alias("event_type_id"),
        F.col("statistic_name").alias("type_name"),
        F.col("e.minute").alias("minute"),
        F.col("e.extra_minute").alias("extra_minute"),
        F.col("e.player_id").alias("player_id"),
        F.col("e.player_name").alias("player_name"),
        F.col("e.related_player_id").alias("related_player_id"),
        F.col("e.related_player_name").alias("related_player_name"),
        "half",
        "match_minute",
    )
