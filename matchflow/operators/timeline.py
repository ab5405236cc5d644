"""Minute timeline analytics for every stored match: score, deltas, momentum, radar and comparisons.

All windows are ``Window.partitionBy("match_id").orderBy("match_minute")`` and count rows, not
minutes, so a missed poll stretches a frame. One shuffle on ``match_id`` serves every window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.sources.schemas import STAT_COLUMNS, STORED_EVENT_TYPES



def by_minute() -> Window:
    """The per-match window ordered by minute."""
    return Window.partitionBy("match_id").orderBy("match_minute")


# Measures carried through the timeline analytics (both sides; possession has a derived away side).
TIMELINE_MEASURES = ["possession", "shots", "attacks", "danger_attacks", "corners", "fouls", "saves",
                     "shots_blocked", "passes"]
RADAR = {
    "shots": "attack", "attacks": "attack", "possession": "attack", "corners": "attack", "passes": "attack",
    "saves": "defence", "fouls": "defence", "shots_blocked": "defence",
}
COMPARISON_STATS = ["possession", "shots", "attacks", "corners", "fouls"]
SERIES_STATS = ["shots", "attacks", "possession", "corners", "fouls", "saves"]
RADAR_FRAME = 15
MOMENTUM_FRAME = 5
EVENT_TYPE_NAMES = list(STORED_EVENT_TYPES.values())


def one_row_per_minute(stats: DataFrame) -> DataFrame:
    """The stored row with the lowest half, then earliest snapshot, for each (match, minute)."""
    order = Window.partitionBy("match_id", "match_minute").orderBy(F.asc_nulls_last("half"), "snapshot_ts")
    return stats.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def event_counts(first_seen: DataFrame) -> DataFrame:
    """Per (match, minute) with stored events: how many of each of the eight types."""
    return first_seen.groupBy("match_id", "match_minute").agg(
        *[F.count_if(F.col("type_name") == F.lit(t)).alias(t) for t in EVENT_TYPE_NAMES]
    )


def goals_by_minute(first_seen: DataFrame, header: DataFrame, scoring_types=("goal",)) -> DataFrame:
    """Per (match, minute) with a scoring event: goals credited to the home and the away team id."""
    sides = header.select("match_id", "home_team_id", "away_team_id")
    scoring = first_seen.where(F.col("type_name").isin(list(scoring_types))).join(sides, "match_id", "left")
    return scoring.groupBy("match_id", "match_minute").agg(
        F.count_if(F.col("team_id") == F.col("home_team_id")).alias("goals_home"),
        F.count_if(F.col("team_id") == F.col("away_team_id")).alias("goals_away"),
    )


def match_timeline(stats: DataFrame, counts: DataFrame, goals: DataFrame) -> DataFrame:
    """One wide row per match minute: measures (null as 0), event counts and the running score."""
    rows = one_row_per_minute(stats)
    measures = {c: F.coalesce(F.col(c), F.lit(0)) for c in STAT_COLUMNS}
    rows = rows.withColumns(measures).withColumn("possession_away", F.lit(100) - F.col("possession_home"))
    joined = rows.join(counts, ["match_id", "match_minute"], "left").join(goals, ["match_id", "match_minute"], "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in EVENT_TYPE_NAMES + ["goals_home", "goals_away"]}
    running = by_minute().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumns(zeros).withColumns({
        "score_home": F.sum("goals_home").over(running),
        "score_away": F.sum("goals_away").over(running),
    })


def running_score(timeline: DataFrame) -> DataFrame:
    label = F.concat(F.col("score_home").cast("string"), F.lit(" - "), F.col("score_away").cast("string"))
    return timeline.select("match_id", "match_minute", "score_home", "score_away", label.alias("score_label"))


def _measure_columns() -> list[str]:
    return [f"{m}_{side}" for m in TIMELINE_MEASURES for side in ("home", "away")]


def with_deltas(timeline: DataFrame) -> DataFrame:
    """Add ``d_<measure>``: change since the previous timeline row, 0 on a match's first row."""
    return timeline.withColumns({
        f"d_{c}": F.coalesce(F.col(c) - F.lag(c).over(by_minute()), F.lit(0)) for c in _measure_columns()
    })


def stat_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.select("match_id", "match_minute", *[f"d_{c}" for c in _measure_columns()])


def momentum(deltas: DataFrame) -> DataFrame:
    """Rolling attacking activity per side over the last five rows, and home minus away.

    activity = sum(d_attacks) + 3 * sum(d_danger_attacks) over this and the 4 previous rows, plus
    2 * d_shots of this row only; null until a match has five rows.
    """
    frame = by_minute().rowsBetween(-(MOMENTUM_FRAME - 1), Window.currentRow)
    full = F.count(F.lit(1)).over(frame) == F.lit(MOMENTUM_FRAME)

    def activity(side: str) -> Column:
        value = (F.sum(f"d_attacks_{side}").over(frame) + 3 * F.sum(f"d_danger_attacks_{side}").over(frame)
                 + 2 * F.col(f"d_shots_{side}"))
        return F.when(full, value).cast("bigint")

    out = deltas.select("match_id", "match_minute", activity("home").alias("activity_home"),
                        activity("away").alias("activity_away"))
    return out.withColumn("momentum", F.col("activity_home") - F.col("activity_away"))


def momentum_sides(moment: DataFrame) -> DataFrame:
    m = F.coalesce(F.col("momentum"), F.lit(0))
    return moment.select(
        "match_id", "match_minute",
        F.greatest(m, F.lit(0)).cast("bigint").alias("home_bar"),
        F.least(m, F.lit(0)).cast("bigint").alias("away_bar"),
    )


def rolling_rates(deltas: DataFrame) -> DataFrame:
    """Mean change per row of each radar measure over the last ``n = min(15, minute)`` rows.

    The frame length depends on the minute, which a window frame cannot, so a fixed frame gathers the last 15 rows
    and each row takes the last ``n`` of them.
    """
    measures = [f"d_{stat}_{side}" for stat in RADAR for side in ("home", "away")]
    frame = by_minute().rowsBetween(-(RADAR_FRAME - 1), Window.currentRow)
    n = F.least(F.lit(RADAR_FRAME), F.col("match_minute"))
    gathered = deltas.select("match_id", "match_minute", F.collect_list(F.struct(*measures)).over(frame).alias("_rows"))
    recent = gathered.withColumn("_rows", F.when((n >= 1) & (F.size("_rows") >= n), F.slice("_rows", -n, n)))

    def mean(measure: str) -> Column:
        return F.aggregate("_rows", F.lit(0).cast("bigint"), lambda total, row: total + row[measure]) / n

    rows = F.array(*[
        F.struct(F.lit(stat).alias("stat"), mean(f"d_{stat}_home").alias("mean_home"), mean(f"d_{stat}_away").alias("mean_away"))
        for stat in RADAR
    ])
    return recent.select("match_id", "match_minute", F.inline(rows))


def radar_shares(rates: DataFrame) -> DataFrame:
    """Each side's share of the recent rate: 100 * side / max(home + away, 1)."""
    radar = F.create_map(*[x for k, v in RADAR.items() for x in (F.lit(k), F.lit(v))])
    divisor = F.greatest(F.col("mean_home") + F.col("mean_away"), F.lit(1.0))
    return rates.select(
        "match_id", "match_minute", radar[F.col("stat")].alias("radar"), "stat",
        (F.lit(100.0) * F.col("mean_home") / divisor).alias("home_share"),
        (F.lit(100.0) * F.col("mean_away") / divisor).alias("away_share"),
    )


def minute_comparison(timeline: DataFrame) -> DataFrame:
    """Five measures per side against the previous minute; null change when that minute has no row."""
    adjacent = F.lag("match_minute").over(by_minute()) == F.col("match_minute") - 1
    changes = {
        f"_delta_{s}_{side}": F.when(adjacent, F.col(f"{s}_{side}") - F.lag(f"{s}_{side}").over(by_minute()))
        for s in COMPARISON_STATS for side in ("home", "away")
    }
    rows = F.array(*[
        F.struct(
            F.lit(s).alias("stat"),
            F.col(f"{s}_home").cast("int").alias("home"),
            F.col(f"{s}_away").cast("int").alias("away"),
            F.col(f"_delta_{s}_home").cast("int").alias("delta_home"),
            F.col(f"_delta_{s}_away").cast("int").alias("delta_away"),
        )
        for s in COMPARISON_STATS
    ])
    return timeline.withColumns(changes).select("match_id", "match_minute", F.inline(rows))


def stat_share(comparison: DataFrame) -> DataFrame:
    total = F.col("home") + F.col("away")
    divisor = F.when(total > 0, total).otherwise(F.lit(1)).cast("double")
    return comparison.select(
        "match_id", "match_minute", "stat",
        (F.col("home") / divisor).alias("home_share"), (F.col("away") / divisor).alias("away_share"),
    )


def scoreboard(timeline: DataFrame, header: DataFrame, minute: int) -> DataFrame:
    """The score at ``minute`` of every match that has a timeline row at that minute."""
    at = timeline.where(F.col("match_minute") == F.lit(minute)).select("match_id", "score_home", "score_away")
    return at.join(header, "match_id").select(
        "match_id", "home_name", "home_logo", "away_name", "away_logo", "score_home", "score_away"
    )


def stat_series(timeline: DataFrame, stat: str, minute: int) -> DataFrame:
    """Home and away series of one measure up to ``minute``; the name is case- and space-insensitive."""
    name = stat.strip().lower()
    if name not in SERIES_STATS:
        raise ValueError(f"unknown statistic {stat!r}; expected one of {', '.join(SERIES_STATS)}")
    return timeline.where(F.col("match_minute") <= F.lit(minute)).select(
        "match_id", "match_minute", F.lit(name).alias("stat"),
        F.col(f"{name}_home").cast("int").alias("home"), F.col(f"{name}_away").cast("int").alias("away"),
    )


def match_gaps(stats: DataFrame) -> DataFrame:
    """Per match, each run of minutes with no stored stats row between two stored minutes.

    ``after_minute`` and ``before_minute`` are the stored minutes around the gap; ``missing`` is how
    many minutes are absent. Row-based windows (deltas, momentum, radar) stretch across these gaps.
    """
    minutes = one_row_per_minute(stats).select("match_id", "match_minute").where(F.col("match_minute").isNotNull())
    previous = F.lag("match_minute").over(by_minute())
    return (
        minutes.withColumn("after_minute", previous)
        .where(F.col("match_minute") - F.col("after_minute") > 1)
        .select(
            "match_id", "after_minute", F.col("match_minute").alias("before_minute"),
            (F.col("match_minute") - F.col("after_minute") - 1).alias("missing"),
        )
    )
