"""Landed poll responses: classification, snapshot stamping and late-arrival detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.periods import state_columns

POLL_COLUMNS = [
    "file_name", "received_at", "error", "status", "reason", "corrupt_record", "id", "league_id", "season_id",
    "name", "starting_at", "starting_at_timestamp", "result_info", "request_timestamp", "periods", "statistics",
    "events",
]


def response_kind(polls: DataFrame) -> Column:
    """``error``, ``corrupt``, ``no_data`` or ``ok`` for a landed row."""
    return (
        F.when(F.col("error") == F.lit(True), F.lit("error"))
        .when(F.col("corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(F.col("id").isNull(), F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )


def snapshot_time() -> Column:
    """Capture time: ``request_timestamp`` (epoch seconds, truncated to the microsecond), else ``received_at``."""
    micros = F.floor(F.col("request_timestamp") * F.lit(1_000_000))
    return F.coalesce(F.timestamp_micros(micros), F.col("received_at"))


HEAVY_COLUMNS = ["periods", "statistics", "events", "corrupt_record"]


def content_fingerprint() -> Column:
    """SHA-256 of a row's bulky fields (lists and raw body) as JSON in which nulls stay visible.

    Rows are deduplicated on their light fields plus this fingerprint, so the bulky lists never
    travel through the shuffle.
    """
    periods = F.transform("periods", lambda p: F.map_entries(p)).alias("periods")
    bulky = F.struct(periods, "statistics", "events", "corrupt_record")
    return F.sha2(F.to_json(bulky, {"ignoreNullFields": "false"}), 256)


def row_fingerprint() -> Column:
    """SHA-256 of everything a landed row holds, so that two rows are told apart wherever they differ."""
    light = F.struct(*[c for c in POLL_COLUMNS if c not in HEAVY_COLUMNS])
    return F.sha2(F.concat(F.to_json(light, {"ignoreNullFields": "false"}), content_fingerprint()), 256)


def distinct_polls(polls: DataFrame) -> DataFrame:
    """The landed rows with identical rows once, each with the fingerprint of its ``content``.

    Rows are compared by landing time, which the fingerprint holds only to the millisecond, and fingerprint. Their lists
    are neither compared nor sent twice.
    """
    return polls.withColumn("content", row_fingerprint()).dropDuplicates(["received_at", "content"])


def classify_responses(polls: DataFrame) -> DataFrame:
    """One row per distinct landed row, with its kind and, for provider errors, status and reason.

    Identical rows count once. Only the light fields and a content fingerprint are shuffled.
    """
    kind = response_kind(polls)
    light = [c for c in POLL_COLUMNS if c not in HEAVY_COLUMNS]
    keyed = polls.select(*light, kind.alias("kind"), content_fingerprint().alias("_content"))
    is_error = F.col("kind") == F.lit("error")
    return keyed.dropDuplicates(light + ["_content"]).select(
        "file_name",
        "received_at",
        F.col("id").alias("match_id"),
        "kind",
        F.when(is_error, F.col("status")).alias("status"),
        F.when(is_error, F.col("reason")).alias("reason"),
    )


# Event fields the operators use; the rest of each event never leaves the scan.
EVENT_FIELDS = ["id", "fixture_id", "participant_id", "type_id", "minute", "extra_minute", "player_id",
                "player_name", "related_player_id", "related_player_name"]


def valid_snapshots(polls: DataFrame, lists: tuple[str, ...] = ("statistics", "events")) -> DataFrame:
    """One row per (match_id, snapshot_ts) of the good responses, with clock, state and its lists.

    Only the named ``lists`` are carried through the shuffle, of which they are by far the largest part. The
    winner is the same whichever are named, none included. ``measures``, for rows that have them, can travel in place of
    the statistics; only live snapshots keep theirs.

    Rows of one snapshot (duplicates, replays) collapse to the earliest-landed, then the smallest file
    name, then the first in the file where rows carry their place in it (``response_no``, ``snapshot_no``). Rows
    equal in all of these (one file holding two versions) keep the fuller snapshot: more statistics, more
    statistics with a value, the larger sum of values, more events, more periods.

    Everything row-local (clock, flags, list sizes) is computed in the scan, so the period maps and
    unused event fields are neither sorted nor shuffled. The pick is a ``min_by`` aggregate on
    (match_id, snapshot_ts): copies collapse map-side before the shuffle, and even a match whose
    copies were a large share of all rows spreads over tasks by capture time.
    """
    events = F.transform("events", lambda e: F.struct(*[e[f].alias(f) for f in EVENT_FIELDS]))
    n_values = F.coalesce(F.size(F.filter("statistics", lambda x: x["data"]["value"].isNotNull())), F.lit(0))
    sum_values = F.aggregate("statistics", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["data"]["value"], F.lit(0.0)))
    state = state_columns(F.col("periods"), F.col("result_info"))
    carried = {"statistics": F.col("statistics"), "events": events, "measures": F.when(state["state"] == F.lit("live"), F.col("measures"))}
    payload = F.struct(
        "received_at", "file_name", "result_info",
        F.coalesce(F.size("periods"), F.lit(0)).alias("n_periods"),
        F.coalesce(F.size("statistics"), F.lit(0)).alias("n_statistics"),
        F.coalesce(F.size("events"), F.lit(0)).alias("n_events"),
        *[c.alias(name) for name, c in state.items()],
        *[carried[name].alias(name) for name in lists],
    )
    preference = F.struct(
        F.col("received_at").alias("r"), F.col("file_name").alias("f"),
        *[c for c in ("response_no", "snapshot_no") if c in polls.columns],
        (-F.coalesce(F.size("statistics"), F.lit(0))).alias("ns"), (-n_values).alias("nv"),
        (-F.coalesce(sum_values, F.lit(0.0))).alias("sv"),
        (-F.coalesce(F.size("events"), F.lit(0))).alias("ne"), (-F.coalesce(F.size("periods"), F.lit(0))).alias("np"),
        # last resort between versions alike in all of the above: a content hash, so the pick never
        # depends on input order
        F.xxhash64("statistics", events, F.transform("periods", lambda p: F.map_entries(p)), "result_info")
        .alias("h"),
    )
    # The null check is part of the kind; stated by itself, every plan has it, and equal aggregates are computed once.
    good = polls.where((response_kind(polls) == F.lit("ok")) & F.col("id").isNotNull())
    return (
        good.select(F.col("id").alias("match_id"), snapshot_time().alias("snapshot_ts"), payload.alias("p"), preference.alias("q"))
        .groupBy("match_id", "snapshot_ts")
        .agg(F.min_by("p", "q").alias("s"))
        .select("match_id", "snapshot_ts", "s.*")
    )


def stamp_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per valid snapshot: capture time, winning file and the sizes of its three lists."""
    return snapshots.select(
        "match_id", "snapshot_ts", "received_at", "file_name", "n_periods", "n_statistics", "n_events"
    )


def late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Snapshots that landed after a later snapshot of the same match, with lag and overtaking count.

    A window over the match (latest capture first) flags a snapshot as late when some later snapshot
    landed before it. Only the flagged few are then compared with the match's list of
    (capture, landing) times to count how many later snapshots overtook them; no pairs are emitted.
    """
    base = snapshots.select("match_id", "snapshot_ts", "received_at")
    later = Window.partitionBy("match_id").orderBy(F.desc("snapshot_ts")).rowsBetween(Window.unboundedPreceding, -1)
    flagged = base.withColumn("_first_later_landing", F.min("received_at").over(later)).where(
        F.col("_first_later_landing") < F.col("received_at")
    )
    landings = base.groupBy("match_id").agg(
        F.collect_list(F.struct("snapshot_ts", "received_at")).alias("_landings")
    )
    overtaken = F.size(
        F.filter(
            "_landings",
            lambda p: (p["snapshot_ts"] > F.col("snapshot_ts")) & (p["received_at"] < F.col("received_at")),
        )
    )
    lag_micros = F.unix_micros("received_at") - F.unix_micros("snapshot_ts")
    return flagged.join(landings, "match_id").select(
        "match_id",
        "snapshot_ts",
        "received_at",
        (lag_micros / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        overtaken.cast("bigint").alias("overtaken"),
    )
