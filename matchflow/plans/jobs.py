"""Jobs that write the stored tables: seeding, snapshot ingest, archive and replay, report documents.

Every job is insert-if-absent and deterministic, so re-running it over the same input adds no rows,
and it can run alongside a stream ingest writing the same store.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.operators import events as ev
from matchflow.operators import fixtures as fx
from matchflow.operators import reports as rp
from matchflow.operators import responses as rs
from matchflow.operators.responses import POLL_COLUMNS
from matchflow.plans.warehouse import Analytics, MatchData
from matchflow.session import at_once, keep, new_work_path
from matchflow.sources.responses import saved_polls
from matchflow.sources.schemas import REFERENCES, STAT_COLUMNS, STORED_EVENT_TYPES, WAREHOUSE
from matchflow.sources.store import TABLES, Store, id_range
from matchflow.sources.tables import Inputs

OUTCOME_COLUMNS = ["match_id", "snapshot_ts", "outcome", "reason", "new_events", "new_goals"]


# Stored tables of names: table -> (key, name column).
NAME_TABLES = {name: (f"{name}_id", f"{name}_name") for name in ("team", "competition", "season")}


def _first_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# ---- seeding ---------------------------------------------------------------------------------
def seed_fixtures(inputs: Inputs, store: Store, feed: DataFrame | None = None) -> DataFrame:
    """Validate fetched fixtures and write teams, competitions, seasons, matches and assignments.

    A failing fixture writes nothing. Among passing rows the earliest fetch wins, so a refetch with a
    changed kickoff is reported ok but changes nothing. Returns the stored result per fixture row.
    """
    data = MatchData(inputs if feed is None else Inputs(**{**inputs.__dict__, "fixture_feed": feed}))
    resolved = keep(data.resolved)
    ok = resolved.where("ok")
    first = _first_by(ok, "match_id", ["fetched_at", "start_time", "fixture_name"])
    writes = {
        "match": first.select("match_id", "home_team_id", "away_team_id", F.col("kickoff").alias("match_date")),
        "match_assignment": first.select("match_id", F.col("league_id").alias("competition_id"), "season_id"),
    }
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team_name"),
                 F.col("home_code").alias("team_code"), F.col("home_logo").alias("logo_url"),
                 F.col("home_insert").alias("insert"), F.lit(0).alias("side")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team_name"),
                 F.col("away_code").alias("team_code"), F.col("away_logo").alias("logo_url"),
                 F.col("away_insert").alias("insert"), F.lit(1).alias("side")),
    )
    teams = ok.select("fetched_at", "match_id", F.inline(sides)).where("insert")
    writes["team"] = _first_by(teams, "team_id", ["fetched_at", "match_id", "side"]).select("team_id", "team_name", "team_code", "logo_url")
    for table, key, name, flag in (("competition", "league_id", "competition_name", "competition_insert"),
                                   ("season", "season_id", "season_name", "season_insert")):
        rows = ok.where(F.col(flag)).select(F.col(key).alias(f"{table}_id"), F.col(name).alias(f"{table}_name"),
                                            "fetched_at", "match_id")
        writes[table] = _first_by(rows, f"{table}_id", ["fetched_at", "match_id"]).select(f"{table}_id", f"{table}_name")
    writes["seed_results"] = fx.seed_results(resolved)
    at_once(store.spark, *[partial(store.append_if_absent, rows, table) for table, rows in writes.items()])
    resolved.unpersist()
    return store.read("seed_results").join(
        fx.seed_results(data.resolved).select("match_id", "fetched_at"), ["match_id", "fetched_at"], "left_semi"
    )


def refresh_master_data(inputs: Inputs, store: Store) -> DataFrame:
    """Bring the stored matches and names up to date with the provider; one row per value that changed.

    Seeding keeps what it stored first. This job takes over moved kickoffs, changed teams, competitions and seasons
    from each match's latest ok fixture row, and new names. A name that the provider lacks or has as empty
    text stays. Other rows and values are kept, so a second run finds no changes; neither does a run after
    one that was stopped in between miss any.
    """
    data = MatchData(inputs)
    for table in ("match", "match_assignment", *NAME_TABLES):
        store.finish_replacements(table)
    latest = {"match": fx.latest_ok_fixtures(data.resolved)}
    latest["match_assignment"] = latest["match"]
    stored = {table: store.read(table) for table in latest}
    changes = [fx.changed_values(stored["match"], latest["match"], "match", "match_id", ["match_date", "home_team_id", "away_team_id"]),
               fx.changed_values(stored["match_assignment"], latest["match"], "match_assignment", "match_id", ["competition_id", "season_id"])]
    names = fx.name_lookup(inputs.stored_entities, inputs.provider_entities).where("stored_name <> '' AND provider_name <> ''")
    for table, (key, name) in NAME_TABLES.items():
        known = names.where(F.col("kind") == table).withColumnRenamed("entity_id", key)
        # A name given before the store existed is in the store only after its first change.
        stored[table] = known.join(store.read(table), key, "left").withColumn(name, F.coalesce(name, "stored_name")).drop("kind", "stored_name", "provider_name")
        latest[table] = known.select(key, F.col("provider_name").alias(name))
        changes.append(fx.changed_values(stored[table], latest[table], table, key, [name]))
    path = new_work_path(store.spark, "changed-values")
    reduce(DataFrame.union, changes).write.parquet(path)
    changed = store.spark.read.parquet(path)
    for table in [row.table_name for row in changed.select("table_name").distinct().collect()]:
        key = TABLES[table][0][0]
        ids = changed.where(F.col("table_name") == table).select(F.col("id").alias(key)).distinct()
        new = latest[table].join(ids, key, "left_semi")
        kept = stored[table].select(key, *[c for c in stored[table].columns if c not in new.columns])
        store.replace_by_key(new.join(kept, key).select(*StructType.fromDDL(WAREHOUSE[table]).names), table)
    return changed


# ---- snapshot ingest -------------------------------------------------------------------------
def ingest_polls(inputs: Inputs, store: Store, polls: DataFrame | None = None) -> DataFrame:
    """Load landed polls into the stored stats, events, players and links; report every snapshot.

    Order of writes: rejected responses, goal alerts (before events, so a retry never misses an alert) and stats
    rows; then events, players and rule violations; then links and outcomes; then the state of the matches seen. Tables
    of one step do not need each other and are written at the same time.
    "First" is the earliest snapshot; what is already stored wins over the batch.
    """
    spark = inputs.match_polls.sparkSession
    seeded = store.read("match")
    seeded = seeded.select("match_id") if seeded is not None else spark.createDataFrame([], "match_id bigint")
    data = MatchData(inputs, polls=polls, seeded=seeded, persist=True)
    # The steps below share these.
    outcomes, first_seen, players, violations, goals, stats = data.outcomes, data.first_seen, data.players, data.violations, data.goals, data.stats
    at_once(
        store.spark,
        lambda: store.append_if_absent(ev.with_messages(goals), "goal_alerts"),
        lambda: store.append_if_absent(stats, "match_minute_stats"),
        lambda: store.append_if_absent(data.refused.withColumn("capture_date", F.to_date("received_at")), "quarantine"),
        outcomes.count,  # kept for the next steps while the polls are read for the others
    )
    at_once(
        store.spark,
        lambda: store.append_if_absent(violations, "constraint_violations"),
        lambda: store.append_if_absent(first_seen, "match_event"),
        lambda: store.append_if_absent(players, "player"),
    )
    stored_events = store.read("match_event").select("match_event_id")
    stored_players = store.read("player").select("player_id", "player_name")
    links = ev.player_event_links(data.events, stored_events, stored_players)

    batch = outcomes.select("match_id", "snapshot_ts", F.to_date("snapshot_ts").alias("snapshot_date"))
    dates = batch.select("snapshot_date").distinct()

    def firsts_here(table: str, name: str) -> DataFrame:
        stored = store.read(table).join(dates, "snapshot_date", "left_semi")
        return stored.groupBy(F.col("snapshot_match_id").alias("match_id"), "snapshot_ts").agg(
            F.count("*").alias(name))

    rows = (
        outcomes.select("match_id", "snapshot_ts", "outcome", "reason", F.col("game_over").alias("finished"))
        .join(firsts_here("match_event", "new_events"), ["match_id", "snapshot_ts"], "left")
        .join(firsts_here("goal_alerts", "new_goals"), ["match_id", "snapshot_ts"], "left")
        .select("match_id", "snapshot_ts", "outcome", "reason", "finished",
                F.coalesce("new_events", F.lit(0)).cast("bigint").alias("new_events"),
                F.coalesce("new_goals", F.lit(0)).cast("bigint").alias("new_goals"))
    )
    at_once(
        store.spark,
        lambda: store.append_if_absent(links, "player_match_event"),
        lambda: store.append_if_absent(rows, "snapshot_outcomes"),
    )
    update_lifecycle(store, batch)
    result = stored_outcomes(store, batch)
    data.release()
    return result


def stored_outcomes(store: Store, keys: DataFrame | None = None) -> DataFrame:
    """Stored snapshot outcomes, optionally only those of the given (match_id, snapshot_ts) keys."""
    rows = store.read("snapshot_outcomes")
    if keys is not None:
        rows = rows.join(keys.select("match_id", "snapshot_ts"), ["match_id", "snapshot_ts"], "left_semi")
    return rows.select(*OUTCOME_COLUMNS)


def matches_on_their_days(rows: DataFrame, matches: DataFrame, match_column: str = "match_id") -> DataFrame:
    """The rows of some matches (match_id, days) in a table partitioned by snapshot date; other dates are not read."""
    days = matches.select(F.explode("days").alias("snapshot_date")).distinct()
    ids = matches.select(F.col("match_id").alias(match_column))
    return rows.join(days, "snapshot_date", "left_semi").join(ids, match_column, "left_semi")


def stored_analytics(inputs: Inputs, store: Store, matches: DataFrame | None = None) -> Analytics:
    """Analytics over the stored tables written by the jobs, of all matches or of some (match_id, days)."""
    stats, first_seen = store.read("match_minute_stats"), store.read("match_event")
    if matches is not None:
        stats = matches_on_their_days(stats, matches)
        first_seen = matches_on_their_days(first_seen, matches, "snapshot_match_id")
    data = MatchData(inputs, seeded=store.read("match").select("match_id"))
    return Analytics(data, stats=stats.select("match_id", "snapshot_ts", "half", "match_minute", *STAT_COLUMNS), first_seen=first_seen,
                     players=store.read("player").select("player_id", "player_name"),
                     links=store.read("player_match_event").select("match_event_id", "player_id", "related_player_id"))


# ---- state of each match ---------------------------------------------------------------------
def update_lifecycle(store: Store, batch: DataFrame) -> None:
    """Bring the state of the matches in a batch (match_id, snapshot_ts, snapshot_date) up to date.

    The state remembers the dates on which a match had snapshots, so only the outcomes of these dates are read. A
    match is counted anew from them: a repeated batch changes nothing, and a snapshot that lands late can move the end
    of its match to an earlier time.
    """
    touched = batch.groupBy("match_id").agg(F.collect_set("snapshot_date").alias("days")).withColumn("id_range", id_range())
    state = store.read("match_lifecycle")
    if state is not None:
        known = state.join(touched.select("id_range").distinct(), "id_range", "left_semi").select("match_id", F.col("days").alias("earlier"))
        days = F.array_union("days", F.coalesce("earlier", F.array().cast("array<date>")))
        touched = touched.join(known, "match_id", "left").withColumn("days", days).drop("earlier")
    touched = keep(touched)
    seen = matches_on_their_days(store.read("snapshot_outcomes"), touched).select("match_id", "snapshot_ts", "finished")
    ends = seen.where("finished").groupBy("match_id").agg(F.min("snapshot_ts").alias("finished_at"))
    rows = seen.join(ends, "match_id", "left").groupBy("match_id").agg(
        F.first("finished_at", ignorenulls=True).alias("finished_at"),
        F.max("snapshot_ts").alias("last_snapshot_ts"),
        F.count_if(F.col("snapshot_ts") > F.col("finished_at")).alias("late_snapshots"),
    )
    store.replace_by_key(rows.join(touched, "match_id"), "match_lifecycle")
    touched.unpersist()


def stored_lifecycle(store: Store) -> DataFrame:
    """Per match: first finished snapshot, latest snapshot and snapshots after the end, as last updated."""
    return store.read("match_lifecycle").select("match_id", "finished_at", "last_snapshot_ts", "late_snapshots")


# ---- saved responses -------------------------------------------------------------------------
def backfill_responses(inputs: Inputs, store: Store, files: DataFrame) -> DataFrame:
    """Load saved JSON responses (file_name, received_at, body) into the store, and give the score at every stored minute.

    Responses without a usable snapshot go to the quarantine with their reason. Loading files again, or in another
    order, adds no rows. Matches must be seeded before; others are rejected and give no rows.
    """
    polls = keep(saved_polls(files))
    ingest_polls(inputs, store, polls)
    polls.unpersist()
    analytics = stored_analytics(inputs, store)
    teams = analytics.data.catalog.select("match_id", "home_team", "away_team")
    return analytics.timeline.join(teams, "match_id").select(
        "match_id", "match_minute", "half", "home_team", "away_team", "possession_home", "shots_home", "shots_away", "score_home", "score_away")


# ---- the warehouse from nothing --------------------------------------------------------------
def create_warehouse(inputs: Inputs, store: Store) -> None:
    """Create the ten tables with their declared columns, and fill in the event types and the names already known."""
    for table in WAREHOUSE:
        store.create(table)
    types = store.spark.createDataFrame(list(STORED_EVENT_TYPES.items()), WAREHOUSE["event_type"])
    store.append_if_absent(types, "event_type")
    named = inputs.stored_entities.where("name <> ''").groupBy("entity", "entity_id").agg(F.max("name").alias("name"))
    for table in ("team", "competition", "season"):
        rows = named.where(F.col("entity") == table).select(F.col("entity_id").alias(f"{table}_id"), F.col("name").alias(f"{table}_name"))
        if table == "team":
            rows = rows.withColumns({"team_code": F.lit(None), "logo_url": F.lit(None)})
        store.append_if_absent(rows, table)


def warehouse_report(store: Store) -> DataFrame:
    """Per warehouse table: its rows, and how many of them refer to a row that another table lacks."""
    counts, broken = [], []
    for table in WAREHOUSE:
        rows = store.read(table)
        counts.append(rows.agg(F.lit(table).alias("table_name"), F.count("*").alias("n_rows")))
        key = [f.name for f in rows.schema][:2]
        for own, target, theirs in REFERENCES.get(table, []):
            known = store.read(target).select([F.col(c).alias(o) for c, o in zip(theirs, own)])
            missing = rows.dropna(subset=own).join(known, own, "left_anti")
            broken.append(missing.select(F.lit(table).alias("table_name"), F.concat_ws(" ", *[F.col(c).cast("string") for c in key]).alias("key")))
    orphans = reduce(DataFrame.union, broken).distinct().groupBy("table_name").agg(F.count("*").alias("n_orphans"))
    return reduce(DataFrame.union, counts).join(orphans, "table_name", "left").select(
        "table_name", "n_rows", F.coalesce("n_orphans", F.lit(0)).cast("bigint").alias("n_orphans"))


def rebuild_warehouse(inputs: Inputs, store: Store) -> DataFrame:
    """Create the tables, load every fixture and poll, and report each table. Doing so again changes nothing."""
    create_warehouse(inputs, store)
    seed_fixtures(inputs, store)
    ingest_polls(inputs, store)
    return warehouse_report(store)


# ---- archive and replay ----------------------------------------------------------------------
def archive_snapshots(polls: DataFrame, store: Store) -> DataFrame:
    """Keep every landed response, errors included, in an archive partitioned by capture date."""
    rows = rs.distinct_polls(polls).withColumns({
        "match_id": F.col("id"),
        "snapshot_ts": rs.snapshot_time(),
        "capture_date": F.to_date("received_at"),
    })
    store.append_if_absent(rows, "archive")
    return store.read("archive").select("file_name", "received_at", "match_id", "snapshot_ts", "capture_date")


def replay_archive(inputs: Inputs, store: Store, capture_dates: DataFrame) -> DataFrame:
    """Replay archived responses of the given capture dates (one ``capture_date`` column) into the store."""
    archived = store.read("archive").join(capture_dates.select("capture_date").distinct(), "capture_date",
                                          "left_semi")
    polls = archived.select(*POLL_COLUMNS)
    return ingest_polls(inputs, store, polls).select("match_id", "snapshot_ts", "outcome", "reason")


# ---- report documents ------------------------------------------------------------------------
def write_reports(reports: DataFrame, store: Store) -> DataFrame:
    """Store each document under its key, replacing an earlier one: exactly one document per key.

    Documents live in date partitions (kickoff day). A write rewrites only the partitions it touches:
    the new documents plus the untouched ones of those days, checkpointed first so the rewrite does
    not read the files it replaces.
    """
    spark = reports.sparkSession
    docs = reports.select("match_id", "report_key", "html", F.to_date("match_date").alias("report_day"))
    path = store.path("reports")
    if store.exists("reports"):
        existing = spark.read.parquet(path).join(docs.select("report_day").distinct(), "report_day", "left_semi")
        keep = existing.join(docs.select("report_key"), "report_key", "left_anti")
        docs = docs.unionByName(keep)
    docs = docs.checkpoint(eager=True)
    docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_day").parquet(path)
    return spark.read.parquet(path).select("match_id", "report_key", F.octet_length("html").cast("bigint")
                                           .alias("bytes"))


def match_reports(inputs: Inputs, store: Store, generated_at: str) -> DataFrame:
    """Reports of every finished stored match, built from the stored tables and written to the store."""
    analytics = stored_analytics(inputs, store)
    lifecycle = stored_lifecycle(store)
    finished = rp.match_results(analytics.data.catalog, lifecycle, analytics.final_score)
    facts = rp.report_facts(finished, analytics.final_stats, analytics.stats, analytics.significant)
    parsed = rp.parse_reports(inputs.report_replies)
    documents = rp.report_html(facts, rp.chosen_replies(parsed), generated_at)
    with_day = documents.join(analytics.data.catalog.select("match_id", "match_date"), "match_id")
    write_reports(with_day, store)
    stored = inputs.match_polls.sparkSession.read.parquet(store.path("reports")).select("match_id", "html")
    return documents.drop("html").join(stored, "match_id")
