"""Result tables of the service, each a function of ``(spark, folder)`` over the landed inputs.

``folder`` holds the six landed tables as ``<name>.parquet``. These functions build lazy plans and
return DataFrames; the writing jobs are in ``matchflow.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import catalog as cat
from matchflow.operators import events as ev
from matchflow.operators import fixtures as fx
from matchflow.operators import reports as rp
from matchflow.operators import responses as rs
from matchflow.operators import snapshots as sn
from matchflow.operators import summaries
from matchflow.operators import timeline as tl
from matchflow.plans.warehouse import Analytics, MatchData
from matchflow.sources import responses as saved_responses
from matchflow.sources.tables import read_saved_responses

DEFAULT_GENERATED_AT = "2025-06-01 00:00:00"
SCOREBOARD_MINUTE = 45
SERIES_STAT, SERIES_MINUTE = "shots", 90


def _data(spark: SparkSession, folder: str) -> MatchData:
    return MatchData.load(spark, folder)


def _analytics(spark: SparkSession, folder: str) -> Analytics:
    return Analytics(_data(spark, folder))


# ---- responses and snapshots ---------------------------------------------------------------
def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).responses


def stamp_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return rs.stamp_snapshots(_data(spark, folder).snapshots)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return rs.late_arrivals(_data(spark, folder).snapshots)


def type_map(spark: SparkSession, folder: str) -> DataFrame:
    return sn.type_map(_data(spark, folder).inputs.type_catalog)


def period_clock(spark: SparkSession, folder: str) -> DataFrame:
    return sn.period_clock(_data(spark, folder).snapshots)


def match_flags(spark: SparkSession, folder: str) -> DataFrame:
    return sn.match_flags(_data(spark, folder).snapshots)


def live_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return sn.live_snapshots(_data(spark, folder).snapshots)


def long_statistics(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return sn.long_statistics(data.snapshot_statistics, data.types)


def minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return sn.minute_stats(data.snapshot_measures, data.types)


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return sn.typed_events(data.snapshot_events, data.types).select(*sn.TYPED_EVENT_COLUMNS)


def match_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return cat.match_lifecycle(_data(spark, folder).snapshots)


# ---- fixtures and catalogue ----------------------------------------------------------------
def flatten_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return fx.flatten_fixtures(fx.distinct_feed(_data(spark, folder).inputs.fixture_feed)).drop("participants")


def validate_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return fx.validate_fixtures(_data(spark, folder).resolved)


def parse_kickoff(spark: SparkSession, folder: str) -> DataFrame:
    return fx.parse_kickoff(fx.distinct_feed(_data(spark, folder).inputs.fixture_feed))


def resolve_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return fx.resolve_dimensions(_data(spark, folder).resolved)


def daily_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day fixtures for every date a feed was fetched on (the daily 22:50 fetch)."""
    feed = _data(spark, folder).inputs.fixture_feed
    return fx.daily_fixtures(feed, feed.select(F.to_date("fetched_at").alias("as_of")))


def match_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).catalog


def match_header(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).header


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    return cat.display_labels(_data(spark, folder).catalog)


def selector_options(spark: SparkSession, folder: str) -> DataFrame:
    return cat.selector_options(_data(spark, folder).catalog)


def select_match(spark: SparkSession, folder: str) -> DataFrame:
    """Answers every selection the selector offers (all four names, no date)."""
    data = _data(spark, folder)
    return cat.select_match(data.catalog, cat.selector_options(data.catalog))


def match_window(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return cat.match_window(data.snapshots, data.catalog)


# ---- stored tables (pure plan) -------------------------------------------------------------
def stored_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).stats


def first_seen_events(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).first_seen.drop("snapshot_match_id")


def players(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).players


def player_event_links(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).links


def new_goals(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).goals.drop("snapshot_match_id")


def goal_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ev.goal_messages(_data(spark, folder).goals)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).violations


def ingest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).ingest


def seed_master_data(spark: SparkSession, folder: str) -> DataFrame:
    return fx.seed_results(_data(spark, folder).resolved)


# ---- analytics -----------------------------------------------------------------------------
def upcoming_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    a = _analytics(spark, folder)
    return cat.upcoming_fixtures(a.data.catalog, a.stats)


def fixtures_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    a = _analytics(spark, folder)
    return cat.fixtures_by_competition(cat.upcoming_fixtures(a.data.catalog, a.stats))


def started_matches(spark: SparkSession, folder: str) -> DataFrame:
    return cat.started_matches(_analytics(spark, folder).stats)


def selected_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stats rows of every catalogued match (the selection is a join, not a driver-side list)."""
    a = _analytics(spark, folder)
    return cat.selected_match_stats(a.stats, a.data.catalog).select("match_id", "snapshot_ts", "half", "match_minute")


def one_row_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return tl.one_row_per_minute(_analytics(spark, folder).stats).select(
        "match_id", "match_minute", "half", "snapshot_ts"
    )


def match_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tl.match_gaps(_analytics(spark, folder).stats)


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).counts


def goals_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).goals_minute


def match_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).timeline


def running_score(spark: SparkSession, folder: str) -> DataFrame:
    return tl.running_score(_analytics(spark, folder).timeline)


def stat_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return tl.stat_deltas(_analytics(spark, folder).deltas)


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).momentum


def momentum_sides(spark: SparkSession, folder: str) -> DataFrame:
    return tl.momentum_sides(_analytics(spark, folder).momentum)


def rolling_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).rates


def radar_shares(spark: SparkSession, folder: str) -> DataFrame:
    return tl.radar_shares(_analytics(spark, folder).rates)


def minute_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).comparison


def stat_share(spark: SparkSession, folder: str) -> DataFrame:
    return tl.stat_share(_analytics(spark, folder).comparison)


def scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    a = _analytics(spark, folder)
    return tl.scoreboard(a.timeline, a.data.header, SCOREBOARD_MINUTE)


def stat_series(spark: SparkSession, folder: str) -> DataFrame:
    return tl.stat_series(_analytics(spark, folder).timeline, SERIES_STAT, SERIES_MINUTE)


def match_events(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).match_events


def player_involvement(spark: SparkSession, folder: str) -> DataFrame:
    return cat.player_involvement(_analytics(spark, folder).match_events)


def event_feed(spark: SparkSession, folder: str) -> DataFrame:
    a = _analytics(spark, folder)
    return cat.event_feed(a.match_events, a.data.header)


def match_order(spark: SparkSession, folder: str) -> DataFrame:
    return cat.match_order(_analytics(spark, folder).stats)


def report_events(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).report_events


def significant_events(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).significant


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).results


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return rp.team_form(_analytics(spark, folder).results)


def live_match_board(spark: SparkSession, folder: str) -> DataFrame:
    a = _analytics(spark, folder)
    return cat.live_match_board(a.data.snapshots, a.data.catalog, a.timeline)


# ---- reports -------------------------------------------------------------------------------
def final_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).final_stats


def final_score(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).final_score


def report_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).facts.drop("stat_rows", "event_rows")


def report_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.report_prompts(_analytics(spark, folder).facts)


def parse_reports(spark: SparkSession, folder: str) -> DataFrame:
    return rp.parse_reports(_data(spark, folder).inputs.report_replies).select(
        "reply_id", "match_id", "valid", "error", "match_title", "n_key_events"
    )


def report_html(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).reports(DEFAULT_GENERATED_AT).select("match_id", "html")


def match_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics(spark, folder).reports(DEFAULT_GENERATED_AT)


# ---- summaries -----------------------------------------------------------------------------
def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    fixtures = fx.seed_results(data.resolved)
    return summaries.ingest_quality_report(data.refused, fixtures, data.ingest, data.violations)


def possession_swings(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.possession_swings(tl.one_row_per_minute(_data(spark, folder).stats))


def late_goal_share(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return summaries.late_goal_share(data.first_seen, data.first_ok)


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return summaries.team_season_stats(data.first_ok, data.lifecycle.where("finished_at IS NOT NULL"), data.stats)


def event_corrections(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return summaries.event_corrections(data.first_seen, data.snapshot_events)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return saved_responses.read_responses(read_saved_responses(spark, folder))
