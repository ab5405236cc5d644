"""One lazy plan from the landed inputs to every derived table.

``MatchData`` wires the operators together. Nothing is computed until a result is collected or
written; each property is a DataFrame, built once per object, so a job that needs several results
shares one plan (and Spark reuses the common exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.dims import bounded_broadcast
from matchflow.operators import catalog as cat
from matchflow.operators import events as ev
from matchflow.operators import fixtures as fx
from matchflow.operators import reports as rp
from matchflow.operators import responses as rs
from matchflow.operators import snapshots as sn
from matchflow.operators import timeline as tl
from matchflow.session import keep
from matchflow.sources.tables import Inputs


def ensure_utc(spark: SparkSession) -> None:
    """Kickoffs are UTC wall times compared with instants, so the session clock must be UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class MatchData:
    """Derived tables of one set of inputs.

    ``polls`` may be a subset of the landed polls (a micro-batch or a replayed archive); ``seeded``
    overrides the seeded matches (the stored match table of a running service).
    """

    def __init__(self, inputs: Inputs, polls: DataFrame | None = None, seeded: DataFrame | None = None,
                 persist: bool = False):
        self.inputs = inputs
        self._polls = polls if polls is not None else inputs.match_polls
        self._seeded = seeded
        self._persist = persist
        self._kept: list[DataFrame] = []
        ensure_utc(self._polls.sparkSession)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MatchData":
        return cls(Inputs.load(spark, folder))

    # ---- dimensions -------------------------------------------------------------------------
    @cached_property
    def types(self) -> DataFrame:
        return bounded_broadcast(sn.type_map(self.inputs.type_catalog))

    @cached_property
    def resolved(self) -> DataFrame:
        names = fx.name_lookup(self.inputs.stored_entities, self.inputs.provider_entities)
        return fx.resolved_fixtures(self.inputs.fixture_feed, bounded_broadcast(names))

    @cached_property
    def first_ok(self) -> DataFrame:
        return fx.first_ok_fixtures(self.resolved)

    @cached_property
    def catalog(self) -> DataFrame:
        return fx.match_catalog(self.first_ok)

    @cached_property
    def header(self) -> DataFrame:
        return fx.match_header(self.first_ok, fx.team_appearances(self.resolved))

    @cached_property
    def seeded(self) -> DataFrame:
        """The seeded matches; sent to every task while they are few, so that snapshots and their lists stay where they are."""
        return bounded_broadcast(self._seeded if self._seeded is not None else self.catalog.select("match_id"))

    # ---- snapshots --------------------------------------------------------------------------
    @cached_property
    def responses(self) -> DataFrame:
        return rs.classify_responses(self._polls)

    @cached_property
    def refused(self) -> DataFrame:
        """The classified responses without a usable snapshot; the good ones are left out before they are compared."""
        return rs.classify_responses(self._polls.where(rs.response_kind(self._polls) != F.lit("ok")))

    @cached_property
    def snapshots(self) -> DataFrame:
        """Valid snapshots with clock, state and list sizes, from an aggregate that never carries the lists."""
        return rs.valid_snapshots(self._polls, lists=())

    @cached_property
    def snapshot_statistics(self) -> DataFrame:
        """The same snapshots with their statistics."""
        return rs.valid_snapshots(self._polls, lists=("statistics",))

    @cached_property
    def snapshot_measures(self) -> DataFrame:
        """The same snapshots with the stored measures of the live ones, a small part of their statistics."""
        return rs.valid_snapshots(sn.with_measures(self._polls, self.types), lists=("measures",))

    @cached_property
    def snapshot_events(self) -> DataFrame:
        """The same snapshots with their events."""
        return rs.valid_snapshots(self._polls, lists=("events",))

    def _keep(self, rows: DataFrame) -> DataFrame:
        """Rows that several writes of a job need, kept until ``release``."""
        if self._persist:
            self._kept.append(keep(rows))
        return rows

    def release(self) -> None:
        """Give up what was kept for a job's writes."""
        while self._kept:
            self._kept.pop().unpersist()

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every valid snapshot with clock, flags and outcome."""
        return self._keep(ev.snapshot_outcomes(self.snapshots, self.seeded))

    @cached_property
    def events(self) -> DataFrame:
        """Typed events of loaded snapshots."""
        loaded = ev.snapshot_outcomes(self.snapshot_events, self.seeded).where(F.col("outcome") == F.lit("loaded"))
        return self._keep(sn.typed_events(loaded, self.types))

    @cached_property
    def wide_live(self) -> DataFrame:
        """The measures of every live snapshot, with its outcome."""
        flagged = ev.snapshot_outcomes(self.snapshot_measures, self.seeded)
        return self._keep(sn.minute_stats(flagged, self.types, keep=("outcome",)))

    @cached_property
    def wide_loaded(self) -> DataFrame:
        return self.wide_live.where(F.col("outcome") == F.lit("loaded")).drop("outcome")

    # ---- stored tables ----------------------------------------------------------------------
    @cached_property
    def stats(self) -> DataFrame:
        return ev.stored_minute_stats(self.wide_loaded)

    @cached_property
    def first_seen(self) -> DataFrame:
        return ev.first_seen_events(self.events)

    @cached_property
    def player_candidates(self) -> DataFrame:
        return ev.player_candidates(self.events)

    @cached_property
    def players(self) -> DataFrame:
        return ev.players(self.player_candidates)

    @cached_property
    def links(self) -> DataFrame:
        return ev.player_event_links(self.events, self.first_seen, self.players)

    @cached_property
    def goals(self) -> DataFrame:
        return ev.new_goals(self.events)

    @cached_property
    def violations(self) -> DataFrame:
        return ev.constraint_violations(
            self.outcomes.where(F.col("reason").isNotNull()), self.wide_live, self.events, self.player_candidates
        )

    @cached_property
    def ingest(self) -> DataFrame:
        return ev.ingest_outcomes(self.outcomes, self.first_seen, self.goals)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return cat.match_lifecycle(self.snapshots)


class Analytics:
    """Analytics over stored tables: timeline, events, reports.

    The stored tables come either from the pure plan (``MatchData``) or from a store written by the
    ingest and seeding jobs; both give the same rows.
    """

    def __init__(self, data: MatchData, stats: DataFrame | None = None, first_seen: DataFrame | None = None,
                 players: DataFrame | None = None, links: DataFrame | None = None):
        self.data = data
        self.stats = stats if stats is not None else data.stats
        self.first_seen = first_seen if first_seen is not None else data.first_seen
        self.players = players if players is not None else data.players
        self.links = links if links is not None else data.links

    @cached_property
    def counts(self) -> DataFrame:
        return tl.event_counts(self.first_seen)

    def goals_by_minute(self, scoring_types=("goal",)) -> DataFrame:
        return tl.goals_by_minute(self.first_seen, self.data.header, scoring_types)

    @cached_property
    def goals_minute(self) -> DataFrame:
        return self.goals_by_minute()

    @cached_property
    def timeline(self) -> DataFrame:
        return tl.match_timeline(self.stats, self.counts, self.goals_minute)

    @cached_property
    def deltas(self) -> DataFrame:
        return tl.with_deltas(self.timeline)

    @cached_property
    def momentum(self) -> DataFrame:
        return tl.momentum(self.deltas)

    @cached_property
    def rates(self) -> DataFrame:
        return tl.rolling_rates(self.deltas)

    @cached_property
    def comparison(self) -> DataFrame:
        return tl.minute_comparison(self.timeline)

    @cached_property
    def match_events(self) -> DataFrame:
        return cat.match_events(self.links, self.first_seen, self.players, self.data.catalog)

    @cached_property
    def report_events(self) -> DataFrame:
        return cat.report_events(self.match_events, cat.stored_team_names(self.data.resolved))

    @cached_property
    def significant(self) -> DataFrame:
        return cat.significant_events(self.report_events)

    @cached_property
    def final_score(self) -> DataFrame:
        return rp.final_score(self.data.catalog, self.goals_minute)

    @cached_property
    def final_stats(self) -> DataFrame:
        return rp.final_stats(self.data.catalog, self.stats)

    @cached_property
    def results(self) -> DataFrame:
        return rp.match_results(self.data.catalog, self.data.lifecycle, self.final_score)

    @cached_property
    def facts(self) -> DataFrame:
        return rp.report_facts(self.results, self.final_stats, self.stats, self.significant)

    def reports(self, generated_at: str) -> DataFrame:
        parsed = rp.parse_reports(self.data.inputs.report_replies)
        return rp.report_html(self.facts, rp.chosen_replies(parsed), generated_at)
