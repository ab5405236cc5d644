"""The active period of a snapshot and the match clock derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def active_period(periods: Column) -> Column:
    """The period that drives the clock.

    In list order: the first period whose ``ticking`` is ``"true"``; else the last period that
    has a ``started`` key (even with a null value); else the last period; null for an empty list.
    """
    ticking = F.filter(periods, lambda p: p.getItem("ticking") == F.lit("true"))
    started = F.filter(periods, lambda p: F.map_contains_key(p, F.lit("started")))
    return F.coalesce(
        F.get(ticking, 0),
        F.try_element_at(started, F.lit(-1)),
        F.try_element_at(periods, F.lit(-1)),
    )


def clock_columns(periods: Column) -> dict[str, Column]:
    """``half_live``, ``half`` and ``match_minute`` of a snapshot; false, -1, -1 without an active period."""
    active = active_period(periods)
    return {
        "half_live": F.coalesce(active.getItem("ticking") == F.lit("true"), F.lit(False)),
        "half": F.when(active.isNull(), F.lit(-1)).otherwise(active.getItem("type_id").try_cast("int")),
        "match_minute": F.when(active.isNull(), F.lit(-1)).otherwise(active.getItem("minutes").try_cast("int")),
    }


def state_columns(periods: Column, result_info: Column) -> dict[str, Column]:
    """Clock plus the state flags of a snapshot: started, game_over and a state label."""
    clock = clock_columns(periods)
    started = F.coalesce(F.size(periods) > 0, F.lit(False))
    game_over = result_info.isNotNull()
    state = (
        F.when(game_over, F.lit("finished"))
        .when(~started, F.lit("not_started"))
        .when(clock["half_live"], F.lit("live"))
        .otherwise(F.lit("paused"))
    )
    return {**clock, "started": started, "game_over": game_over, "state": state}
