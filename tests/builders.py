"""Small hand-built inputs for unit tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchflow.sources.schemas import INPUT_SCHEMAS

UTC = dt.timezone.utc
KICKOFF = dt.datetime(2024, 3, 2, 15, 0, tzinfo=UTC)



def _fields(name: str, spark: SparkSession) -> list[str]:
    return [f.name for f in spark.createDataFrame([], INPUT_SCHEMAS[name]).schema.fields]


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A frame with the declared schema of input ``name``; absent fields are null."""
    fields = _fields(name, spark)
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], INPUT_SCHEMAS[name])


def period(type_id: int, minutes: int, ticking: bool | None, started: bool = True) -> dict:
    p = {"id": str(type_id), "type_id": str(type_id), "minutes": str(minutes)}
    if ticking is not None:
        p["ticking"] = "true" if ticking else "false"
    if started:
        p["started"] = "1709391600"
    return p


def stat(type_id: int, location: str | None, value: float | None) -> dict:
    return {"type_id": type_id, "location": location, "data": None if value is None else {"value": value}}


def event(eid: int, type_id: int, minute: int, team: int | None = 1, player: int | None = 100,
          name: str | None = "Player A", related: int | None = None, related_name: str | None = None,
          match_id: int = 1) -> dict:
    return {"id": eid, "fixture_id": match_id, "participant_id": team, "type_id": type_id, "minute": minute,
            "player_id": player, "player_name": name, "related_player_id": related,
            "related_player_name": related_name}


def poll(match_id: int, minute_offset: int, periods=None, statistics=None, events=None, result_info=None,
         file_name: str | None = None, received_delay: int = 5, request_ts: bool = True) -> dict:
    at = KICKOFF + dt.timedelta(minutes=minute_offset)
    return {
        "file_name": file_name or f"landing/{match_id}/{minute_offset}.json",
        "received_at": at + dt.timedelta(seconds=received_delay),
        "id": match_id,
        "name": "Home FC vs Away FC",
        "result_info": result_info,
        "request_timestamp": at.timestamp() if request_ts else None,
        "periods": periods if periods is not None else [],
        "statistics": statistics or [],
        "events": events or [],
    }


TYPES = [
    {"id": 10, "code": "var", "name": "Var", "developer_name": "VAR", "model_type": "event", "group_name": "events"},
    {"id": 11, "code": "var-card", "name": "VAR Card", "developer_name": "VAR_CARD", "model_type": "event",
     "group_name": "events"},
    {"id": 14, "code": "goal", "name": "Goal", "developer_name": "GOAL", "model_type": "event", "group_name": "events"},
    {"id": 16, "code": "penalty", "name": "Penalty", "developer_name": "PENALTY", "model_type": "event",
     "group_name": "events"},
    {"id": 18, "code": "substitution", "name": "Substitution", "developer_name": "SUBSTITUTION",
     "model_type": "event", "group_name": "events"},
    {"id": 19, "code": "yellowcard", "name": "Yellowcard", "developer_name": "YELLOWCARD", "model_type": "event",
     "group_name": "events"},
    {"id": 1001, "code": "attacks", "name": "Attacks", "developer_name": "ATTACKS", "model_type": "statistic",
     "group_name": "statistics"},
    {"id": 1002, "code": "dangerous-attacks", "name": "Dangerous Attacks", "developer_name": "DANGEROUS_ATTACKS",
     "model_type": "statistic", "group_name": "statistics"},
    {"id": 1003, "code": "shots-total", "name": "Shots Total", "developer_name": "SHOTS_TOTAL",
     "model_type": "statistic", "group_name": "statistics"},
    {"id": 1004, "code": "ball-possession", "name": "Ball Possession", "developer_name": "BALL_POSSESSION",
     "model_type": "statistic", "group_name": "statistics"},
    {"id": 1005, "code": "tackles", "name": "Tackles", "developer_name": "TACKLES", "model_type": "statistic",
     "group_name": "statistics"},
    {"id": 1006, "code": "passes", "name": "Passes", "developer_name": "PASSES", "model_type": "statistic",
     "group_name": "statistics"},
]
