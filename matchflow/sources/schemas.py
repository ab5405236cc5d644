"""Declared schemas of the landed inputs and of the stored tables.

Inputs are always read with these schemas, never inferred, so a malformed file fails loudly
instead of silently changing column types.
"""

EVENT_STRUCT = (
    "struct<id:bigint, fixture_id:bigint, participant_id:bigint, type_id:int, minute:int, extra_minute:int, "
    "player_id:bigint, player_name:string, related_player_id:bigint, related_player_name:string, "
    "sort_order:int, addition:string>"
)

# One row per snapshot object of a landed poll response. Periods are maps because the
# presence of a key (``started``) matters, which a struct cannot express.
MATCH_POLLS = (
    "file_name string, received_at timestamp, error boolean, status int, reason string, corrupt_record string, "
    "id bigint, league_id bigint, season_id bigint, name string, starting_at string, starting_at_timestamp bigint, "
    "result_info string, request_timestamp double, periods array<map<string,string>>, "
    "statistics array<struct<type_id:int, location:string, data:struct<value:double>>>, "
    f"events array<{EVENT_STRUCT}>"
)

FIXTURE_FEED = (
    "id bigint, fetched_at timestamp, league_id bigint, season_id bigint, name string, starting_at string, "
    "participants array<struct<id:bigint, name:string, short_code:string, image_path:string, "
    "meta:struct<location:string>>>"
)

TYPE_CATALOG = (
    "id int, parent_id int, code string, name string, developer_name string, model_type string, "
    "group_name string, stat_group string"
)

PROVIDER_ENTITIES = "entity string, entity_id bigint, name string, short_code string, image_path string"

STORED_ENTITIES = "entity string, entity_id bigint, name string"

REPORT_REPLIES = "reply_id bigint, match_id bigint, requested_at timestamp, content string, refusal string"

INPUT_SCHEMAS = {
    "match_polls": MATCH_POLLS,
    "fixture_feed": FIXTURE_FEED,
    "type_catalog": TYPE_CATALOG,
    "provider_entities": PROVIDER_ENTITIES,
    "stored_entities": STORED_ENTITIES,
    "report_replies": REPORT_REPLIES,
}

# The 25 measures stored for each side, in stored column order; possession is stored for home only.
MEASURES = [
    "shots", "shots_on_target", "fouls", "corners", "tackles", "attacks", "danger_attacks", "shots_outside",
    "shots_inside", "hit_woodwork", "passes", "successful_passes", "key_passes", "saves", "big_chances_created",
    "big_chances_missed", "successful_dribbles", "dribbled_attempts", "duels_won", "free_kicks", "interceptions",
    "offsides", "shots_blocked", "successful_headers", "total_crosses",
]

STAT_COLUMNS = ["possession_home"] + [f"{m}_{side}" for m in MEASURES for side in ("home", "away")]

# Provider statistic names that the stored table knows under another name (both sides).
STAT_RENAMES = {
    "ball_possession": "possession",
    "dangerous_attacks": "danger_attacks",
    "shots_insidebox": "shots_inside",
    "shots_outsidebox": "shots_outside",
    "shots_total": "shots",
}

SAVED_RESPONSES = "file_name string, received_at timestamp, body string"

# The eight stored event types: id and name.
STORED_EVENT_TYPES = {
    10: "var",
    14: "goal",
    15: "owngoal",
    16: "penalty",
    17: "missed_penalty",
    18: "substitution",
    19: "yellowcard",
    20: "redcard",
}

# The ten tables of the warehouse. Tables written by snapshot time have its date as their last column.
WAREHOUSE = {
    "team": "team_id bigint, team_name string, team_code string, logo_url string",
    "competition": "competition_id bigint, competition_name string",
    "season": "season_id bigint, season_name string",
    "match": "match_id bigint, home_team_id bigint, away_team_id bigint, match_date timestamp_ntz",
    "match_assignment": "match_id bigint, competition_id bigint, season_id bigint",
    "event_type": "event_type_id int, type_name string",
    "match_minute_stats": "match_id bigint, snapshot_ts timestamp, half int, match_minute int, "
                          + ", ".join(f"{c} int" for c in STAT_COLUMNS) + ", snapshot_date date",
    "match_event": "match_event_id bigint, match_id bigint, snapshot_ts timestamp, match_minute int, half int, event_type_id int, "
                   "type_name string, team_id bigint, minute int, player_id bigint, player_name string, related_player_id bigint, "
                   "related_player_name string, snapshot_match_id bigint, snapshot_date date",
    "player": "player_id bigint, player_name string",
    "player_match_event": "match_event_id bigint, player_id bigint, related_player_id bigint",
}

# Responses kept out of the warehouse, with the reason.
QUARANTINE = "file_name string, received_at timestamp, match_id bigint, kind string, status int, reason string, capture_date date"

# What the tables refer to: table -> (referring columns, table referred to, its columns).
REFERENCES = {
    "match": [(["home_team_id"], "team", ["team_id"]), (["away_team_id"], "team", ["team_id"])],
    "match_assignment": [(["match_id"], "match", ["match_id"]), (["competition_id"], "competition", ["competition_id"]),
                         (["season_id"], "season", ["season_id"])],
    "match_minute_stats": [(["match_id"], "match", ["match_id"])],
    "match_event": [(["snapshot_match_id", "snapshot_ts"], "match_minute_stats", ["match_id", "snapshot_ts"]),
                    (["event_type_id"], "event_type", ["event_type_id"]), (["team_id"], "team", ["team_id"])],
    "player_match_event": [(["match_event_id"], "match_event", ["match_event_id"]), (["player_id"], "player", ["player_id"]),
                           (["related_player_id"], "player", ["player_id"])],
}
