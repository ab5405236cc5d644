WITH ok AS (
  SELECT DISTINCT * FROM match_polls
  WHERE NOT coalesce(error, false) AND corrupt_record IS NULL AND id IS NOT NULL
), stamped AS (
  SELECT
    id AS match_id,
    coalesce(make_timestamp(CAST(floor(request_timestamp * 1000000) AS BIGINT)), CAST(received_at AS TIMESTAMP)) AS snapshot_ts,
    received_at, file_name, result_info, periods, statistics, events
  FROM ok
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, snapshot_ts ORDER BY received_at, file_name, coalesce(len(statistics), 0) DESC,
    coalesce(len(list_filter(statistics, lambda x: x.data.value IS NOT NULL)), 0) DESC,
    coalesce(list_sum(list_transform(statistics, lambda x: coalesce(x.data.value, 0.0))), 0.0) DESC NULLS LAST,
    coalesce(len(events), 0) DESC, coalesce(len(periods), 0) DESC) AS rn FROM stamped
), snapshots AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), active AS (
  SELECT *,
    coalesce(
      list_filter(periods, lambda p: p['ticking'] = 'true')[1],
      list_filter(periods, lambda p: map_contains(p, 'started'))[-1],
      periods[-1]
    ) AS period
  FROM snapshots
), clocked AS (
  SELECT *,
    coalesce(period['ticking'] = 'true', false) AS half_live,
    CASE WHEN period IS NULL THEN -1
         WHEN regexp_full_match(trim(period['type_id']), '[+-]?[0-9]+') THEN try_cast(period['type_id'] AS INTEGER) END AS half,
    CASE WHEN period IS NULL THEN -1
         WHEN regexp_full_match(trim(period['minutes']), '[+-]?[0-9]+') THEN try_cast(period['minutes'] AS INTEGER) END AS match_minute,
    coalesce(len(periods) > 0, false) AS started,
    result_info IS NOT NULL AS game_over
  FROM active
), flagged AS (
  SELECT *,
    CASE WHEN game_over THEN 'finished' WHEN NOT started THEN 'not_started' WHEN half_live THEN 'live' ELSE 'paused' END AS state
  FROM clocked
)
, types AS (
  SELECT id AS type_id, lower(developer_name) AS statistic_name FROM type_catalog
)
, long AS (
SELECT f.match_id, f.snapshot_ts, CAST(s.pos - 1 AS INTEGER) AS pos, s.stat.type_id AS type_id,
  s.stat.location AS location, s.stat.data.value AS value,
  t.statistic_name || CASE s.stat.location WHEN 'home' THEN '_home' WHEN 'away' THEN '_away' END AS statistic_name,
  f.half_live, f.half, f.match_minute
FROM flagged f,
  LATERAL (SELECT unnest(f.statistics) AS stat, generate_subscripts(f.statistics, 1) AS pos) s
LEFT JOIN types t ON t.type_id = s.stat.type_id
), named AS (
  SELECT l.match_id, l.snapshot_ts, CASE WHEN l.statistic_name = 'ball_possession_home' THEN 'possession_home' WHEN l.statistic_name = 'ball_possession_away' THEN 'possession_away' WHEN l.statistic_name = 'dangerous_attacks_home' THEN 'danger_attacks_home' WHEN l.statistic_name = 'dangerous_attacks_away' THEN 'danger_attacks_away' WHEN l.statistic_name = 'shots_insidebox_home' THEN 'shots_inside_home' WHEN l.statistic_name = 'shots_insidebox_away' THEN 'shots_inside_away' WHEN l.statistic_name = 'shots_outsidebox_home' THEN 'shots_outside_home' WHEN l.statistic_name = 'shots_outsidebox_away' THEN 'shots_outside_away' WHEN l.statistic_name = 'shots_total_home' THEN 'shots_home' WHEN l.statistic_name = 'shots_total_away' THEN 'shots_away' ELSE l.statistic_name END AS name, l.value FROM long l
  WHERE l.statistic_name IS NOT NULL AND l.value IS NOT NULL
)
SELECT f.match_id, f.snapshot_ts, f.half, f.match_minute,
  avg(CASE WHEN n.name = 'possession_home' THEN n.value END) AS possession_home,
  avg(CASE WHEN n.name = 'shots_home' THEN n.value END) AS shots_home,
  avg(CASE WHEN n.name = 'shots_away' THEN n.value END) AS shots_away,
  avg(CASE WHEN n.name = 'shots_on_target_home' THEN n.value END) AS shots_on_target_home,
  avg(CASE WHEN n.name = 'shots_on_target_away' THEN n.value END) AS shots_on_target_away,
  avg(CASE WHEN n.name = 'fouls_home' THEN n.value END) AS fouls_home,
  avg(CASE WHEN n.name = 'fouls_away' THEN n.value END) AS fouls_away,
  avg(CASE WHEN n.name = 'corners_home' THEN n.value END) AS corners_home,
  avg(CASE WHEN n.name = 'corners_away' THEN n.value END) AS corners_away,
  avg(CASE WHEN n.name = 'tackles_home' THEN n.value END) AS tackles_home,
  avg(CASE WHEN n.name = 'tackles_away' THEN n.value END) AS tackles_away,
  avg(CASE WHEN n.name = 'attacks_home' THEN n.value END) AS attacks_home,
  avg(CASE WHEN n.name = 'attacks_away' THEN n.value END) AS attacks_away,
  avg(CASE WHEN n.name = 'danger_attacks_home' THEN n.value END) AS danger_attacks_home,
  avg(CASE WHEN n.name = 'danger_attacks_away' THEN n.value END) AS danger_attacks_away,
  avg(CASE WHEN n.name = 'shots_outside_home' THEN n.value END) AS shots_outside_home,
  avg(CASE WHEN n.name = 'shots_outside_away' THEN n.value END) AS shots_outside_away,
  avg(CASE WHEN n.name = 'shots_inside_home' THEN n.value END) AS shots_inside_home,
  avg(CASE WHEN n.name = 'shots_inside_away' THEN n.value END) AS shots_inside_away,
  avg(CASE WHEN n.name = 'hit_woodwork_home' THEN n.value END) AS hit_woodwork_home,
  avg(CASE WHEN n.name = 'hit_woodwork_away' THEN n.value END) AS hit_woodwork_away,
  avg(CASE WHEN n.name = 'passes_home' THEN n.value END) AS passes_home,
  avg(CASE WHEN n.name = 'passes_away' THEN n.value END) AS passes_away,
  avg(CASE WHEN n.name = 'successful_passes_home' THEN n.value END) AS successful_passes_home,
  avg(CASE WHEN n.name = 'successful_passes_away' THEN n.value END) AS successful_passes_away,
  avg(CASE WHEN n.name = 'key_passes_home' THEN n.value END) AS key_passes_home,
  avg(CASE WHEN n.name = 'key_passes_away' THEN n.value END) AS key_passes_away,
  avg(CASE WHEN n.name = 'saves_home' THEN n.value END) AS saves_home,
  avg(CASE WHEN n.name = 'saves_away' THEN n.value END) AS saves_away,
  avg(CASE WHEN n.name = 'big_chances_created_home' THEN n.value END) AS big_chances_created_home,
  avg(CASE WHEN n.name = 'big_chances_created_away' THEN n.value END) AS big_chances_created_away,
  avg(CASE WHEN n.name = 'big_chances_missed_home' THEN n.value END) AS big_chances_missed_home,
  avg(CASE WHEN n.name = 'big_chances_missed_away' THEN n.value END) AS big_chances_missed_away,
  avg(CASE WHEN n.name = 'successful_dribbles_home' THEN n.value END) AS successful_dribbles_home,
  avg(CASE WHEN n.name = 'successful_dribbles_away' THEN n.value END) AS successful_dribbles_away,
  avg(CASE WHEN n.name = 'dribbled_attempts_home' THEN n.value END) AS dribbled_attempts_home,
  avg(CASE WHEN n.name = 'dribbled_attempts_away' THEN n.value END) AS dribbled_attempts_away,
  avg(CASE WHEN n.name = 'duels_won_home' THEN n.value END) AS duels_won_home,
  avg(CASE WHEN n.name = 'duels_won_away' THEN n.value END) AS duels_won_away,
  avg(CASE WHEN n.name = 'free_kicks_home' THEN n.value END) AS free_kicks_home,
  avg(CASE WHEN n.name = 'free_kicks_away' THEN n.value END) AS free_kicks_away,
  avg(CASE WHEN n.name = 'interceptions_home' THEN n.value END) AS interceptions_home,
  avg(CASE WHEN n.name = 'interceptions_away' THEN n.value END) AS interceptions_away,
  avg(CASE WHEN n.name = 'offsides_home' THEN n.value END) AS offsides_home,
  avg(CASE WHEN n.name = 'offsides_away' THEN n.value END) AS offsides_away,
  avg(CASE WHEN n.name = 'shots_blocked_home' THEN n.value END) AS shots_blocked_home,
  avg(CASE WHEN n.name = 'shots_blocked_away' THEN n.value END) AS shots_blocked_away,
  avg(CASE WHEN n.name = 'successful_headers_home' THEN n.value END) AS successful_headers_home,
  avg(CASE WHEN n.name = 'successful_headers_away' THEN n.value END) AS successful_headers_away,
  avg(CASE WHEN n.name = 'total_crosses_home' THEN n.value END) AS total_crosses_home,
  avg(CASE WHEN n.name = 'total_crosses_away' THEN n.value END) AS total_crosses_away
FROM flagged f LEFT JOIN named n ON n.match_id = f.match_id AND n.snapshot_ts = f.snapshot_ts
WHERE f.state = 'live'
GROUP BY f.match_id, f.snapshot_ts, f.half, f.match_minute
