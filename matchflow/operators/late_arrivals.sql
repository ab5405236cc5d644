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
SELECT a.match_id, a.snapshot_ts, a.received_at,
  CAST(trunc(date_diff('microsecond', CAST(a.snapshot_ts AS TIMESTAMP), CAST(a.received_at AS TIMESTAMP)) / 1000000.0) AS BIGINT) AS lag_seconds,
  count(*) AS overtaken
FROM flagged a JOIN flagged b
  ON a.match_id = b.match_id AND b.snapshot_ts > a.snapshot_ts AND b.received_at < a.received_at
GROUP BY ALL
