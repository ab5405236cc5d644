WITH feed AS (
  SELECT DISTINCT * FROM fixture_feed
), parts AS (
  SELECT id AS match_id, fetched_at, starting_at,
    CASE
      WHEN regexp_full_match(starting_at, '(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})')
        THEN regexp_extract(starting_at, '^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})()()$',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])
      WHEN regexp_full_match(starting_at, '(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2})?')
        THEN regexp_extract(starting_at, '^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])
      WHEN regexp_full_match(starting_at, '(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(?:(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2})?')
        THEN regexp_extract(starting_at, '^(\d{4})(\d{2})(\d{2})(?:T(\d{2})(\d{2})(?:(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}:\d{2})?$',
                            ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z'])
    END AS p
  FROM feed
), local AS (
  SELECT *,
    try(make_timestamp(
      CAST(p.y AS BIGINT), CAST(p.mo AS BIGINT), CAST(p.d AS BIGINT),
      CAST(coalesce(nullif(p.h, ''), '0') AS BIGINT), CAST(coalesce(nullif(p.mi, ''), '0') AS BIGINT),
      CAST(coalesce(nullif(p.s, ''), '0') AS DOUBLE)
        + CAST(rpad(left(coalesce(p.f, ''), 6), 6, '0') AS BIGINT) / 1000000.0
    )) AS wall,
    CASE WHEN regexp_full_match(coalesce(p.z, ''), '[+-]\d{2}:\d{2}')
      THEN (CASE WHEN left(p.z, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + CAST(substr(p.z, 5, 2) AS INTEGER))
      ELSE 0 END AS offset_minutes
  FROM parts
)
SELECT match_id, fetched_at, starting_at,
  CASE WHEN offset_minutes BETWEEN -1080 AND 1080 THEN wall - to_minutes(offset_minutes) END AS kickoff,
  (CASE WHEN offset_minutes BETWEEN -1080 AND 1080 THEN wall - to_minutes(offset_minutes) END) IS NOT NULL AS valid
FROM local
