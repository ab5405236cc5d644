WITH feed AS (SELECT DISTINCT * FROM fixture_feed), sides AS (
  SELECT *,
    list_filter(participants[1:2], lambda p: p.meta.location = 'home')[1] AS home,
    list_filter(participants[1:2], lambda p: p.meta.location = 'away')[1] AS away
  FROM feed
)
SELECT id AS match_id, fetched_at, league_id, season_id, name AS fixture_name, starting_at AS start_time,
  CAST(len(participants) AS INTEGER) AS n_teams,
  home.id AS home_team_id, home.name AS home_name, home.short_code AS home_code, home.image_path AS home_logo,
  away.id AS away_team_id, away.name AS away_name, away.short_code AS away_code, away.image_path AS away_logo
FROM sides
