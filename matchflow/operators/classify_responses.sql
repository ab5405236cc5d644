SELECT
  file_name,
  received_at,
  id AS match_id,
  CASE WHEN error THEN 'error' WHEN corrupt_record IS NOT NULL THEN 'corrupt' WHEN id IS NULL THEN 'no_data' ELSE 'ok' END AS kind,
  CASE WHEN error THEN status END AS status,
  CASE WHEN error THEN reason END AS reason
FROM (SELECT DISTINCT * FROM match_polls)
