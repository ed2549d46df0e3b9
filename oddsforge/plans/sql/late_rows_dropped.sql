-- late_rows_dropped: reference statement over the pipeline's tables (DuckDB dialect).
WITH src AS (
  SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key)) AS snapshot_id, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts FROM odds_snapshots
)
SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, snapshot_id, CASE WHEN ts IS NULL THEN 'unparsed' ELSE 'late' END AS reason
FROM src
WHERE (ts IS NULL OR ts <= (SELECT coalesce(max(CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP)), TIMESTAMP '1970-01-01 00:00:00') FROM fct_odds_snapshots))
  AND snapshot_id NOT IN (SELECT snapshot_id FROM fct_odds_snapshots WHERE snapshot_id IS NOT NULL)
