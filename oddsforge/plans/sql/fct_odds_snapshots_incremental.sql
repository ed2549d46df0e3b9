-- fct_odds_snapshots_incremental: reference statement over the pipeline's tables (DuckDB dialect).
WITH target AS (SELECT snapshot_id, game_id, home_team, away_team, bookmaker_key, team, odds, CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS snapshot_time, commence_time FROM fct_odds_snapshots), new_rows AS (
  SELECT * FROM (SELECT md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key)) AS snapshot_id, game_id, home_team, away_team, bookmaker_key, team,
       CAST(odds AS DOUBLE) AS odds, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_time, commence_time
FROM odds_snapshots
) WHERE snapshot_time > (SELECT coalesce(max(CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP)), TIMESTAMP '1970-01-01 00:00:00') FROM fct_odds_snapshots)
)
SELECT * FROM target WHERE snapshot_id NOT IN (SELECT snapshot_id FROM new_rows)
UNION ALL
SELECT * FROM new_rows
