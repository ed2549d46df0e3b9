-- fct_odds_snapshots_full: reference statement over the pipeline's tables (DuckDB dialect).
SELECT md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key)) AS snapshot_id, game_id, home_team, away_team, bookmaker_key, team,
       CAST(odds AS DOUBLE) AS odds, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_time, commence_time
FROM odds_snapshots
