-- game_summary: reference statement over the pipeline's tables (DuckDB dialect).
WITH r AS (SELECT *, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts FROM odds_snapshots WHERE game_id IS NOT NULL)
SELECT game_id,
       min(sport_key) FILTER (WHERE sport_key <> '') AS sport_key,
       min(home_team) FILTER (WHERE home_team <> '') AS home_team,
       min(away_team) FILTER (WHERE away_team <> '') AS away_team,
       arg_min(commence_time, (-epoch_us(ts), commence_time)) FILTER (WHERE ts IS NOT NULL AND commence_time <> '') AS commence_time,
       count(*) AS lines, count(DISTINCT bookmaker_key) AS bookmakers, count(DISTINCT market_key) AS markets,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY game_id
