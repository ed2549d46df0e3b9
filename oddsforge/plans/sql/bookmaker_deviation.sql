-- bookmaker_deviation: reference statement over the pipeline's tables (DuckDB dialect).
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_ts FROM odds_snapshots
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, bookmaker_key, team, snapshot_time, market_key
      ORDER BY CASE WHEN isnan(odds) THEN NULL ELSE odds END DESC NULLS LAST,
               sport_key ASC NULLS LAST, sport_title ASC NULLS LAST, commence_time ASC NULLS LAST,
               home_team ASC NULLS LAST, away_team ASC NULLS LAST, bookmaker_title ASC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
), lines AS (
  SELECT * FROM dedup WHERE snapshot_ts IS NOT NULL
), quotes AS (
  SELECT * FROM lines
  WHERE game_id IS NOT NULL AND bookmaker_key IS NOT NULL AND market_key IS NOT NULL AND team IS NOT NULL
    AND isfinite(odds) AND odds > 1.0
), p AS (
  SELECT *, 1.0 / odds AS imp,
         count(*) OVER (PARTITION BY game_id, market_key, team, snapshot_ts) AS n,
         median(1.0 / odds) OVER (PARTITION BY game_id, market_key, team, snapshot_ts) AS cons
  FROM quotes)
SELECT bookmaker_key, count(*) AS quotes, avg(imp - cons) AS mean_dev, avg(abs(imp - cons)) AS mean_abs_dev
FROM p WHERE n >= 3 GROUP BY bookmaker_key
