-- market_daily_summary: reference statement over the pipeline's tables (DuckDB dialect).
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
), q AS (SELECT *, CAST(snapshot_ts AS DATE) AS date_day FROM quotes),
act AS (SELECT date_day, sport_key, market_key, count(*) AS quotes, count(DISTINCT game_id) AS games,
               count(DISTINCT bookmaker_key) AS bookmakers FROM q GROUP BY ALL),
offers AS (SELECT date_day, sport_key, market_key, game_id, bookmaker_key, snapshot_ts, sum(1.0 / odds) - 1.0 AS o
           FROM q GROUP BY ALL HAVING count(*) >= 2),
ov AS (SELECT date_day, sport_key, market_key, avg(o) AS mean_overround FROM offers GROUP BY ALL)
SELECT a.date_day, a.sport_key, a.market_key, quotes, games, bookmakers, mean_overround
FROM act a LEFT JOIN ov ON a.date_day = ov.date_day AND a.sport_key IS NOT DISTINCT FROM ov.sport_key AND a.market_key = ov.market_key
