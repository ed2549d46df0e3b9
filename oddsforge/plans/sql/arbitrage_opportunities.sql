-- arbitrage_opportunities: reference statement over the pipeline's tables (DuckDB dialect).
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
), h AS (SELECT * FROM quotes WHERE market_key = 'h2h'),
best AS (SELECT game_id, snapshot_ts, team, max(odds) AS b FROM h GROUP BY ALL),
arb AS (SELECT game_id, snapshot_ts, count(*) AS outcomes, sum(1.0 / b) AS arb_sum FROM best GROUP BY ALL),
books AS (SELECT game_id, snapshot_ts, count(DISTINCT bookmaker_key) AS bookmakers FROM h GROUP BY ALL)
SELECT a.game_id, a.snapshot_ts, outcomes, arb_sum, (1.0 / arb_sum - 1.0) * 100.0 AS profit_pct, bookmakers
FROM arb a JOIN books USING (game_id, snapshot_ts)
WHERE outcomes >= 2 AND arb_sum < 1.0
