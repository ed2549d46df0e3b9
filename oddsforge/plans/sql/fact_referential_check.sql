-- fact_referential_check: reference statement over the pipeline's tables (DuckDB dialect).
WITH keys AS (SELECT DISTINCT bookmaker_key FROM odds_snapshots WHERE bookmaker_key IS NOT NULL),
f AS (SELECT snapshot_id, game_id, home_team, away_team, bookmaker_key, team, odds, CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS snapshot_time, commence_time FROM fct_odds_snapshots),
r AS (
  SELECT f.*, list_filter([
    CASE WHEN f.snapshot_time IS NULL OR CAST(f.snapshot_time AS DATE) < DATE '2025-01-01'
              OR CAST(f.snapshot_time AS DATE) > DATE '2027-12-31' THEN 'date_outside_calendar' END,
    CASE WHEN k.bookmaker_key IS NULL THEN 'unknown_bookmaker' END], lambda x: x IS NOT NULL) AS reasons
  FROM f LEFT JOIN keys k ON f.bookmaker_key = k.bookmaker_key)
SELECT * FROM r WHERE len(reasons) > 0
