-- check_not_null: reference statement over the pipeline's tables (DuckDB dialect).
SELECT 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS nulls, CAST(count(*) FILTER (WHERE game_id = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'sport_key' AS column_name, count(*) FILTER (WHERE sport_key IS NULL) AS nulls, CAST(count(*) FILTER (WHERE sport_key = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'sport_title' AS column_name, count(*) FILTER (WHERE sport_title IS NULL) AS nulls, CAST(count(*) FILTER (WHERE sport_title = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'commence_time' AS column_name, count(*) FILTER (WHERE commence_time IS NULL) AS nulls, CAST(count(*) FILTER (WHERE commence_time = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'home_team' AS column_name, count(*) FILTER (WHERE home_team IS NULL) AS nulls, CAST(count(*) FILTER (WHERE home_team = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'away_team' AS column_name, count(*) FILTER (WHERE away_team IS NULL) AS nulls, CAST(count(*) FILTER (WHERE away_team = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'bookmaker_key' AS column_name, count(*) FILTER (WHERE bookmaker_key IS NULL) AS nulls, CAST(count(*) FILTER (WHERE bookmaker_key = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'bookmaker_title' AS column_name, count(*) FILTER (WHERE bookmaker_title IS NULL) AS nulls, CAST(count(*) FILTER (WHERE bookmaker_title = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'market_key' AS column_name, count(*) FILTER (WHERE market_key IS NULL) AS nulls, CAST(count(*) FILTER (WHERE market_key = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'team' AS column_name, count(*) FILTER (WHERE team IS NULL) AS nulls, CAST(count(*) FILTER (WHERE team = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'odds' AS column_name, count(*) FILTER (WHERE odds IS NULL) AS nulls, CAST(0 AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
UNION ALL
SELECT 'snapshot_time' AS column_name, count(*) FILTER (WHERE snapshot_time IS NULL) AS nulls, CAST(count(*) FILTER (WHERE snapshot_time = '') AS BIGINT) AS blanks, count(*) AS rows FROM odds_snapshots
