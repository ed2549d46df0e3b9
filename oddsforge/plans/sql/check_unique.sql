-- check_unique: reference statement over the pipeline's tables (DuckDB dialect).
SELECT md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key)) AS stg_odds_snapshot_id, count(*) AS n, count(DISTINCT odds) AS distinct_prices
FROM odds_snapshots GROUP BY 1 HAVING count(*) > 1
