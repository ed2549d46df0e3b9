-- fact_daily_rollup: reference statement over the pipeline's tables (DuckDB dialect).
SELECT CAST(CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE) AS date_day, bookmaker_key,
       count(*) AS lines, count(DISTINCT game_id) AS games,
       avg(CASE WHEN isfinite(odds) AND odds > 1.0 THEN 1.0 / odds END) AS mean_implied
FROM fct_odds_snapshots WHERE snapshot_time IS NOT NULL
GROUP BY 1, 2
