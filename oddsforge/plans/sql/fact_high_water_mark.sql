-- fact_high_water_mark: reference statement over the pipeline's tables (DuckDB dialect).
SELECT (SELECT coalesce(max(CAST(snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP)), TIMESTAMP '1970-01-01 00:00:00') FROM fct_odds_snapshots) AS mark, count(*) AS fact_rows, count(*) FILTER (WHERE snapshot_time IS NULL) AS null_time_rows
FROM fct_odds_snapshots
