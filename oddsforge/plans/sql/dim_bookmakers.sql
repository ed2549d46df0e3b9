-- dim_bookmakers: reference statement over the pipeline's tables (DuckDB dialect).
SELECT bookmaker_key, bookmaker_title, true AS is_active FROM (
  SELECT bookmaker_key, bookmaker_title, row_number() OVER (
    PARTITION BY bookmaker_key ORDER BY snapshot_time DESC NULLS LAST, bookmaker_title ASC NULLS LAST) AS rn
  FROM odds_snapshots) WHERE rn = 1
