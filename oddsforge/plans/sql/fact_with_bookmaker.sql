-- fact_with_bookmaker: reference statement over the pipeline's tables (DuckDB dialect).
WITH dim AS (SELECT bookmaker_key, bookmaker_title, true AS is_active FROM (
  SELECT bookmaker_key, bookmaker_title, row_number() OVER (
    PARTITION BY bookmaker_key ORDER BY snapshot_time DESC NULLS LAST, bookmaker_title ASC NULLS LAST) AS rn
  FROM odds_snapshots) WHERE rn = 1
)
SELECT f.snapshot_id, f.game_id, f.home_team, f.away_team, f.bookmaker_key, f.team, f.odds,
       CAST(f.snapshot_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS snapshot_time, f.commence_time, d.bookmaker_title
FROM fct_odds_snapshots f LEFT JOIN dim d ON f.bookmaker_key = d.bookmaker_key
