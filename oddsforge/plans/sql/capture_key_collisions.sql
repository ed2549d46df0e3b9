-- capture_key_collisions: reference statement over the pipeline's tables (DuckDB dialect).
WITH c AS (
  SELECT capture_id, CAST(captured_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS captured_at, sport FROM captures),
k AS (SELECT *, 'bronze/odds/' || sport || '/' || strftime(captured_at, '%Y-%m-%d') || '/' || strftime(captured_at, '%Y%m%dT%H%M%SZ') || '.json' AS bronze_key FROM c),
r AS (SELECT capture_id, bronze_key, captured_at,
             CAST(row_number() OVER (PARTITION BY bronze_key ORDER BY captured_at, capture_id) AS INTEGER) AS rank,
             CAST(count(*) OVER (PARTITION BY bronze_key) AS INTEGER) AS n FROM k)
SELECT * FROM r WHERE n > 1
