-- bookmaker_title_history: reference statement over the pipeline's tables (DuckDB dialect).
WITH per_ts AS (
  SELECT bookmaker_key, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts, min(bookmaker_title) AS v
  FROM odds_snapshots
  WHERE bookmaker_key IS NOT NULL AND bookmaker_title IS NOT NULL AND bookmaker_title <> '' AND CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, lag(v) OVER (PARTITION BY bookmaker_key ORDER BY ts) AS pv FROM per_ts
), starts AS (
  SELECT bookmaker_key, v, ts FROM marked WHERE pv IS NULL OR pv <> v
)
SELECT bookmaker_key, v AS bookmaker_title, ts AS valid_from,
       lead(ts) OVER (PARTITION BY bookmaker_key ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY bookmaker_key ORDER BY ts) IS NULL AS is_current
FROM starts
