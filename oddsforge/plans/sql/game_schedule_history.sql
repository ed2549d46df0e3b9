-- game_schedule_history: reference statement over the pipeline's tables (DuckDB dialect).
WITH per_ts AS (
  SELECT game_id, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts, min(commence_time) AS v
  FROM odds_snapshots
  WHERE game_id IS NOT NULL AND commence_time IS NOT NULL AND commence_time <> '' AND CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, lag(v) OVER (PARTITION BY game_id ORDER BY ts) AS pv FROM per_ts
), starts AS (
  SELECT game_id, v, ts FROM marked WHERE pv IS NULL OR pv <> v
)
SELECT game_id, v AS commence_time, ts AS valid_from,
       lead(ts) OVER (PARTITION BY game_id ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY game_id ORDER BY ts) IS NULL AS is_current
FROM starts
