-- capture_gaps: reference statement over the pipeline's tables (DuckDB dialect).
WITH c AS (
  SELECT DISTINCT sport_key, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts FROM odds_snapshots WHERE CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NOT NULL),
p AS (SELECT sport_key, lag(ts) OVER (PARTITION BY sport_key ORDER BY ts) AS gap_start, ts AS gap_end FROM c)
SELECT sport_key, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 3600
