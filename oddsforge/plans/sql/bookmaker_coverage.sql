-- bookmaker_coverage: reference statement over the pipeline's tables (DuckDB dialect).
SELECT bookmaker_key, count(*) AS lines, count(DISTINCT game_id) AS games,
       count(DISTINCT market_key) AS markets, count(DISTINCT snapshot_time) AS snapshots,
       min(CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END) AS first_ts, max(CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END) AS last_ts
FROM odds_snapshots GROUP BY bookmaker_key
