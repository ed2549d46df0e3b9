-- daily_line_series: reference statement over the pipeline's tables (DuckDB dialect).
WITH r AS (SELECT *, CAST(CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS DATE) AS d FROM odds_snapshots WHERE CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NOT NULL),
per AS (SELECT d, count(*) AS lines, count(DISTINCT game_id) AS games, count(DISTINCT bookmaker_key) AS bookmakers,
               count(DISTINCT snapshot_time) AS snapshots FROM r GROUP BY d),
cal AS (SELECT CAST(x AS DATE) AS date_day FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS t(x))
SELECT date_day, coalesce(lines, 0) AS lines, coalesce(games, 0) AS games, coalesce(bookmakers, 0) AS bookmakers,
       coalesce(snapshots, 0) AS snapshots
FROM cal LEFT JOIN per ON cal.date_day = per.d
