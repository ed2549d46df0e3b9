-- lines_with_sport_title_as_of: reference statement over the pipeline's tables (DuckDB dialect).
WITH v AS (WITH per_ts AS (
  SELECT sport_key, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS ts, min(sport_title) AS v
  FROM odds_snapshots
  WHERE sport_key IS NOT NULL AND sport_title IS NOT NULL AND sport_title <> '' AND CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, lag(v) OVER (PARTITION BY sport_key ORDER BY ts) AS pv FROM per_ts
), starts AS (
  SELECT sport_key, v, ts FROM marked WHERE pv IS NULL OR pv <> v
)
SELECT sport_key, v AS sport_title, ts AS valid_from,
       lead(ts) OVER (PARTITION BY sport_key ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY sport_key ORDER BY ts) IS NULL AS is_current
FROM starts
),
r AS (SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_ts FROM odds_snapshots)
SELECT r.*, (SELECT v.sport_title FROM v WHERE v.sport_key = r.sport_key AND v.valid_from <= r.snapshot_ts
             AND (v.valid_to IS NULL OR r.snapshot_ts < v.valid_to)) AS title_as_of
FROM r
