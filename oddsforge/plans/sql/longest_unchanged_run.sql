-- longest_unchanged_run: reference statement over the pipeline's tables (DuckDB dialect).
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_ts FROM odds_snapshots
), dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, bookmaker_key, team, snapshot_time, market_key
      ORDER BY CASE WHEN isnan(odds) THEN NULL ELSE odds END DESC NULLS LAST,
               sport_key ASC NULLS LAST, sport_title ASC NULLS LAST, commence_time ASC NULLS LAST,
               home_team ASC NULLS LAST, away_team ASC NULLS LAST, bookmaker_title ASC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1
), lines AS (
  SELECT * FROM dedup WHERE snapshot_ts IS NOT NULL
), p AS (
  SELECT game_id, bookmaker_key, market_key, team, snapshot_ts, CASE WHEN isnan(odds) THEN NULL ELSE odds END AS po
  FROM lines),
s AS (SELECT *, lag(po) OVER w AS pp FROM p WINDOW w AS (PARTITION BY game_id, bookmaker_key, market_key, team ORDER BY snapshot_ts)),
g AS (SELECT *, sum(CASE WHEN po IS NOT NULL AND (pp IS NULL OR pp <> po) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY game_id, bookmaker_key, market_key, team ORDER BY snapshot_ts) AS run_id FROM s),
runs AS (SELECT game_id, bookmaker_key, market_key, team, run_id, count(*) AS run_length, min(snapshot_ts) AS run_start,
                max(snapshot_ts) AS run_end, min(po) AS odds FROM g WHERE po IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY game_id, bookmaker_key, market_key, team ORDER BY run_length DESC, run_start) AS rn FROM runs)
SELECT game_id, bookmaker_key, market_key, team, run_length, run_start, run_end, odds FROM best WHERE rn = 1
