-- line_trend: reference statement over the pipeline's tables (DuckDB dialect).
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
), p AS (SELECT *, CASE WHEN isnan(odds) THEN NULL ELSE odds END AS po FROM lines)
SELECT game_id, bookmaker_key, market_key, team, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts,
       count(*) AS captures, arg_min(po, snapshot_ts) FILTER (WHERE po IS NOT NULL) AS open_odds,
       arg_max(po, snapshot_ts) FILTER (WHERE po IS NOT NULL) AS last_odds, min(po) AS low_odds, max(po) AS high_odds
FROM p GROUP BY game_id, bookmaker_key, market_key, team
