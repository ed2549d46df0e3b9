-- line_movement: reference statement over the pipeline's tables (DuckDB dialect).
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
), moves AS (
  SELECT game_id, bookmaker_key, market_key, team, snapshot_ts, odds,
         lag(snapshot_ts) OVER w AS prev_ts, lag(odds) OVER w AS prev_odds
  FROM lines
  WINDOW w AS (PARTITION BY game_id, bookmaker_key, market_key, team ORDER BY snapshot_ts)
), movement AS (
  SELECT *, CASE WHEN isnan(odds) OR isnan(prev_odds) THEN NULL ELSE odds - prev_odds END AS change FROM moves
)
SELECT game_id, bookmaker_key, market_key, team, snapshot_ts, odds, prev_ts, prev_odds, change FROM movement
