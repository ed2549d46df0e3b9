-- market_convergence: reference statement over the pipeline's tables (DuckDB dialect).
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
), quotes AS (
  SELECT * FROM lines
  WHERE game_id IS NOT NULL AND bookmaker_key IS NOT NULL AND market_key IS NOT NULL AND team IS NOT NULL
    AND isfinite(odds) AND odds > 1.0
), schedule AS (
  SELECT game_id, arg_max(commence_time, snapshot_ts) AS shown FROM (
    SELECT game_id, snapshot_ts, min(commence_time) AS commence_time FROM parsed
    WHERE game_id IS NOT NULL AND commence_time <> '' AND snapshot_ts IS NOT NULL GROUP BY ALL)
  GROUP BY game_id
), starts AS (
  SELECT game_id, try_strptime(shown, '%Y-%m-%dT%H:%M:%SZ') AS start_ts FROM schedule
  WHERE regexp_full_match(shown, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
), points AS (
  SELECT game_id, market_key, team, snapshot_ts, start_ts, median(1 / odds) AS consensus
  FROM quotes JOIN starts USING (game_id) WHERE snapshot_ts < start_ts GROUP BY ALL
), against AS (
  SELECT *, max(snapshot_ts) OVER o AS closed_at, arg_max(consensus, snapshot_ts) OVER o AS close_consensus
  FROM points WINDOW o AS (PARTITION BY game_id, market_key, team)
)
SELECT market_key, CAST(floor(epoch(start_ts - snapshot_ts) / 3600) AS BIGINT) AS hours_to_start, count(*) AS points,
       avg(abs(consensus - close_consensus)) AS mean_gap
FROM against WHERE snapshot_ts < closed_at GROUP BY ALL
