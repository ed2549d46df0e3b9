-- market_suspensions: reference statement over the pipeline's tables (DuckDB dialect).
WITH best AS (
  SELECT game_id, bookmaker_key, market_key, team, snapshot_time, max(CASE WHEN NOT isnan(odds) THEN odds END) AS odds
  FROM odds_snapshots
  WHERE game_id IS NOT NULL AND bookmaker_key IS NOT NULL AND market_key IS NOT NULL AND team IS NOT NULL
    AND regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z')
  GROUP BY ALL
), open_at AS (
  SELECT DISTINCT game_id, bookmaker_key, market_key, try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') AS ts
  FROM best WHERE isfinite(odds) AND odds > 1.0 AND try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') IS NOT NULL
), since AS (
  SELECT game_id, bookmaker_key, market_key, min(ts) AS first_ts FROM open_at GROUP BY ALL
), expected AS (
  -- Every capture of the game from an offer's first one on, with whether the offer was there.
  SELECT s.game_id, s.bookmaker_key, s.market_key, c.ts, o.ts IS NOT NULL AS is_open
  FROM since s JOIN (SELECT DISTINCT game_id, ts FROM open_at) c ON c.game_id = s.game_id AND c.ts >= s.first_ts
  LEFT JOIN open_at o ON o.game_id = s.game_id AND o.bookmaker_key = s.bookmaker_key AND o.market_key = s.market_key AND o.ts = c.ts
), around AS (
  SELECT *, max(CASE WHEN is_open THEN ts END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_open_ts,
         min(CASE WHEN is_open THEN ts END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS reopened_ts
  FROM expected WINDOW w AS (PARTITION BY game_id, bookmaker_key, market_key ORDER BY ts)
), closed AS (
  SELECT game_id, bookmaker_key, market_key, min(ts) AS closed_ts, last_open_ts, reopened_ts, count(*) AS missed
  FROM around WHERE NOT is_open GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY game_id, market_key, closed_ts) AS closed_together FROM closed
