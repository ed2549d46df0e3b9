-- closing_line_value: reference statement over the pipeline's tables (DuckDB dialect).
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
), q AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(commence_time, '%Y-%m-%dT%H:%M:%SZ') END AS start_ts FROM quotes),
b AS (SELECT * FROM q WHERE snapshot_ts < start_ts),
ct AS (SELECT game_id, market_key, team, max(snapshot_ts) AS snapshot_ts FROM b GROUP BY ALL),
cl AS (SELECT b.game_id, b.market_key, b.team, median(b.odds) AS close_consensus
       FROM b JOIN ct USING (game_id, market_key, team, snapshot_ts) GROUP BY ALL),
op AS (SELECT game_id, bookmaker_key, market_key, team, arg_min(odds, snapshot_ts) AS open_odds FROM q GROUP BY ALL),
s AS (SELECT * FROM op JOIN cl USING (game_id, market_key, team))
SELECT bookmaker_key, count(*) AS series, count(*) FILTER (WHERE open_odds > close_consensus) AS beats,
       count(*) FILTER (WHERE open_odds > close_consensus) / count(*) AS beat_rate,
       avg(open_odds / close_consensus - 1.0) AS mean_clv
FROM s GROUP BY bookmaker_key
