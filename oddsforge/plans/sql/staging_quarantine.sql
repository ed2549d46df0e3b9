-- staging_quarantine: reference statement over the pipeline's tables (DuckDB dialect).
WITH r AS (
  SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, list_filter([
    CASE WHEN NOT coalesce(isfinite(odds) AND odds > 1.0, false) THEN 'bad_odds' END,
    CASE WHEN CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END IS NULL THEN 'bad_snapshot_time' END,
    CASE WHEN bookmaker_key IS NULL OR bookmaker_key = '' THEN 'missing_bookmaker' END,
    CASE WHEN game_id IS NULL OR game_id = '' THEN 'missing_game' END,
    CASE WHEN market_key IS NULL OR market_key = '' THEN 'missing_market' END,
    CASE WHEN team IS NULL OR team = '' THEN 'missing_team' END], lambda x: x IS NOT NULL) AS reasons
  FROM odds_snapshots)
SELECT *, CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'quarantined' END AS status FROM r
