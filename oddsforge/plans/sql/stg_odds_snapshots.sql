-- stg_odds_snapshots: reference statement over the pipeline's tables (DuckDB dialect).
SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, md5(concat_ws('|', game_id, bookmaker_key, team, snapshot_time, market_key)) AS stg_odds_snapshot_id FROM odds_snapshots
