-- outcome_team_mismatch: reference statement over the pipeline's tables (DuckDB dialect).
SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time FROM odds_snapshots
WHERE (market_key = 'h2h' AND NOT coalesce(team = home_team OR team = away_team OR team = 'Draw', false)
          AND NOT coalesce(team = home_team, false) AND NOT coalesce(team = away_team, false) AND NOT coalesce(team = 'Draw', false))
   OR (market_key = 'spreads' AND NOT coalesce(team = home_team, false) AND NOT coalesce(team = away_team, false))
   OR (market_key = 'totals' AND NOT coalesce(team IN ('Over', 'Under'), false))
