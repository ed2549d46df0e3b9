-- silver_conformed: reference statement over the pipeline's tables (DuckDB dialect).
SELECT game_id, sport_key, sport_title, commence_time, home_team, away_team, bookmaker_key, bookmaker_title, market_key, team, odds, snapshot_time, CASE WHEN regexp_full_match(snapshot_time, '[0-9]{8}T[0-9]{6}Z') THEN try_strptime(snapshot_time, '%Y%m%dT%H%M%SZ') END AS snapshot_ts,
       CASE WHEN regexp_full_match(commence_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(commence_time, '%Y-%m-%dT%H:%M:%SZ') END AS commence_ts
FROM odds_snapshots
