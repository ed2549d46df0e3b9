-- approx_top_games: reference statement over the pipeline's tables (DuckDB dialect).
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, game_id) AS INTEGER) AS rank, game_id, count(*) AS est_lines
FROM odds_snapshots WHERE game_id IS NOT NULL GROUP BY game_id ORDER BY rank LIMIT 10
