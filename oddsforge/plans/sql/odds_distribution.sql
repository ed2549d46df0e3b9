-- odds_distribution: reference statement over the pipeline's tables (DuckDB dialect).
WITH r AS (
  SELECT market_key, CAST(floor((1.0 / odds) / 0.05) AS INTEGER) AS bucket FROM odds_snapshots
  WHERE isfinite(odds) AND odds > 1.0),
h AS (SELECT market_key, bucket, count(*) AS lines FROM r GROUP BY ALL)
SELECT market_key, bucket, bucket * 0.05 AS lo, bucket * 0.05 + 0.05 AS hi, lines,
       lines / sum(lines) OVER (PARTITION BY market_key) AS share
FROM h
