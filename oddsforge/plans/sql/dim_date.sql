-- dim_date: reference statement over the pipeline's tables (DuckDB dialect).
SELECT CAST(d AS DATE) AS date_day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM range(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY) AS t(d)
