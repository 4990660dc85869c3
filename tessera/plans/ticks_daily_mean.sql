-- Mean price per series and UTC day (DuckDB).
WITH d AS (
  SELECT series, DATE '1970-01-01' + CAST(floor(Timestamp / 86400) AS INTEGER) AS day,
         avg(Weighted_Price) FILTER (WHERE Weighted_Price IS NOT NULL AND NOT isnan(Weighted_Price)) AS mean_price,
         count(*) AS n_rows,
         count(*) FILTER (WHERE Weighted_Price IS NOT NULL AND NOT isnan(Weighted_Price)) AS n_values
  FROM price_ticks GROUP BY 1, 2
), s AS (
  SELECT series, day, mean_price,
         CASE WHEN row_number() OVER (PARTITION BY series ORDER BY day DESC) <= 30 THEN 'test' ELSE 'train' END AS split
  FROM d WHERE mean_price IS NOT NULL
), b AS (
  SELECT series, min(mean_price) AS lo, max(mean_price) AS hi, count(*) AS n_train
  FROM s WHERE split = 'train' GROUP BY series
)
SELECT series, day, mean_price, n_rows, n_values FROM d
