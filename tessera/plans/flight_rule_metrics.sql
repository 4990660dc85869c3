-- Metric table of the DepDelay > 15 rule on the test side (DuckDB).
WITH f AS (
  SELECT *,
         CAST(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket,
         CASE WHEN ArrDelay IS NULL THEN NULL WHEN ArrDelay > 15 THEN 1 ELSE 0 END AS label
  FROM flights
), s AS (
  SELECT *, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM f
), u AS (
  SELECT * FROM s WHERE label IS NOT NULL AND DepDelay IS NOT NULL
), t AS (
  SELECT *, CASE WHEN DepDelay > 15 THEN 1 ELSE 0 END AS prediction FROM u WHERE split = 'test'
)
, c AS (
  SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0)::DOUBLE AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 0)::DOUBLE AS tn,
         count(*) FILTER (WHERE prediction = 0 AND label = 1)::DOUBLE AS fn
  FROM t
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS rc FROM c
)
SELECT 'TP' AS metric, tp AS value FROM r UNION ALL SELECT 'FP', fp FROM r
UNION ALL SELECT 'TN', tn FROM r UNION ALL SELECT 'FN', fn FROM r
UNION ALL SELECT 'Precision', p FROM r UNION ALL SELECT 'Recall', rc FROM r
UNION ALL SELECT 'F1', CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) END FROM r
