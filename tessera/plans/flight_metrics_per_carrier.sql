-- Rule metrics per carrier on the test side (DuckDB).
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
  SELECT Carrier,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS TP,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS FP,
         count(*) FILTER (WHERE prediction = 0 AND label = 0) AS TN,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS FN
  FROM t GROUP BY Carrier
), r AS (
  SELECT *, CASE WHEN TP + FP > 0 THEN TP::DOUBLE / (TP + FP) END AS Precision,
            CASE WHEN TP + FN > 0 THEN TP::DOUBLE / (TP + FN) END AS Recall FROM c
)
SELECT Carrier, TP, FP, TN, FN, Precision, Recall,
       CASE WHEN Precision + Recall > 0 THEN 2 * Precision * Recall / (Precision + Recall) END AS F1
FROM r
