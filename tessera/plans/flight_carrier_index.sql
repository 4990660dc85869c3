-- Carrier index by falling frequency among used training rows (DuckDB).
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
SELECT Carrier, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Carrier ASC) - 1 AS INTEGER) AS idx
FROM u WHERE split = 'train' AND Carrier IS NOT NULL GROUP BY Carrier
