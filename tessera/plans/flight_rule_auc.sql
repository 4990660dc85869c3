-- Exact tie-aware ROC area of DepDelay on the test side (DuckDB).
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
, p AS (SELECT DepDelay AS s FROM u WHERE split = 'test' AND label = 1),
n AS (SELECT DepDelay AS s FROM u WHERE split = 'test' AND label = 0),
w AS (
  SELECT sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS wins FROM p, n
)
SELECT CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0
            THEN wins / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
       (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg
FROM w
