WITH ticks AS (
  SELECT DISTINCT series, "Timestamp" AS ts,
         CASE WHEN NOT isnan("Open") THEN "Open" END AS o, CASE WHEN NOT isnan("High") THEN "High" END AS h,
         CASE WHEN NOT isnan("Low") THEN "Low" END AS l, CASE WHEN NOT isnan("Close") THEN "Close" END AS c,
         CASE WHEN NOT isnan(Volume_Asset) THEN Volume_Asset END AS va,
         CASE WHEN NOT isnan(Volume_Currency) THEN Volume_Currency END AS vc, Weighted_Price
  FROM price_ticks
)
SELECT series, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
       first(o ORDER BY ts, o) FILTER (o IS NOT NULL) AS open, max(h) AS high, min(l) AS low,
       first(c ORDER BY ts DESC, c) FILTER (c IS NOT NULL) AS close,
       sum(va) AS volume_asset, sum(vc) AS volume_currency,
       sum(vc) FILTER (va IS NOT NULL) / nullif(sum(va) FILTER (vc IS NOT NULL), 0) AS vwap
FROM ticks GROUP BY ALL
