-- Rows of every valid column-oriented planet payload (DuckDB).
SELECT request_id, CAST(i - 1 AS INTEGER) AS pos, name[i] AS name,
       CASE WHEN regexp_full_match(trim(distance[i]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(distance[i]) AS DOUBLE) END AS distance,
       CASE WHEN regexp_full_match(trim(stellar_magnitude[i]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(stellar_magnitude[i]) AS DOUBLE) END AS stellar_magnitude,
       planet_type[i] AS planet_type
FROM planet_payloads, range(1, len(name) + 1) AS r(i)
WHERE name IS NOT NULL AND distance IS NOT NULL AND stellar_magnitude IS NOT NULL AND planet_type IS NOT NULL AND len(distance) >= len(name) AND len(stellar_magnitude) >= len(name) AND len(planet_type) >= len(name)
