-- Planet payloads that cannot be turned into rows (DuckDB).
SELECT request_id, CAST(len(name) AS INTEGER) AS n_names,
       CAST(least(coalesce(len(name), 0), coalesce(len(distance), 0),
                  coalesce(len(stellar_magnitude), 0), coalesce(len(planet_type), 0)) AS INTEGER) AS n_min
FROM planet_payloads
WHERE NOT (name IS NOT NULL AND distance IS NOT NULL AND stellar_magnitude IS NOT NULL AND planet_type IS NOT NULL AND len(distance) >= len(name) AND len(stellar_magnitude) >= len(name) AND len(planet_type) >= len(name))
