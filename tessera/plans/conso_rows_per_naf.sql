-- Joined consumption records per industry code and lookup row (DuckDB).
WITH l AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS t FROM conso_lines
), h AS (
  SELECT source_file, string_split(t, ';') AS names FROM l WHERE line_no = 1
), r AS (
  SELECT l.source_file, l.line_no, h.names,
         list_transform(
           regexp_extract_all(l.t || ';', '("(?:[^"\\]|\\.)*"|[^;]*);', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND f LIKE '"%"'
                            THEN regexp_replace(substr(f, 2, length(f) - 2), '\\(.)', '\1', 'g')
                            ELSE f END, '')) AS vals
  FROM l JOIN h USING (source_file)
  WHERE l.line_no > 1 AND l.t <> ''
), p AS (
  SELECT source_file, line_no,
         CASE WHEN list_position(names, 'code_naf') > 0 THEN vals[list_position(names, 'code_naf')] END AS code_naf
  FROM r
)
SELECT n.code_naf, n.ligne, n.int_v2_40c, count(*) AS n
FROM p JOIN naf_codes n ON p.code_naf = n.code_naf
GROUP BY n.code_naf, n.ligne, n.int_v2_40c
