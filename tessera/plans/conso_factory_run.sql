-- Result of the orchestrated run: the flow join's rows (DuckDB).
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
         CASE WHEN list_position(names, 'date_publication') > 0 THEN vals[list_position(names, 'date_publication')] END AS date_publication,
         CASE WHEN list_position(names, 'operateur') > 0 THEN vals[list_position(names, 'operateur')] END AS operateur,
         CASE WHEN list_position(names, 'annee') > 0 THEN vals[list_position(names, 'annee')] END AS annee,
         CASE WHEN list_position(names, 'filiere') > 0 THEN vals[list_position(names, 'filiere')] END AS filiere,
         CASE WHEN list_position(names, 'code_categorie_consommation') > 0 THEN vals[list_position(names, 'code_categorie_consommation')] END AS code_categorie_consommation,
         CASE WHEN list_position(names, 'libelle_categorie_consommation') > 0 THEN vals[list_position(names, 'libelle_categorie_consommation')] END AS libelle_categorie_consommation,
         CASE WHEN list_position(names, 'code_grand_secteur') > 0 THEN vals[list_position(names, 'code_grand_secteur')] END AS code_grand_secteur,
         CASE WHEN list_position(names, 'libelle_grand_secteur') > 0 THEN vals[list_position(names, 'libelle_grand_secteur')] END AS libelle_grand_secteur,
         CASE WHEN list_position(names, 'code_naf') > 0 THEN vals[list_position(names, 'code_naf')] END AS code_naf,
         CASE WHEN list_position(names, 'libelle_secteur_naf2') > 0 THEN vals[list_position(names, 'libelle_secteur_naf2')] END AS libelle_secteur_naf2,
         CASE WHEN list_position(names, 'conso') > 0 THEN vals[list_position(names, 'conso')] END AS conso,
         CASE WHEN list_position(names, 'pdl') > 0 THEN vals[list_position(names, 'pdl')] END AS pdl,
         CASE WHEN list_position(names, 'indqual') > 0 THEN vals[list_position(names, 'indqual')] END AS indqual,
         CASE WHEN list_position(names, 'nombre_mailles_secretisees') > 0 THEN vals[list_position(names, 'nombre_mailles_secretisees')] END AS nombre_mailles_secretisees,
         CASE WHEN list_position(names, 'code_region') > 0 THEN vals[list_position(names, 'code_region')] END AS code_region,
         CASE WHEN list_position(names, 'libelle_region') > 0 THEN vals[list_position(names, 'libelle_region')] END AS libelle_region
  FROM r
)
SELECT p.operateur, p.annee, p.filiere, p.code_categorie_consommation, p.libelle_categorie_consommation, p.code_grand_secteur, p.libelle_grand_secteur, p.code_naf, p.libelle_secteur_naf2, p.conso, p.pdl, p.indqual, p.nombre_mailles_secretisees, p.code_region, p.libelle_region, p.date_publication, n.ligne, n.code_naf AS code, n.int_v2_40c
FROM p JOIN naf_codes n ON p.code_naf = n.code_naf
