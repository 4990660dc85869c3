-- Positional records joined to every lookup row with an equal code_naf (DuckDB).
WITH r AS (
  SELECT s[1] AS operateur,
       s[2] AS annee,
       s[3] AS filiere,
       s[4] AS code_categorie_consommation,
       s[5] AS libelle_categorie_consommation,
       s[6] AS code_grand_secteur,
       s[7] AS libelle_grand_secteur,
       s[8] AS code_naf,
       s[9] AS libelle_secteur_naf2,
       s[10] AS conso,
       s[11] AS pdl,
       s[12] AS indqual,
       s[13] AS nombre_mailles_secretisees,
       s[14] AS code_region,
       s[15] AS libelle_region
  FROM (SELECT string_split(regexp_replace(line, '\r$', ''), ';') AS s FROM conso_lines)
)
SELECT r.operateur, r.annee, r.filiere, r.code_categorie_consommation, r.libelle_categorie_consommation, r.code_grand_secteur, r.libelle_grand_secteur, r.code_naf, r.libelle_secteur_naf2, r.conso, r.pdl, r.indqual, r.nombre_mailles_secretisees, r.code_region, r.libelle_region, n.ligne, n.int_v2_40c
FROM r JOIN naf_codes n ON r.code_naf = n.code_naf
