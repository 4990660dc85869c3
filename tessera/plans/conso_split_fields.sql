-- Positional split of every consumption line into the 15 fixed columns (DuckDB).
SELECT source_file, line_no,
       s[1] AS operateur,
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
FROM (SELECT source_file, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS s
      FROM conso_lines)
