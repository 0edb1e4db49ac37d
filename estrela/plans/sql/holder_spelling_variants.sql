-- Award ids with several spellings of the holder, and the names left after folding.
SELECT idbolsa,
       count(DISTINCT CASE WHEN NOT regexp_full_match(bolsista, '\s*') THEN bolsista END) AS spellings,
       count(DISTINCT nullif(lower(strip_accents(regexp_replace(regexp_replace(bolsista, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '')) AS names
FROM award_bronze WHERE idbolsa IS NOT NULL GROUP BY idbolsa
HAVING count(DISTINCT CASE WHEN NOT regexp_full_match(bolsista, '\s*') THEN bolsista END) >= 2
