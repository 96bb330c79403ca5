-- The points of every trend view. Within a trend line, a higher "age" is a later point.
SELECT kind AS college_type, branch_number, college_name, academic_program_name, year,
       opening_rank, closing_rank,
       rank() OVER (ORDER BY year, opening_rank NULLS FIRST, closing_rank NULLS FIRST) AS age
FROM $history_features
JOIN (SELECT *, unnest(['NIT', 'IIIT', 'GFTI']) AS kind FROM $listed_colleges) USING (college_name)
JOIN $program_catalog USING (academic_program_name)
WHERE is_final_round = 1
  AND CASE kind WHEN 'NIT' THEN is_nit WHEN 'IIIT' THEN is_iiit ELSE NOT (is_nit OR is_iiit) END
