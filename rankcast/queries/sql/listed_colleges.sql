-- The colleges of the history, with the one type under which each is counted.
SELECT id AS college_id,
       name AS college_name,
       contains(lower(name), 'national institute of technology') AS is_nit,
       contains(lower(name), 'indian institute of information technology') AS is_iiit,
       CASE WHEN is_nit THEN 'NIT' WHEN is_iiit THEN 'IIIT' ELSE 'GFTI' END AS college_type
FROM colleges
WHERE NOT contains(lower(name), 'indian institute of technology')
