SELECT max(id) AS id, institute, academic_program_name, quota, seat_type, gender,
       last(opening_rank ORDER BY id) AS opening_rank,
       last(closing_rank ORDER BY id) AS closing_rank,
       year, round,
       count(*) AS versions,
       count(DISTINCT [opening_rank, closing_rank]) > 1 AS was_corrected
FROM cutoffs
GROUP BY ALL
