-- The values whose quantiles are estimated per program, seat type and year.
SELECT academic_program_name_id, seat_type, year, list_sort(list(closing_rank)) AS cutoffs
FROM rankings
WHERE closing_rank > 0
GROUP BY ALL
