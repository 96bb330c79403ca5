WITH finals AS $final_cutoffs,
moves AS (
    SELECT *, 100 * (final_cutoff - previous_cutoff) / previous_cutoff AS percent_change,
           if(percent_change < 0, 'tightened', 'eased') AS direction
    FROM finals
    JOIN (SELECT college_name, academic_program_name, year + 1 AS year,
                 final_cutoff AS previous_cutoff FROM finals)
        USING (college_name, academic_program_name, year)
    WHERE final_cutoff <> previous_cutoff
)
SELECT year, college_type, direction,
       (rank() OVER (
           PARTITION BY year, college_type, direction
           ORDER BY abs(percent_change) DESC, college_name, academic_program_name
       ))::INT AS place,
       college_name, academic_program_name, previous_cutoff, final_cutoff, percent_change
FROM moves
QUALIFY place <= 10
