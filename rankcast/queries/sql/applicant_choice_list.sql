WITH finals AS (SELECT * FROM $final_cutoffs WHERE year <= 2024),
moves AS (
    SELECT earlier.final_cutoff AS earlier_cutoff, later.final_cutoff AS later_cutoff
    FROM finals AS earlier
    JOIN finals AS later USING (college_name, academic_program_name)
    WHERE later.year = earlier.year + 1
),
candidates AS (
    SELECT DISTINCT request_id, rank_number, college_name, final_cutoff
    FROM $request_points
    JOIN finals USING (college_name, academic_program_name, year)
    WHERE year = 2024 AND rank_number > 0
),
chances AS (
    SELECT request_id, college_name, final_cutoff,
           count_if(final_cutoff * later_cutoff >= rank_number * earlier_cutoff) / count(*)
               AS chance
    FROM candidates, moves
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN chance >= 0.9 THEN 'safe' WHEN chance >= 0.5 THEN 'likely' ELSE 'ambitious' END
           AS band,
       row_number() OVER (PARTITION BY request_id, band ORDER BY final_cutoff, college_name)::INT
           AS place,
       college_name, final_cutoff, chance
FROM chances
WHERE chance >= 0.1
QUALIFY place <= 5
