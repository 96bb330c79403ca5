WITH cutoffs AS (SELECT * FROM $leak_free_features),
paired AS (
    SELECT college_name, academic_program_name, year, early.round, early.cutoff,
           closing.cutoff AS final_cutoff
    FROM cutoffs AS early
    LEFT JOIN (SELECT * FROM cutoffs WHERE round = 5) AS closing
        USING (college_name, academic_program_name, year)
    WHERE early.round < 5
),
factors AS (
    SELECT round, median(final_cutoff / cutoff) AS factor FROM paired WHERE year < 2024 GROUP BY ALL
)
SELECT paired.*, cutoff * coalesce(factor, 1) AS predicted_final
FROM paired
LEFT JOIN factors USING (round)
WHERE year = 2024
