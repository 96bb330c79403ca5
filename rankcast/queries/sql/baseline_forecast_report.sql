WITH forecasts AS (
    SELECT college_name AS college, academic_program_name AS program,
           avg(closing_rank) FILTER (year = 2024) AS latest,
           avg(closing_rank) FILTER (year = 2023) AS earlier,
           if(count(DISTINCT year) = 1, latest, latest * 0.6 + earlier * 0.4) AS forecast
    FROM $history_features
    GROUP BY college, program
)
SELECT known.*,
       round_even(round(forecast, 6), 0)::BIGINT AS predicted_closing_rank,
       row_number() OVER (
           ORDER BY predicted_closing_rank NULLS LAST, college, program NULLS LAST
       ) AS position
FROM $last_known_cutoffs AS known
JOIN forecasts ON college = college_name AND program IS NOT DISTINCT FROM academic_program_name
