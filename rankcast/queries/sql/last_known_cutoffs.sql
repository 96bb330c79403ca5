-- Every offering's last non-null cut-off, as the forecast reports show it.
SELECT college_name, academic_program_name, 2025 AS year, 6 AS round,
       round_even(cutoff, 0)::BIGINT AS historical_final_closing_rank
FROM (
    SELECT college_name, academic_program_name,
           last(closing_rank ORDER BY year, round, opening_rank NULLS FIRST, closing_rank)
               FILTER (closing_rank IS NOT NULL) AS cutoff
    FROM $history_features
    GROUP BY ALL
)
