WITH ordered AS (
    SELECT *,
           rank() OVER (ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST)
               AS age
    FROM $model_matrix_build
)
SELECT college_name, academic_program_name, 2025 AS year, 6 AS round,
       arg_max(ordered.year, age) AS last_year,
       arg_max(ordered.round, age) AS last_round,
       arg_max(COLUMNS('^(is_final_round|z_.*|.*_slot|rank_diff)'), age)
FROM ordered
GROUP BY college_name, academic_program_name
