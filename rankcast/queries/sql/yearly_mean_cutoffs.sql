SELECT college_id, academic_program_name_id, year,
       count(*) AS row_count,
       avg(closing_rank) AS avg_closing_rank,
       (rank() OVER (offering ORDER BY year))::INT AS year_rank,
       (rank() OVER (offering ORDER BY year DESC))::INT AS recency_rank
FROM $cohort
GROUP BY college_id, academic_program_name_id, year
WINDOW offering AS (PARTITION BY college_id, academic_program_name_id)
