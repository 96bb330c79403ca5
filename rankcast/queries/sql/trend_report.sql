SELECT college_name, academic_program_name, year, opening_rank, closing_rank,
       closing_rank IS NOT NULL
           AND rank() OVER (college ORDER BY abs(closing_rank - 20000) NULLS LAST, age) = 1
           AS is_nearest,
       age = max(age) OVER college AS is_last,
       min(closing_rank) OVER () - 5000 AS band_low,
       (20000 + 15000)::DOUBLE AS band_high
FROM $trend_points
WHERE college_type = 'NIT' AND branch_number = 1
WINDOW college AS (PARTITION BY college_name)
