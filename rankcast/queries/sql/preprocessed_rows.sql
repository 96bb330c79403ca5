-- The rows of "applied", prepared with what is learnt from the rows of "fitted".
-- The statement that uses this one defines both.
WITH tagged AS (SELECT *, true AS fits FROM fitted UNION ALL SELECT *, false FROM applied),
filled AS (
    SELECT * REPLACE (
        coalesce(
            prev_year_closing_rank,
            avg(closing_rank) FILTER (fits AND academic_program_name IS NOT NULL)
                OVER (PARTITION BY college_name, academic_program_name),
            avg(closing_rank) FILTER (fits) OVER ()
        ) AS prev_year_closing_rank
    )
    FROM tagged
),
college_slots AS (
    SELECT college_name, (rank() OVER (ORDER BY college_name) - 1)::INT AS college_slot
    FROM (SELECT DISTINCT college_name FROM fitted)
),
program_slots AS (
    SELECT name,
           (rank() OVER (ORDER BY name NULLS LAST) - 1 + (SELECT count(*) FROM college_slots))::INT
               AS program_slot
    FROM (SELECT DISTINCT academic_program_name AS name FROM fitted)
)
SELECT college_name, academic_program_name, year, round, opening_rank, closing_rank, is_final_round,
       (COLUMNS('.*(rank|avg).*') - avg(if(fits, COLUMNS('.*(rank|avg).*'), NULL)) OVER ())
           / ifnull(nullif(stddev_pop(if(fits, COLUMNS('.*(rank|avg).*'), NULL)) OVER (), 0), 1)
           AS "z_\0",
       college_slot, program_slot
FROM filled
LEFT JOIN college_slots USING (college_name)
LEFT JOIN program_slots ON name IS NOT DISTINCT FROM academic_program_name
QUALIFY NOT fits
