-- The history's rows with their ids and all features that don't look up another round.
WITH years AS (
    SELECT college_id, academic_program_name_id, year,
           max(closing_rank) AS highest,
           avg(closing_rank) AS mean,
           count(*) OVER (PARTITION BY college_id, academic_program_name_id ORDER BY year) AS nth
    FROM $cohort
    GROUP BY college_id, academic_program_name_id, year
),
last_rounds AS (
    SELECT college_id, academic_program_name_id, year, max(round) AS last_round
    FROM rankings
    GROUP BY ALL
)
SELECT college_id, academic_program_name_id, college_name, program.name AS academic_program_name,
       year, round, opening_rank, closing_rank,
       one_back.highest AS prev_year_closing_rank,
       closing_rank - one_back.highest AS delta_closing_rank_1yr,
       closing_rank - (ifnull(one_back.highest, 0) + ifnull(two_back.highest, 0)) / 2
           AS delta_closing_rank_2yr_avg,
       (round = last_round)::INT AS is_final_round,
       list_avg([this_year.mean, one_back.mean]) AS mean_closing_rank_last_2yrs,
       CASE this_year.nth
           WHEN 2 THEN one_back.mean
           ELSE one_back.mean * 0.6 + two_back.mean * 0.4
       END AS weighted_moving_avg
FROM $cohort AS fact
JOIN $listed_colleges USING (college_id)
JOIN last_rounds USING (college_id, academic_program_name_id, year)
JOIN years AS this_year USING (college_id, academic_program_name_id, year)
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS one_back
    USING (college_id, academic_program_name_id, year)
LEFT JOIN (SELECT * REPLACE (year + 2 AS year) FROM years) AS two_back
    USING (college_id, academic_program_name_id, year)
LEFT JOIN academic_programs AS program ON program.id = academic_program_name_id
QUALIFY row_number() OVER (
    PARTITION BY college_name, program.name, year, round, opening_rank, closing_rank
    ORDER BY academic_program_name_id
) = 1
