WITH means AS (
    SELECT college_id, academic_program_name_id, year, avg_closing_rank AS mean
    FROM $yearly_mean_cutoffs
    WHERE mean IS NOT NULL
),
errors AS (
    SELECT college_type, percentage::INT AS weight_percent, count(*) AS case_count,
           avg(abs(
               this_year.mean - one_back.mean * percentage / 100
                   - two_back.mean * (100 - percentage) / 100
           )) AS mae
    FROM (SELECT *, unnest(range(0, 101, 5)) AS percentage FROM means) AS this_year
    JOIN (SELECT * REPLACE (year + 1 AS year) FROM means) AS one_back
        USING (college_id, academic_program_name_id, year)
    JOIN (SELECT * REPLACE (year + 2 AS year) FROM means) AS two_back
        USING (college_id, academic_program_name_id, year)
    JOIN $listed_colleges USING (college_id)
    GROUP BY ALL
),
lowest AS (
    SELECT * FROM errors QUALIFY mae <= (1 + 1e-9) * min(mae) OVER (PARTITION BY college_type)
)
SELECT *,
       weight_percent = (SELECT min(weight_percent) FROM lowest
                         WHERE college_type = errors.college_type) AS is_best
FROM errors
