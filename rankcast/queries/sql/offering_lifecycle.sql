WITH years AS (
    SELECT college_id, academic_program_name_id, year, count(DISTINCT round) AS rounds
    FROM rankings
    GROUP BY ALL
),
calendar AS (SELECT year, count(DISTINCT round) AS held FROM rankings GROUP BY ALL),
spans AS (
    SELECT college_id, academic_program_name_id, later.year - start.year + 1 AS length
    FROM years AS start
    JOIN years AS later USING (college_id, academic_program_name_id)
    WHERE later.year >= start.year
    QUALIFY length = rank() OVER (
        PARTITION BY college_id, academic_program_name_id, start.year ORDER BY later.year
    )
)
SELECT college_id, academic_program_name_id,
       min(year) AS first_year,
       max(year) AS last_year,
       count(*)::INT AS year_count,
       max(longest)::INT AS longest_run,
       sum(held - rounds)::INT AS missing_rounds,
       CASE
           WHEN last_year < (SELECT max(year) FROM rankings) THEN 'ended'
           WHEN first_year = last_year THEN 'new'
           WHEN year_count <= last_year - first_year THEN 'interrupted'
           ELSE 'continuing'
       END AS status
FROM years
JOIN calendar USING (year)
JOIN (SELECT college_id, academic_program_name_id, max(length) AS longest FROM spans GROUP BY ALL)
    USING (college_id, academic_program_name_id)
GROUP BY college_id, academic_program_name_id
