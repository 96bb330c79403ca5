-- The numbers of colleges and offerings that the coverage report estimates.
SELECT CASE grouping(year, round) WHEN 0 THEN 'round' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, round,
       count(*) AS row_count,
       count(DISTINCT college_id) AS college_count,
       count(DISTINCT (college_id, academic_program_name_id)) AS offering_count
FROM rankings
GROUP BY ROLLUP (year, round)
