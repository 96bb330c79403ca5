SELECT CASE grouping(college_type, academic_program_name)
           WHEN 0 THEN 'program' WHEN 1 THEN 'type' ELSE 'year'
       END AS level,
       year, college_type, academic_program_name,
       count(*) AS offering_count,
       min(final_cutoff) AS min_cutoff,
       median(final_cutoff) AS median_cutoff,
       avg(final_cutoff) AS mean_cutoff,
       max(final_cutoff) AS max_cutoff
FROM $final_cutoffs
GROUP BY year, ROLLUP (college_type, academic_program_name)
