WITH views AS (
    SELECT college_type, branch_number,
           count(DISTINCT college_name) AS colleges,
           count(*) AS points,
           array_to_string(list_sort(list(DISTINCT year)), ',') AS listed_years,
           min(closing_rank) AS best
    FROM $trend_points
    GROUP BY ALL
)
SELECT request_id,
       CASE
           WHEN college_type NOT IN ('NIT', 'IIIT', 'GFTI') THEN 'bad_type'
           WHEN list_branches THEN 'list'
           WHEN college_type IS NULL OR ifnull(branch_number, 0) = 0 OR ifnull(rank_number, 0) = 0
               THEN 'missing_argument'
           WHEN listed.academic_program_name IS NULL THEN 'invalid_branch'
           WHEN points IS NULL THEN 'no_data'
           ELSE 'ok'
       END AS status,
       if(status IN ('ok', 'no_data'), listed.academic_program_name, NULL) AS academic_program_name,
       if(status = 'ok', colleges, NULL) AS college_count,
       if(status = 'ok', points, NULL) AS point_count,
       if(status = 'ok', listed_years, NULL) AS years,
       if(status = 'ok', best - 5000, NULL) AS band_low,
       if(status = 'ok', rank_number::DOUBLE + 15000, NULL) AS band_high
FROM (SELECT DISTINCT * FROM trend_requests)
LEFT JOIN $program_catalog AS listed USING (branch_number)
LEFT JOIN views USING (college_type, branch_number)
