WITH colleges_in_view AS (
    SELECT request_id, rank_number, college_name,
           max(closing_rank) FILTER (year = 2024 AND closing_rank > 0) AS cutoff
    FROM $request_points
    GROUP BY ALL
)
SELECT request_id,
       count(cutoff) AS college_count,
       count(*) FILTER (cutoff >= rank_number) AS reachable_count,
       first(college_name ORDER BY cutoff, college_name) FILTER (cutoff >= rank_number)
           AS best_college_name,
       min(cutoff) FILTER (cutoff >= rank_number) AS best_cutoff
FROM colleges_in_view
GROUP BY request_id
