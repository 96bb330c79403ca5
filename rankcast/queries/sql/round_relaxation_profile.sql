SELECT college_type, year, round,
       count(*) AS row_count,
       quantile_cont(closing_rank_percent_change_from_round1, 0.5) AS median_percent,
       quantile_cont(closing_rank_percent_change_from_round1, 0.9) AS p90_percent,
       count(*) FILTER (round_relative_rank_diff > 0) AS eased,
       count(*) FILTER (round_relative_rank_diff = 0) AS held,
       count(*) FILTER (round_relative_rank_diff < 0) AS tightened
FROM $history_features
JOIN $listed_colleges USING (college_name)
WHERE round > 1 AND closing_rank_percent_change_from_round1 IS NOT NULL
GROUP BY ALL
