-- The history, in which a round stands for the highest cut-off of its cohort rows.
WITH rounds AS (
    SELECT college_id, academic_program_name_id, year, round,
           max(closing_rank) AS cutoff
    FROM $cohort
    GROUP BY ALL
)
SELECT year, round, opening_rank, closing_rank, prev_year_closing_rank, delta_closing_rank_1yr,
       delta_closing_rank_2yr_avg, is_final_round,
       closing_rank - previous.cutoff AS round_relative_rank_diff,
       if(round = 1, 0, 100 * (closing_rank - opener.cutoff) / nullif(opener.cutoff, 0))
           AS closing_rank_percent_change_from_round1,
       mean_closing_rank_last_2yrs, weighted_moving_avg, college_name, academic_program_name
FROM $history_year_features
LEFT JOIN (SELECT * REPLACE (round + 1 AS round) FROM rounds) AS previous
    USING (college_id, academic_program_name_id, year, round)
LEFT JOIN (SELECT * EXCLUDE (round) FROM rounds WHERE round = 1) AS opener
    USING (college_id, academic_program_name_id, year)
