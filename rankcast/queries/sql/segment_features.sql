WITH kept AS (
    SELECT *,
           dense_rank() OVER (
               ORDER BY college_id, academic_program_name_id, quota, seat_type, gender
           ) AS series
    FROM $current_rankings
),
years AS (
    SELECT series, year, max(closing_rank) AS highest, avg(closing_rank) AS mean,
           max(round) AS last_round, max(closing_rank) FILTER (round = 1) AS opener,
           rank() OVER (PARTITION BY series ORDER BY year) AS nth
    FROM kept
    GROUP BY series, year
)
SELECT college_id, academic_program_name_id, quota, seat_type, gender, year, round, closing_rank,
       one_back.highest AS prev_year_closing_rank,
       closing_rank - one_back.highest AS delta_closing_rank_1yr,
       (round = this_year.last_round)::INT AS is_final_round,
       closing_rank - previous AS round_relative_rank_diff,
       if(round = 1, 0, 100 * (closing_rank - this_year.opener) / nullif(this_year.opener, 0))
           AS closing_rank_percent_change_from_round1,
       if(this_year.nth = 2, one_back.mean, one_back.mean * 0.6 + two_back.mean * 0.4)
           AS weighted_moving_avg
FROM kept
JOIN years AS this_year USING (series, year)
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS one_back USING (series, year)
LEFT JOIN (SELECT * REPLACE (year + 2 AS year) FROM years) AS two_back USING (series, year)
LEFT JOIN (SELECT series, year, round + 1 AS round, closing_rank AS previous FROM kept)
    USING (series, year, round)
