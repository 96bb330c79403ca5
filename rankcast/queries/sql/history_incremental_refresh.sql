-- The history, compared with the history of all facts but the newest round's.
WITH earlier_facts AS (
    SELECT * FROM rankings WHERE [year, round] <> (SELECT max([year, round]) FROM rankings)
),
stored AS (WITH rankings AS (SELECT * FROM earlier_facts) SELECT * FROM $history_features),
sides AS (
    SELECT *,
           [prev_year_closing_rank, delta_closing_rank_1yr, delta_closing_rank_2yr_avg,
            is_final_round, round_relative_rank_diff, closing_rank_percent_change_from_round1,
            mean_closing_rank_last_2yrs, weighted_moving_avg] AS features,
           (college_name, academic_program_name, year, round, opening_rank, closing_rank)
               AS identity
    FROM (SELECT *, 'old' AS side FROM stored UNION ALL SELECT *, 'new' FROM $history_features)
)
SELECT fresh.* EXCLUDE (side, features, identity),
       CASE
           WHEN earlier.side IS NULL THEN 'inserted'
           WHEN list_bool_or([
               ifnull(abs(pair[1] - pair[2]) > 1e-9 * greatest(abs(pair[1]), abs(pair[2])),
                      pair[1] IS DISTINCT FROM pair[2])
               FOR pair IN list_zip(fresh.features, earlier.features)
           ]) THEN 'updated'
           ELSE 'unchanged'
       END AS change
FROM (SELECT * FROM sides WHERE side = 'new') AS fresh
LEFT JOIN (SELECT * FROM sides WHERE side = 'old') AS earlier
    ON fresh.identity IS NOT DISTINCT FROM earlier.identity
