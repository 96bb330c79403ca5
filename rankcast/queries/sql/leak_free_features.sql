WITH rounds AS (
    SELECT college_name, academic_program_name, year, round, max(closing_rank) AS cutoff
    FROM $history_features
    WHERE academic_program_name IS NOT NULL AND closing_rank > 0
    GROUP BY ALL
),
own_past AS (
    SELECT now.*,
           max(past.cutoff) FILTER (past.year = now.year - 1 AND past.round = now.round)
               AS same_round_last_year,
           arg_max(past.cutoff, past.round) FILTER (past.year = now.year - 1) AS last_year_final,
           avg(past.cutoff) AS past_mean,
           count(DISTINCT past.year)::INT AS years_seen
    FROM rounds AS now
    LEFT JOIN rounds AS past
        ON past.college_name = now.college_name
       AND past.academic_program_name = now.academic_program_name
       AND past.year < now.year
    GROUP BY ALL
)
SELECT *,
       (SELECT avg(cutoff) FROM rounds
        WHERE college_name = now.college_name AND year = now.year - 1) AS college_mean_last_year,
       (SELECT avg(cutoff) FROM rounds
        WHERE academic_program_name = now.academic_program_name AND year = now.year - 1)
           AS program_mean_last_year
FROM own_past AS now
