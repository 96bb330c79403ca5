WITH kept AS (
    SELECT *, id IN (SELECT id FROM $cohort) AS in_cohort
    FROM $current_rankings
    WHERE closing_rank > 0
),
bases AS (
    SELECT college_id, academic_program_name_id, year, round, max(closing_rank) AS base
    FROM kept
    WHERE in_cohort
    GROUP BY ALL
)
SELECT quota, seat_type, gender, year,
       count(*) AS pair_count,
       median(closing_rank / base) AS median_ratio,
       avg((closing_rank > base)::INT) AS share_above
FROM kept
JOIN bases USING (college_id, academic_program_name_id, year, round)
WHERE NOT in_cohort
GROUP BY ALL
