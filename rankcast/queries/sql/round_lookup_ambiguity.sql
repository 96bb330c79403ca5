WITH lookups AS (
    SELECT college_id, academic_program_name_id, year, round,
           count(*) AS size,
           first(member.id IS NULL ORDER BY fact.id) AS first_is_outside,
           first(closing_rank ORDER BY fact.id) AS first_cutoff,
           max(closing_rank) FILTER (member.id IS NOT NULL) AS cohort_cutoff
    FROM rankings AS fact
    LEFT JOIN (SELECT id FROM $cohort) AS member ON member.id = fact.id
    GROUP BY ALL
    HAVING count(member.id) > 0
)
SELECT year, round,
       count(*) AS group_count,
       count(*) FILTER (size > 1) AS multi_row,
       count(*) FILTER (first_is_outside) AS first_outside_cohort,
       count(*) FILTER (first_cutoff IS DISTINCT FROM cohort_cutoff) AS value_differs
FROM lookups
GROUP BY ALL
