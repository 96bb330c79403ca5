SELECT college_id, academic_program_name_id, year, name AS college_name,
       count(closing_rank) AS value_count,
       avg(closing_rank) AS avg_closing_rank,
       max(closing_rank) AS max_closing_rank,
       max(round) AS last_round
FROM $current_rankings AS fact
LEFT JOIN colleges ON colleges.id = college_id
WHERE fact.id IN (SELECT id FROM $cohort)
GROUP BY ALL
