-- Per named offering and year, the highest positive cut-off of its final round.
SELECT college_name, academic_program_name, college_type, year, max(closing_rank) AS final_cutoff
FROM $history_features
JOIN $listed_colleges USING (college_name)
WHERE academic_program_name IS NOT NULL AND is_final_round = 1 AND closing_rank > 0
GROUP BY ALL
