WITH usable AS (SELECT * EXCLUDE (id, opening_rank) FROM $current_rankings WHERE closing_rank > 0)
SELECT college_id, academic_program_name_id, quota, seat_type, gender, year, round,
       previous.closing_rank AS previous_closing_rank,
       usable.closing_rank,
       100 * (usable.closing_rank - previous.closing_rank) / previous.closing_rank AS percent_change
FROM usable
JOIN (SELECT * REPLACE (round + 1 AS round) FROM usable) AS previous
    USING (college_id, academic_program_name_id, quota, seat_type, gender, year, round)
WHERE percent_change NOT BETWEEN -25 AND 25
