-- The last loaded fact of every offering, segment, year and round.
SELECT DISTINCT ON (college_id, academic_program_name_id, quota, seat_type, gender, year, round) *
FROM rankings
ORDER BY id DESC
